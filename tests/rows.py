"""Hand-built raw incident rows for tests (made up for the tests, not real incidents)."""

from blotter.sources.tables import RAW_SCHEMA


def raw_row(id, date="01/05/2022 10:00:00 AM", ptype="THEFT", desc="RETAIL", place="STREET", arrest=False,
            domestic=False, beat="0832", district="008", lat=41.8, lon=-87.7, updated="01/06/2022 10:00:00 AM",
            block="001XX N TEST ST", iucr="0820", case="HA00000001"):
    return (id, case, date, block, iucr, ptype, desc, place, arrest, domestic, beat, district, "1", "2", "06",
            1.0, 2.0, 2022, updated, lat, lon, None if lat is None else f"({lat}, {lon})")


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
