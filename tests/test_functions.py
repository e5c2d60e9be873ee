import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from blotter.functions import columns as C


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_incident_time_formats_and_junk(spark):
    values = [
        "10/08/2024 04:47:00 PM", "01/01/2021 12:00:00 AM", "01/01/2021 12:00:00 PM", "2021-03-14T02:30:00",
        "03/14/2021 02:30:00 AM", "02/30/2022 01:00:00 AM", "13/01/2022 01:00:00 AM", "00/00/0000 00:00:00 AM",
        "02/29/2022 01:00:00 AM", "02/29/2024 01:00:00 AM", "UNKNOWN", "", None, "1/2/2021 1:02:03 AM",
    ]
    got = one_col(spark, values, C.parse_incident_time)
    assert got == [
        dt.datetime(2024, 10, 8, 16, 47), dt.datetime(2021, 1, 1, 0, 0), dt.datetime(2021, 1, 1, 12, 0),
        dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 2, 30), None, None, None, None,
        dt.datetime(2024, 2, 29, 1, 0), None, None, None, None,
    ]


def test_title_case_follows_letter_rule(spark):
    values = [" NON-CRIMINAL ", "OWNER'S", "theft", "\tTHEFT ", "MOTOR VEHICLE THEFT", "A/B (C)", None, "1ST"]
    got = one_col(spark, values, C.title_case)
    assert got == ["Non-Criminal", "Owner'S", "Theft", "Theft", "Motor Vehicle Theft", "A/B (C)", None, "1St"]


def test_area_code_reads_padded_and_decimal_text(spark):
    values = ["0832", "832", " 832.0 ", "12.", "x", "N/A", "?", "", " ", None, "-5"]
    assert one_col(spark, values, C.area_code) == [832, 832, 832, 12, None, None, None, None, None, None, None]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (-1, 8), (5, 0), (2, 3), (-15, 1000)], "a long, b long")
    got = [r[0] for r in df.select(C.half_up_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("1.01"), Decimal("12.50"), Decimal("-12.50"), None, Decimal("66.67"), Decimal("-1.50")]


def test_time_of_day_and_shift_bands(spark):
    hours = list(range(24))
    tod = one_col(spark, hours, C.time_of_day, "int")
    shift = one_col(spark, hours, C.shift_period, "int")
    assert tod[5:7] == ["Night", "Morning"] and tod[11:13] == ["Morning", "Afternoon"]
    assert tod[17:19] == ["Afternoon", "Evening"] and tod[21:23] == ["Evening", "Night"]
    assert shift[6:8] == ["Night", "Day"] and shift[14:16] == ["Day", "Evening"] and shift[22:24] == ["Evening", "Night"]


def test_location_category_first_keyword_wins(spark):
    values = ["WAREHOUSE", "BARBERSHOP", "DELIVERY VEHICLE (COMMERCIAL)", "PARKING LOT", "street", "Unknown", "CTA TRAIN"]
    assert one_col(spark, values, C.location_category) == [
        "Residence", "Commercial", "Commercial", "Transport", "Street", "Other", "Transport"
    ]


def test_whole_days_between_truncates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 23, 0), dt.datetime(2021, 1, 3, 1, 0)), (dt.datetime(2021, 1, 1, 1, 0), dt.datetime(2021, 1, 3, 1, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(C.whole_days_between(F.col("a"), F.col("b"))).collect()] == [1, 2]
