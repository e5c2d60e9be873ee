"""Ingest of CSV export files stored as text lines (one row per line).

The files are parsed with native regular-expression functions against a
declared 22-column layout; nothing is inferred. Valid lines become typed
incident rows; invalid lines are quarantined with the first failing test.
Both outputs together cover every data line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.tables import RAW_COLUMNS, RAW_SCHEMA

HEADER = (
    "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,"
    "Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location"
)
# Possessive loops keep the matcher's stack flat on very long fields and lines.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
LINE_RE = rf"^{FIELD}(?:,{FIELD})*+\z"
FIELD_AFTER_COMMA = rf',("(?:[^"]++|"")*+"|[^,"]*+)'
ID_RE = r"^-?\d+$"
FLAG_RE = r"^(?i)(true|false)?$"
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INT_RE = r"^[+-]?\d+$"
N_FIELDS = len(RAW_COLUMNS)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"')
    inner = F.regexp_replace(F.substring(f, 2, 1 << 30), r'"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).when(f == "", F.lit(None)).otherwise(f)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed, minus empty lines and header lines."""
    x = lines.withColumn("_text", F.regexp_replace("line", r"\r\z", ""))
    return x.where((F.col("_text") != "") & (F.col("line_no") != 1) & (F.col("_text") != HEADER))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each data line into its unquoted fields and the first failing check, if any."""
    x = data_lines(lines)
    well_formed = F.col("_text").rlike(LINE_RE)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_AFTER_COMMA), 1)
    x = x.withColumn("_f", F.when(well_formed, F.transform(fields, _unquote)))

    def fld(name: str) -> Column:
        return F.get("_f", RAW_COLUMNS.index(name))

    def empty_or(c: Column, pattern: str) -> Column:
        return c.isNull() | (c == "") | c.rlike(pattern)

    count_ok = well_formed & (F.size("_f") == N_FIELDS)
    id_ok = F.coalesce(fld("id").rlike(ID_RE) & fld("id").try_cast("bigint").isNotNull(), F.lit(False))
    flag_ok = empty_or(fld("arrest"), FLAG_RE) & empty_or(fld("domestic"), FLAG_RE)
    nums = ["x_coordinate", "y_coordinate", "latitude", "longitude"]
    year_ok = fld("year").isNull() | (fld("year") == "") | (fld("year").rlike(INT_RE) & fld("year").try_cast("int").isNotNull())
    num_ok = year_ok
    for c in nums:
        num_ok = num_ok & empty_or(fld(c), DECIMAL_RE)
    reason = (
        F.when(~count_ok, "field_count")
        .when(~id_ok, "bad_id")
        .when(~flag_ok, "bad_flag")
        .when(~num_ok, "bad_number")
    )
    return x.withColumn("_reason", reason)


def _typed(f: Column, dtype) -> Column:
    name = dtype.simpleString()
    if name == "boolean":
        return F.when(F.lower(f) == "true", True).when(F.lower(f) == "false", False)
    if name in ("bigint", "int", "double"):
        return F.when(f != "", f.try_cast(name))
    return f


def ingest_export_files(lines: DataFrame) -> DataFrame:
    """Valid export lines as typed incident rows with their file and line number."""
    x = parse_lines(lines).where(F.col("_reason").isNull())
    cols = [_typed(F.get("_f", i), field.dataType).alias(field.name) for i, field in enumerate(RAW_SCHEMA.fields)]
    return x.select("file_name", "line_no", *cols)


def export_line_rejects(lines: DataFrame) -> DataFrame:
    """Invalid data lines with the first failing test and the original text."""
    x = parse_lines(lines).where(F.col("_reason").isNotNull())
    return x.select("file_name", "line_no", F.col("_reason").alias("reason"), "line")
