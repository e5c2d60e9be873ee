"""File sources and sinks: raw CSV exports, the clean table, small report CSVs, JDBC reads.

Raw CSV files are read with every column as text and a declared layout (no
type inference, which would need an extra pass and guesses differently per
file), then cast by name with ``try_cast`` so junk becomes NULL instead of
failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.tables import RAW_COLUMNS, RAW_SCHEMA


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and replace each space with ``_`` in every column name."""
    return df.toDF(*[re.sub(" ", "_", c.strip().lower()) for c in df.columns])


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV exports (quotes doubled inside quoted fields; empty fields are missing).

    Returns the 22 incident columns typed as in the stored raw table.
    """
    df = (
        spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    df = normalize_column_names(df)
    cols = []
    for f in RAW_SCHEMA.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None).cast("string")
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_clean(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload a stored clean table; CSV copies are read with the clean schema, never inferred."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    from blotter.operators.clean import clean_incidents

    schema = clean_incidents(spark.createDataFrame([], RAW_SCHEMA)).schema
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def write_clean(clean: DataFrame, path: str) -> None:
    """Write every clean row, partitioned by year so date filters prune files."""
    clean.write.mode("overwrite").partitionBy("year").parquet(path)


def write_geo_subset(clean: DataFrame, path: str) -> None:
    """Write the clean rows that carry valid coordinates."""
    clean.where(F.col("has_valid_coords")).write.mode("overwrite").parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report (a summary, a cluster table) as one CSV file with a header.

    Only for results whose size is bounded by their definition (a few rows),
    so a single output file is appropriate. Array columns become text.
    """
    out = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
        for f in df.schema.fields
    ])
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_extract(df: DataFrame, path: str) -> None:
    """Write a dashboard extract as Parquet, replacing the previous one."""
    df.write.mode("overwrite").parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Read a warehouse table back over JDBC, split into ranges of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


__all__ = [
    "RAW_COLUMNS", "normalize_column_names", "read_raw_csv", "read_clean", "write_clean", "write_geo_subset",
    "write_report_csv", "write_extract", "read_jdbc",
]
