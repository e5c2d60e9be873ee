"""Readers of the incident tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw incident columns in export order (the 22 columns of an export file).
RAW_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("community_area", T.StringType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("updated_on", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

REVISION_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("change_kind", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``: ``name.parquet`` file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident reports with the 22 export columns in export order."""
    return read_table(spark, data_dir, "incident_reports").select(*RAW_COLUMNS)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of incident corrections, with zone-less timestamps."""
    df = read_table(spark, data_dir, "incident_revisions")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in REVISION_SCHEMA.fields])


def read_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offense_codes")


def read_police_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "police_beats")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_extract_lines")
