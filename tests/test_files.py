import os
import tempfile

from blotter.sources import files, tables


def test_raw_csv_round_trip(spark, small_dir):
    raw = tables.read_incidents(spark, small_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw")
    header = {c: c.replace("_", " ").title() for c in raw.columns}
    (raw.toDF(*[header[c] for c in raw.columns]).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = files.read_raw_csv(spark, out)
    assert back.columns == tables.RAW_COLUMNS
    # CSV cannot tell an empty string from a missing value, so compare with empty text read as missing
    from pyspark.sql import functions as F

    norm = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes])
    assert back.exceptAll(norm).count() == 0 and norm.exceptAll(back).count() == 0


def test_clean_csv_and_report_writers(spark, small_dir):
    from blotter.operators import clean as co

    clean = co.clean_incidents(tables.read_incidents(spark, small_dir))
    root = tempfile.mkdtemp(prefix="clean-")
    files.write_clean(clean, os.path.join(root, "parquet"))
    assert files.read_clean(spark, os.path.join(root, "parquet")).count() == clean.count()
    summary = co.cleaning_summary(tables.read_incidents(spark, small_dir), clean)
    files.write_report_csv(summary, os.path.join(root, "summary"))
    back = spark.read.option("header", True).csv(os.path.join(root, "summary"))
    assert back.count() == 1 and back.columns == summary.columns
