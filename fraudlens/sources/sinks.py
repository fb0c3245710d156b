"""Writers for processed tables and reports. Every writer replaces earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write a processed table as Parquet, replacing any earlier one."""
    df.write.mode("overwrite").parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small aggregate as one headered CSV file (the input is a report-sized table)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one text document (a JSON report) through the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
