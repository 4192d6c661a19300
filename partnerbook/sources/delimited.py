"""Delimited landing files: pipe-separated text with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Marker for NULL in delimited files this library writes, so that an empty text
# value and a missing one stay different.
NULL_MARKER = "\\N"


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str = "|",
    schema: StructType | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read a delimited file with a header.

    Without a schema every column is text, as delivered; with one, values are parsed
    into its types (ids, decimals, timestamps) and malformed values become NULL. By
    default an empty field is NULL; with ``null_value`` only that marker is NULL and
    an empty field is empty text.
    """
    reader = spark.read.option("header", True).option("sep", delimiter)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, delimiter: str = "|", null_value: str = NULL_MARKER) -> None:
    """Write a table as delimited text with a header, replacing ``path``.

    NULL is written as ``null_value`` and empty text as an empty quoted field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", delimiter)
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def list_landing_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, path) of the files and folders directly under ``folder``.

    The table name is the entry's name up to its first dot. Listing goes through the
    Hadoop file system of the path, so it works for any storage Spark can read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        entries.append((name.split(".", 1)[0], status.getPath().toString()))
    return sorted(entries)
