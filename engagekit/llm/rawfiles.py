"""Binary files on any file system that Spark reaches, written and read by its own sources.

Spark's text writer ends each row with a separator of the caller's choice. A format that
has a byte string which readers skip can be written with it, one file per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Size at which a file is full, as readers hold a file whole; one long document may exceed it.
FILE_BYTES = 32 << 20


def write_files(files: DataFrame, path: str, separator: str) -> None:
    """One file for each row of ``files``, whose only column is binary; ``separator`` ends it."""
    (files.select(files[0].cast("string")).write.option("maxRecordsPerFile", 1)
     .option("lineSep", separator).option("compression", "none").text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) for each file."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
