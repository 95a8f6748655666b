"""Saved pages as a DataFrame: the page table, or HTML files saved one page per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_saved_html(spark: SparkSession, path: str, glob: str = "*.html", recursive: bool = True) -> DataFrame:
    """(page_path, fetched_at, page_id, html) for every saved HTML file under ``path``.

    Files are read with the binary file source (one row per file, split across tasks by
    file) and decoded as UTF-8. ``page_id`` is a 64-bit hash of the path, and ``fetched_at``
    the file's modification time; callers join their own page metadata (kind, product URL)
    on the path.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", str(recursive).lower()).load(path))
    return files.select(
        F.col("path").alias("page_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.xxhash64("path").alias("page_id"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
    )
