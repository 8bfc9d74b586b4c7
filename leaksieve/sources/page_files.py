"""Read feed pages landed as one JSON file per fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PAGE_PATH = r"(\d+)/[^/\d]*(\d+)[^/]*\.json\z"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under ``folder`` into the ``show_pages`` schema.

    The parent folder name ends in the feed id, and the first number in the file name is the page
    number, as in ``feed-7/page-12.json``. The file modification time is used as the fetch time.
    """
    path = F.col("path")
    path_error = F.raise_error(F.concat(F.lit("no feed and page number in "), path))

    def extract_number(group: int) -> Column:
        return F.when(
            path.rlike(_PAGE_PATH), F.regexp_extract(path, _PAGE_PATH, group)
        ).otherwise(path_error)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        F.xxhash64(path, "modificationTime").alias("fetch_id"),
        extract_number(1).cast("bigint").alias("feed_id"),
        extract_number(2).cast("int").alias("page_no"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )
