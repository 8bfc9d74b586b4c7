"""File operations not covered by the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_ROW_GROUP_BYTES = 128 * 2**20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_row_groups(df: DataFrame, limit: int) -> int | None:
    """Count the Parquet row groups in the input files of ``df``, or return None if above ``limit``.

    Returns None early if the file count exceeds ``limit``. Other formats count as one row group per 128 MB.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if len(files) > limit:
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    num_row_groups = 0
    for file in files:
        fs, hadoop_path = _get_fs_and_path(spark, unquote(file))
        if file.endswith(".parquet"):
            input_file = parquet.util.HadoopInputFile.fromPath(
                hadoop_path, spark._jsc.hadoopConfiguration()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                num_row_groups += reader.getRowGroups().size()
        else:
            num_row_groups += math.ceil(
                fs.getFileStatus(hadoop_path).getLen() / _DEFAULT_ROW_GROUP_BYTES
            )
    return num_row_groups if num_row_groups <= limit else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_new_file(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Stream ``chunks`` to a new file, holding one in memory at a time. Fails if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        for chunk in chunks:
            stream.write(chunk)


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/passing-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
