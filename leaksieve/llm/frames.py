"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from leaksieve.operators.columns import quoted
from leaksieve.operators.ordering import number_rows
from leaksieve.session import get_checkpoint_root, new_scratch_dir, temporarily
from leaksieve.sources.filesystem import passing_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(
    frame: DataFrame,
    folder: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialise ``frame`` as Parquet in shared storage, clean up its shuffle files and read it back."""
    spark = frame.sparkSession
    folder = folder or new_scratch_dir(spark)
    with temporarily(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def workspace(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    with passing_folder(spark, get_checkpoint_root(spark)) as temp_dir:
        yield lambda frame: stored(frame, f"{temp_dir}/{uuid.uuid4().hex}", options)


def pack_with_key(docs_df: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct with a unique, ordered integer ``key``.

    Keys are ordered by ``doc_id``, nulls last, with a content hash as the tie-breaker. In the common
    case where the ids are unique integers, they are used as keys directly and the rows are not shuffled.
    """
    packed_df = docs_df.select(F.struct("*").alias("row"))
    if isinstance(docs_df.select("doc_id").schema[0].dataType, IntegralType):
        row_count, distinct_id_count = docs_df.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if row_count == distinct_id_count:
            return packed_df.selectExpr("bigint(row.doc_id) AS key", "row")
    sort_cols = [F.asc_nulls_last("row.doc_id"), F.xxhash64(F.to_json("row"))]
    return number_rows(packed_df, sort_cols).selectExpr("pos AS key", "row")


def unpack_rows(frame: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing any fields with the same name."""
    passthrough_names = _exclude_names(frame.schema["row"].dataType.names, columns)
    return frame.select(
        *(F.col(f"row.{quoted(name)}") for name in passthrough_names),
        *(column.alias(name) for name, column in columns.items()),
    )


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating it once regardless of downstream filters."""
    fields = F.inline(F.array(struct_col))
    return frame.select(
        *map(quoted, _exclude_names(frame.columns, frame.select(fields).columns)),
        fields,
    )


def _exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]
