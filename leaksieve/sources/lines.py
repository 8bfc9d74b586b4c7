"""Read line-delimited text files in parallel while preserving line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaksieve.functions.text import is_non_blank, sha256, trim_white_space
from leaksieve.operators.ordering import number_rows
from leaksieve.session import (
    get_shuffle_partitions,
    temporarily,
    materialize_as_parquet,
)

# Number of low bits of a sample id that hold the line number; the high bits identify the file.
_LINE_BITS = 36

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_lines(
    spark: SparkSession,
    path: str,
    folder_columns: str | None = None,
    unit: str = "file",
    keep_mark: bool = True,
) -> DataFrame:
    """Read the non-blank lines under ``path`` as ``file``, ``pos`` and trimmed ``text``.

    Lines end at LF, CR or CRLF. ``folder_columns``, such as 'day date', declares partition columns encoded
    in folder names like ``day=2025-03-03``. ``pos`` is the 1-based position among the non-blank lines of each
    ``unit``: either a file, or a partition column whose part files are taken in numeric order.

    U+FEFF is kept as text, even at the start of a file. If ``keep_mark`` is False, a leading U+FEFF is
    treated as a byte order mark (BOM) and dropped.

    Lines are numbered within each block (input split) and then offset by the line counts of the preceding
    blocks, so a large file is never sorted in a single task. This call eagerly lists the files and computes
    the offsets once; each action on the result reads the files again.
    """
    lines_df = _read_raw_lines(spark, path, folder_columns, keep_mark)
    return _number_lines(lines_df, _compute_block_offsets(lines_df, unit))


def build_line_inventory(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with its length and hash, giving an audit record that is safe to store."""
    metadata_columns = {"n_chars": F.length("text"), "digest": sha256(F.col("text"))}
    return lines.withColumns(metadata_columns).drop("text")


def samples_from_lines(
    spark: SparkSession, path: str, batch_folders: bool = False, keep_mark: bool = True
) -> DataFrame:
    """Read the lines under ``path`` as samples to label.

    Each file is a batch, numbered in file name order. With ``batch_folders``, each partition folder
    such as ``batch_id=7`` is a batch instead.
    """
    unit = "batch_id" if batch_folders else "file"
    folder_columns = "batch_id bigint" if batch_folders else None
    lines_df = _read_raw_lines(spark, path, folder_columns, keep_mark)
    offsets_df = _compute_block_offsets(lines_df, unit)
    ranks_df = number_rows(
        offsets_df.select("_unit").distinct(), ["_unit"]
    ).withColumnRenamed("pos", "_rank")
    return _number_lines(
        lines_df.where(F.isnotnull(unit)), offsets_df.join(ranks_df, "_unit")
    ).selectExpr(
        f"shiftleft(_rank - 1, {_LINE_BITS}) + pos AS sample_id",
        "batch_id" if batch_folders else "_rank AS batch_id",
        "pos AS line_no",
        "file",
        "text",
    )


def samples_from_texts(spark: SparkSession, texts: list[str]) -> DataFrame:
    """Create a single batch of samples from a small in-memory list of texts."""
    rows = [(line_no, 1, line_no, text) for line_no, text in enumerate(texts, start=1)]
    return spark.createDataFrame(
        rows, "sample_id bigint, batch_id bigint, line_no bigint, text string"
    )


def _text_files(
    spark: SparkSession,
    path: str,
    folder_columns: str | None = None,
    separator: str | None = None,
) -> DataFrame:
    """Call ``spark.read.text``, limiting file listing to a few tasks per core instead of one per folder."""
    with temporarily(
        spark, _LISTING_PARALLELISM_SETTING, 2 * spark.sparkContext.defaultParallelism
    ):
        df = spark.read.text(path, lineSep=separator)
    for field in StructType.fromDDL(folder_columns) if folder_columns else ():
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        df = df.withColumn(field.name, value.cast(field.dataType))
    return df


def _read_raw_lines(
    spark: SparkSession, path: str, folder_columns: str | None, keep_mark: bool
) -> DataFrame:
    """Read every line as ``value``, with its ``file``, ``_block`` and ``_order`` within the block.

    With ``keep_mark``, ``_bytes`` is the line length including the terminator. Spark does not report which
    terminator it stripped, so CRLF is read as two terminators with a blank line between them.
    """
    lines_df = _text_files(
        spark, path, folder_columns, "\n" if keep_mark else None
    ).selectExpr(
        "*",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS _block",
        "_metadata.file_size AS _file_bytes",
    )
    if keep_mark:
        split_lines = F.expr(
            r"if(contains(value, '\r'), split(value, '\r'), array(value))"
        )
        lines_df = lines_df.withColumn("value", F.explode(split_lines))
    byte_length = F.octet_length("value") + 1 if keep_mark else F.lit(None).cast("int")
    return lines_df.withColumns(
        {"_bytes": byte_length, "_order": F.monotonically_increasing_id()}
    )


def _compute_block_offsets(lines: DataFrame, unit: str) -> DataFrame:
    """Compute each block's non-blank line count (``_size``) and line offset in its ``_unit`` (``_before``).

    No text is stored. ``_marked`` flags a block that starts with U+FEFF. Spark silently strips the BOM, so it
    is detected by the line lengths totalling three bytes less than the file size, or two if the last line has
    no terminator.
    """
    has_text = is_non_blank(F.col("value"))
    block_stats_df = lines.groupBy(
        F.col(unit).alias("_unit"), "file", "_block", "_file_bytes"
    ).agg(
        F.count_if(has_text).alias("_size"),
        F.min_by(has_text, "_order").alias("_opens"),
        F.sum("_bytes").alias("_bytes"),
    )
    missing_bytes = F.col("_file_bytes") - F.sum("_bytes").over(
        Window.partitionBy("file")
    )
    cumulative_window = Window.partitionBy("_unit").orderBy(
        F.length("file"), "file", "_block"
    )
    return materialize_as_parquet(
        block_stats_df.withColumn(
            "_marked", (F.col("_block") == 0) & missing_bytes.isin(2, 3)
        )
        .withColumn("_size", F.expr("if(_marked AND NOT _opens, _size + 1, _size)"))
        .withColumn("_before", F.sum("_size").over(cumulative_window) - F.col("_size"))
        .select("file", "_block", "_unit", "_marked", "_size", "_before")
    )


def _number_lines(lines: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the non-blank ``lines`` as trimmed ``text``, each with its ``pos`` in its unit."""
    block_keys = ["file", "_block"]
    has_text = is_non_blank(F.col("value"))
    block_window = Window.partitionBy("_hash", *block_keys).orderBy("_order")
    stripped_bom = F.when(
        F.col("_marked") & (F.row_number().over(block_window) == 1), _BYTE_ORDER_MARK
    )
    # The files are read twice. If the reads differ, fail rather than silently drop lines.
    pos_expr = "if(_place <= _size, _before + _place, raise_error('files changed while being read')) AS pos"
    # Paths share long prefixes, so sorting is much faster with a hash as the leading sort key.
    lines, offsets_df = (
        df.withColumn("_hash", F.xxhash64(*block_keys)) for df in (lines, offsets_df)
    )
    # An explicit partition count prevents AQE coalescing, which would cut parallelism for costly steps like masking.
    num_partitions = max(
        get_shuffle_partitions(lines.sparkSession),
        4 * lines.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        lines.drop("_bytes", "_file_bytes")
        .repartition(num_partitions, "_hash", *block_keys)
        .join(offsets_df.hint("shuffle_hash"), ["_hash", *block_keys], "left")
        .withColumn("value", F.concat_ws("", stripped_bom, "value"))
        .withColumn(
            "_place",
            F.count_if(has_text).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .where(has_text)
        .withColumn("text", trim_white_space(F.col("value")))
        .selectExpr(
            "* EXCEPT (value, _hash, _block, _order, _unit, _marked, _size, _before, _place)",
            pos_expr,
        )
    )
