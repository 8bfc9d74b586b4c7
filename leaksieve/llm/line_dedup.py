"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.frames import pack_with_key, stored, unpack_rows, workspace
from leaksieve.llm.set_join import BUCKET_ROWS, SetSimilarityJoin
from leaksieve.operators.columns import evaluate_once
from leaksieve.operators.skew import prefilter_by_keys

_LINES_EXPR = r"split(row.text, '\n')"
# Hashes are nearly unique, so Parquet dictionary encoding would only add overhead.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove lines that match an earlier line from ``text``, and add ``n_lines, removed_lines``.

    Lines are split on line feeds, indexed from 0, lowercased and tokenized on ASCII whitespace. A line
    is removed if its word set has a Jaccard similarity of at least ``threshold`` with any earlier line,
    whether or not that line is kept. Lines are ordered by ``doc_id`` (nulls last, ties broken by row
    hash), then by position in the document. The result is exact for lines of any length;
    ``bucket_rows`` only affects how the work is partitioned.

    Blank lines are always kept. A null text stays null and has no lines. Among duplicate rows, only one
    keeps its lines. Rows are never dropped, even if all their text is removed.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    packed = pack_with_key(docs)
    lines = packed.selectExpr("key", f"posexplode({_LINES_EXPR}) AS (line, content)")
    with workspace(docs.sparkSession, _HASH_WRITE_OPTIONS) as store:
        join = SetSimilarityJoin(
            _words, Fraction(threshold).limit_denominator(10_000), store, bucket_rows
        )
        distinct_lines = join.distinct_sets(lines)
        near_duplicates = join.later_matches(
            distinct_lines, lambda line_ids: _fetch_line_content(packed, line_ids)
        )
        retained_lines = stored(
            _collect_lines_per_document(distinct_lines, without=near_duplicates)
        )

    removal_candidates_expr = (
        "array_except(transform(lines, (_, line) -> line), coalesce(kept, array()))"
    )
    with_removals = (
        packed.join(retained_lines.hint("shuffle_hash"), "key", "left")
        .selectExpr("row", "kept", f"coalesce({_LINES_EXPR}, array()) AS lines")
        .selectExpr(
            "row",
            "lines",
            rf"filter({removal_candidates_expr}, line -> lines[line] RLIKE '\\S') AS removed",
        )
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    columns = {
        "text": F.expr(
            rf"if(size(removed) = 0, row.text, array_join({remaining_lines_expr}, '\n'))"
        ),
        "n_lines": F.size("lines").cast("long"),
        "removed_lines": F.col("removed"),
    }
    return unpack_rows(
        evaluate_once(with_removals, ["row"], **columns),
        **{name: F.col(name) for name in columns},
    )


def _words(column: str) -> Column:
    # Splitting on a single character is much faster than on a character class, and usually sufficient.
    # Spark searches binary values several times faster than strings.
    encoded = F.col(column).cast("binary")
    lowercased = F.lower(column)
    has_control_chars = reduce(
        or_, (F.contains(encoded, F.lit(char.encode())) for char in "\t\v\f\r")
    )
    return F.when(has_control_chars, F.split(lowercased, r"\s")).otherwise(
        F.split(lowercased, " ")
    )


def _collect_lines_per_document(lines: DataFrame, without: DataFrame) -> DataFrame:
    """Return ``key, kept``: the line numbers in ``lines`` but not in ``without``, using a single shuffle."""
    combined = lines.selectExpr("key", "line", "NULL AS gone").union(
        without.selectExpr("key", "NULL", "line")
    )
    retained_lines = F.array_except(F.collect_list("line"), F.collect_list("gone"))
    return combined.repartition("key").groupBy("key").agg(retained_lines.alias("kept"))


def _fetch_line_content(packed: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Return ``key, line, content`` for ``line_ids`` by re-reading the source documents."""
    line_numbers_by_doc = line_ids.groupBy("key").agg(
        F.collect_set("line").alias("numbers")
    )
    selected_lines_expr = (
        "transform(numbers, n -> named_struct('line', n, 'content', lines[n]))"
    )
    return (
        prefilter_by_keys(packed, line_ids, "key")
        .join(line_numbers_by_doc, "key")
        .selectExpr("key", "numbers", f"explode(array({_LINES_EXPR})) AS lines")
        .selectExpr("key", f"inline({selected_lines_expr})")
    )
