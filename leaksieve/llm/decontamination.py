"""Detect benchmark contamination in training documents, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.llm.frames import pack_with_key, stored, unpack_rows, workspace
from leaksieve.llm.phrase_index import PhraseIndex, terms
from leaksieve.operators.skew import broadcast_or_salted_join

# Writers buffer one row group at a time, and small groups have few enough terms for dictionary encoding.
_POSTINGS_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "1000000",
    "compression": "zstd",
}


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Add ``n_words, n_hit, hit_spans, item_ids``, describing each document's overlap with the benchmark.

    Each benchmark item (``item_id, text``) is split into n-grams of ``ngram_size`` words; a shorter item
    is a single n-gram, if it has words. A match may contain up to ``slop`` extra words. Every word in a
    match counts as a hit. ``hit_spans`` contains the merged ranges of hit words, zero-based with ``stop``
    exclusive. ``item_ids`` contains the distinct ids of the matched items as sorted strings.

    Null or empty text has no words; all other text is searched in full. Items with a null id produce hits
    but are omitted from ``item_ids``. Duplicate documents get the same result; duplicate items count once.
    """
    if ngram_size < 1:
        raise ValueError("window_words must be at least 1")
    packed_df = pack_with_key(docs_df)
    with workspace(docs_df.sparkSession, _POSTINGS_WRITE_OPTIONS) as store:
        index = PhraseIndex.build(packed_df.select("key", "row.text"), store)
        ngrams_df = store(_build_word_windows(benchmark_df, ngram_size))
        matches_df = store(
            index.search(ngrams_df.select("phrase", "terms").distinct(), slop, store)
        )
        item_hits_df = broadcast_or_salted_join(
            matches_df, ngrams_df.select("phrase", "item_id"), ["phrase"], ["key"]
        )
        item_ids_df = item_hits_df.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        summary_df = stored(
            index.lengths().join(
                _merge_spans(matches_df).join(item_ids_df, "key"), "key", "left"
            )
        )
    return unpack_rows(
        packed_df.join(summary_df.hint("shuffle_hash"), "key", "left"),
        n_words=F.expr("coalesce(n_words, 0L)"),
        n_hit=F.expr("coalesce(n_hit, 0L)"),
        hit_spans=F.expr("coalesce(spans, array())"),
        item_ids=F.expr("coalesce(item_ids, array())"),
    )


def _build_word_windows(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    return (
        benchmark_df.select(
            F.col("item_id").cast("string").alias("item_id"),
            terms("text").alias("terms"),
        )
        .where("size(terms) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(terms) - {ngram_size - 1}, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(terms, first, {ngram_size}) AS terms")
        .distinct()
        .selectExpr("*", "xxhash64(terms) AS phrase")
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(
            F.expr("sum(stop - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, stop))) spans"),
        )
    )
