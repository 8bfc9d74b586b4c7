"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``, ``labels``
and ``benchmark``. All stages but the last preserve the input columns, including extra ones. Each row is
treated as a separate document, even with a null or duplicate id. Texts are never truncated, a null
``lang`` or ``source`` is passed through, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.llm.decontamination import find_contamination
from leaksieve.llm.frames import stored, workspace
from leaksieve.llm.jobs import load_training_labels, build_source_weights
from leaksieve.llm.line_dedup import remove_repeated_lines
from leaksieve.llm.mixing import plan_mix, repeat_documents
from leaksieve.llm.near_duplicates import group_near_duplicates
from leaksieve.llm.quality_ranking import QualityRanker, with_features
from leaksieve.session import new_scratch_dir
from leaksieve.sources.tables import Tables, spread


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and identical texts get the same prediction.
    """
    corpus = Tables(spark, sf_dir).read_spread("documents")
    with workspace(spark) as materialize:
        features_df = materialize(with_features(corpus).select("doc_id", "features"))
        ranker = QualityRanker.from_labels(
            features_df, load_training_labels(spark, sf_dir)
        )
    return (
        _apply_operator(docs, lambda df: ranker.score(with_features(df)))
        .where("predicted = 1")
        .select("doc.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Null and blank texts pass through unchanged. Duplicate
    rows that contain words are reduced to one.
    """
    deduped_df = _apply_operator(docs, remove_repeated_lines).where(
        r"size(removed_lines) = 0 OR text RLIKE '\\S'"
    )
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.expr("if(size(removed_lines) > 0, length(text), doc.n_chars)")
        updated_doc = updated_doc.withField(
            "n_chars", length.cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(updated_doc.alias("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group. Texts without words are always kept."""
    return _apply_operator(docs, group_near_duplicates).where("kept").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all documents that overlap the benchmark, including duplicates. Texts without words are kept."""
    benchmark_df = Tables(spark, sf_dir).read("benchmark")
    return (
        _apply_operator(docs, lambda df: find_contamination(df, benchmark_df))
        .where("n_hit = 0")
        .select("doc.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document up to three times with its ``epoch``.

    Texts without words are dropped, and an existing ``epoch`` column is overwritten.
    """
    plan_df = _apply_operator(
        docs, lambda df: plan_mix(df, build_source_weights(df)), "source"
    )
    mixed_df = repeat_documents(plan_df).select(
        F.col("doc").withField("epoch", F.col("epoch")).alias("doc")
    )
    return mixed_df.select("doc.*")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table and return the training mix.

    Each stage writes to a new directory, ``out_dir/<stage>``, which the next stage reads.
    If ``out_dir`` is omitted, the directories are created under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_scratch_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, spread(docs), sf_dir), f"{out_dir}/{name}")
    return docs


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *extra_cols: str
) -> DataFrame:
    """Apply ``operator``, preserving each input row in a ``doc`` struct to avoid column name collisions."""
    return operator(
        docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("doc"))
    )
