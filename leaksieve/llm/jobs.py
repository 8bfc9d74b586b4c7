"""Corpus jobs. Each applies one operator to a full table in ``data_dir`` and returns a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.llm.decontamination import find_contamination
from leaksieve.llm.frames import stored
from leaksieve.llm.html_text import MainTextExtractor
from leaksieve.llm.language import LanguageModel
from leaksieve.llm.line_dedup import remove_repeated_lines
from leaksieve.llm.mixing import plan_mix
from leaksieve.llm.near_duplicates import group_near_duplicates
from leaksieve.llm.personal_data import RECOGNISERS, find_personal_data, format_spans
from leaksieve.llm.quality_ranking import QualityRanker, with_features
from leaksieve.llm.quality_rules import QualityRules
from leaksieve.llm.url_filter import UrlRule, filter_urls
from leaksieve.operators.ordering import number_rows
from leaksieve.sources.tables import Tables

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and holding out the rest."""
    docs_df = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=3, fold=1)
    )
    model = LanguageModel.fit(docs_df.where("NOT held_out"))
    return model.identify(docs_df).select("doc_id", "held_out", "lang_pred", "score")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's trust and distrust scores."""
    verdicts_df = filter_urls(Tables(spark, data_dir).read("pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, using weights learned from pages with article markup."""
    pages_df = Tables(spark, data_dir).read_spread("pages")
    return (
        MainTextExtractor.fit(pages_df)
        .extract(pages_df)
        .selectExpr("page_id", "url", "text", "bigint(length(text)) n_chars")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, diversity and consistency with the profile of its language."""
    docs_df = _read_documents(spark, data_dir)
    rules = QualityRules()
    return rules.judge(docs_df, rules.learn_profiles(docs_df)).drop(
        "text", "lang", "source"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the holdout set."""
    features_df = stored(
        with_features(_read_documents(spark, data_dir)).select("doc_id", "features")
    )
    scored_df = QualityRanker.from_labels(
        features_df, load_training_labels(spark, data_dir)
    ).score(features_df)
    return scored_df.select(
        "doc_id", _is_held_out(folds=4, fold=2).alias("held_out"), "score", "predicted"
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the high-confidence kinds."""
    kinds = [recogniser.kind for recogniser in RECOGNISERS if recogniser.certain]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, at a word Jaccard similarity threshold of 0.8."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    grouped_df = group_near_duplicates(_read_documents(spark, data_dir))
    return grouped_df.selectExpr(
        "doc_id", "group_id AS class_id", "group_size AS class_size", "kept"
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the benchmark items matched in each document."""
    benchmark_df = Tables(spark, data_dir).read("benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark_df
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs_df = _read_documents(spark, data_dir)
    return plan_mix(docs_df, build_source_weights(docs_df)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels for training, holding out a quarter of the documents."""
    return Tables(spark, data_dir).read("labels").where(~_is_held_out(folds=4, fold=2))


def build_source_weights(docs_df: DataFrame) -> DataFrame:
    """Return ``source, weight``, cycling weights 1, 2, 3 over the sources in code point order, nulls last."""
    ranked_df = number_rows(
        docs_df.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return ranked_df.selectExpr("source", "(pos - 1) % 3 + 1 AS weight")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("documents")


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
