"""Test the quality rules and quality classifier on synthetic prose and low-quality texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaksieve.llm import words
from leaksieve.llm.quality_ranking import (
    QualityRanker,
    build_preference_pairs,
    with_features,
)
from leaksieve.llm.quality_rules import QualityRules, jensen_shannon_distance
from leaksieve.session import materialize_as_parquet
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    documents,
    generate_low_quality_text,
    generate_prose,
)


def compute_expected_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_base_metrics_match_reference_across_batches(spark, monkeypatch):
    monkeypatch.setattr(words, "BATCH_BYTES", 900)
    rng = random.Random(5)
    chars = [*"aabé#|\N{PILE OF POO}\xa0\x1c\x85", *"     \n\n\t\v\f\r"]
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 400))) for _ in range(400)] + [
        "a a a",
        "a a a a",
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    rows = sorted(
        QualityRules().judge(documents(spark, texts), []).select(columns).collect()
    )
    assert rows == [
        (n, *compute_expected_metrics(text)) for n, text in enumerate(texts)
    ]


def test_jensen_shannon_distances():
    counts = np.array([[4, 4, 0], [0, 0, 9], [1, 0, 0], [0, 0, 0]])
    assert jensen_shannon_distance(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        [0, 1, 0.557923, 1], abs=1e-6
    )


def test_rejects_texts_that_deviate_from_language_profile(spark):
    rng = random.Random(6)
    rows = [
        (generate_prose(rng, rng.randint(50, 400), lang), lang, "kept")
        for lang in ("aa", "bb") * 30
    ]
    rows += [
        (generate_low_quality_text(rng, 300, kind), "aa", "rejected")
        for kind in range(8)
    ]
    rows += [
        (generate_prose(rng, 200, "bb"), lang, outcome)
        for lang, outcome in (("aa", "rejected"), (None, "kept"), ("cc", "kept"))
    ]
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    profiles = QualityRules().learn_profiles(docs)
    assert [profile.lang for profile in profiles] == ["aa", "bb"]
    result_rows = sorted(QualityRules().judge(docs, profiles).collect())
    assert [row.kept for row in result_rows] == [
        outcome == "kept" for *_, outcome in rows
    ]
    assert [row.profile_lang for row in result_rows[-3:]] == ["aa", "bb", "bb"]


@pytest.fixture(scope="module")
def featured(spark):
    """Return 200 documents with features and labels. Every fifth document is low quality."""
    rng = random.Random(7)
    texts = [
        (
            generate_prose(rng, rng.randint(20, 300))
            if n % 5
            else generate_low_quality_text(rng, rng.randint(20, 300), n)
        )
        for n in range(200)
    ]
    return materialize_as_parquet(
        with_features(documents(spark, texts)).withColumn(
            "quality", F.expr("int(doc_id % 5 > 0)")
        )
    )


def test_ranker_generalizes_to_unlabelled_documents(featured):
    rows = (
        QualityRanker.from_labels(featured, featured.where("doc_id < 100"))
        .score(featured)
        .collect()
    )
    assert all(
        row.predicted == row.quality == (row.score >= 0.7) and 0 <= row.score <= 1
        for row in rows
    )


def test_ranker_learns_preferences_and_applies_quantile_threshold(spark, featured):
    lengths = dict(featured.selectExpr("doc_id", "size(split(text, ' '))").collect())
    pairs = [
        sorted(random.Random(n).sample(range(200), 2), key=lengths.get)
        for n in range(600)
    ]
    ranker = QualityRanker.fit(
        featured, spark.createDataFrame(pairs[:400], "loser bigint, winner bigint")
    )
    rows = sorted(ranker.at_quantile(featured, 0.25).score(featured).collect())
    assert (
        np.mean(
            [rows[loser].score < rows[winner].score for loser, winner in pairs[400:]]
        )
        > 0.85
    )
    assert sum(row.predicted for row in rows) == 150


def test_all_documents_pass_with_single_class_labels(featured):
    ranker = QualityRanker.from_labels(featured, featured.where("quality = 0"))
    assert ranker.score(featured).where("predicted = 0").isEmpty()


def test_preference_pairs_respect_max_examples(featured):
    pairs = build_preference_pairs(featured, max_examples=10).collect()
    assert len(pairs) == 80 and all(
        winner % 5 and not loser % 5 for winner, loser in pairs
    )
