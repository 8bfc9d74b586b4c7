"""Test language identification. The vocabulary and words are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from leaksieve.llm.language import LanguageModel
from leaksieve.llm.segmentation import Lattice, VocabularyTrie
from tests.llm.made_up import DOCUMENT_SCHEMA, documents

VOCABULARY = [
    b" a",
    b"ab",
    b"aba",
    b"ba",
    b" abab",
    "é".encode(),
    *(bytes([byte]) for byte in range(256)),
]
WORDS = ["abab", "a", "babé", "ababaab", "x"]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.full(len(VOCABULARY), 3.0), 2).T


def enumerate_segmentations(remaining):
    if not remaining:
        yield []
    for token_id, token in enumerate(VOCABULARY):
        if remaining.startswith(token):
            yield from (
                [token_id, *tail]
                for tail in enumerate_segmentations(remaining[len(token) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(
            PROBABILITIES[token_ids].prod(axis=0)
            for token_ids in enumerate_segmentations(f" {w}".encode())
        )
        for w in WORDS
    ]
    assert Lattice(VocabularyTrie(VOCABULARY), pa.array(WORDS)).log_likelihoods(
        PROBABILITIES
    ) == pytest.approx(np.log(expected))


def test_expected_token_counts_match_brute_force():
    languages = np.array([0, 1, 1, 0, 1])
    counts = np.array([3, 1, 2, 5, 7])
    expected = np.zeros_like(PROBABILITIES)
    for word, language, count in zip(WORDS, languages, counts):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods = [
            math.prod(PROBABILITIES[token_ids, language]) for token_ids in segmentations
        ]
        for token_ids, likelihood in zip(segmentations, likelihoods):
            np.add.at(
                expected, (token_ids, language), count * likelihood / sum(likelihoods)
            )
    lattice = Lattice(VocabularyTrie(VOCABULARY), pa.array(WORDS))
    assert lattice.expected_uses(PROBABILITIES, languages, counts) == pytest.approx(
        expected
    )


def test_log_likelihood_includes_every_byte_of_long_word():
    actual = Lattice(
        VocabularyTrie(VOCABULARY), pa.array(["x" * 50_000])
    ).log_likelihoods(PROBABILITIES)[0]
    space_log_prob, letter_log_prob = np.log(
        PROBABILITIES[[VOCABULARY.index(b" "), VOCABULARY.index(b"x")]]
    )
    assert actual == pytest.approx(space_log_prob + 50_000 * letter_log_prob)


def test_handles_non_latin_scripts_ties_and_texts_without_letters(spark):
    train_examples = [
        ("ru", "это простой текст"),
        ("zh", "这是一个简单的文本"),
        ("b", "same words"),
        ("a", "same words"),
    ]
    model = LanguageModel.fit(
        spark.createDataFrame(
            [(0, text, lang, None) for lang, text in train_examples], DOCUMENT_SCHEMA
        )
    )
    test_texts = [
        "ПРОСТО!",
        "一个文本",
        "same",
        "12 + 3",
        "same " * 3 + "текст " * 3000,
    ]
    rows = sorted(model.identify(documents(spark, test_texts)).collect())
    assert [row.lang_pred for row in rows] == ["ru", "zh", "a", "und", "ru"]
    assert [row.score for row in rows] == pytest.approx([1, 1, 0.5, 0, 1], abs=0.01)
