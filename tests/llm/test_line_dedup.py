"""Test line deduplication against a brute-force pairwise comparison of synthetic lines."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from leaksieve.llm.frames import workspace
from leaksieve.llm.line_dedup import remove_repeated_lines
from leaksieve.llm.set_join import SetSimilarityJoin
from tests.llm.made_up import documents, replace_random_words, generate_prose


def brute_force_line_dedup(texts, threshold):
    seen = []
    for text in texts:
        removed = []
        for line_number, line in enumerate(lines := text.split("\n")):
            if words := set(re.findall(r"[^ \t-\r]+", line.lower())):
                if any(
                    len(words & other) >= threshold * len(words | other)
                    for other in seen
                ):
                    removed.append(line_number)
                seen.append(words)
        yield "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        ), len(lines), removed


def generate_near_duplicate_lines(rng):
    """Generate lines from a small vocabulary, with many pairs just above or below the similarity threshold."""
    vocabulary = [f"w{n}" for n in range(260)]
    lines = []
    for size in [1, 2, 4, 5, 8, 9, 10, 20, 45, 103, 128, 129, 160] * 2:
        variants = [rng.sample(vocabulary[: max(2 * size, 14)], size)]
        for _ in range(22):
            base_words = rng.choice(variants)
            max_edits = size // 4 + 1
            retained_words = rng.sample(
                base_words, max(len(base_words) - rng.randint(0, max_edits), 1)
            )
            variants.append(
                retained_words + rng.sample(vocabulary, rng.randint(0, max_edits))
            )
        lines += map(" ".join, variants)
    original = generate_prose(rng, 20)
    lines += [
        replace_random_words(rng, original, rng.randint(0, 3)) for _ in range(200)
    ] + ["", " \t"] * 5
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize(
    "threshold, bucket_rows", [("0.8", 1024), ("0.8", 8), ("0.6", 32)]
)
def test_line_dedup_matches_brute_force(spark, threshold, bucket_rows):
    lines = generate_near_duplicate_lines(random.Random(bucket_rows))
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    texts += [
        "one two three four five\r\n\nFOUR\tthree two one one\none two three six",
        "five one two three four",
    ]
    result_df = remove_repeated_lines(
        documents(spark, texts), float(threshold), bucket_rows
    )
    actual = [
        row[1:]
        for row in sorted(
            result_df.select("doc_id", "text", "n_lines", "removed_lines").collect()
        )
    ]
    assert actual == list(brute_force_line_dedup(texts, Fraction(threshold)))
    assert 2 in actual[-2][2] and actual[-1] == ("", 1, [0])


def test_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError):
        remove_repeated_lines(documents(spark, []), 0.5)


def test_sketches_are_sorted_unboxed_and_not_aggregated(spark):
    stored_dfs = []
    lines = [(2, 0, "a b c"), (1, 3, "a b c"), (1, 4, "d e")]
    with workspace(spark) as store:
        join = SetSimilarityJoin(
            lambda column: F.split(column, " "),
            Fraction(4, 5),
            lambda df: stored_dfs.append(df) or store(df),
        )
        sketches_df = join.distinct_sets(
            spark.createDataFrame(lines, "key bigint, line int, content string")
        )
        assert sorted(sketches_df.select("key", "line", "size").collect()) == [
            (1, 3, 3),
            (1, 4, 2),
        ]
        assert not stored_dfs[-1].schema["prefix"].dataType.containsNull
        assert (
            "Aggregate"
            not in stored_dfs[-1]._jdf.queryExecution().analyzed().toString()
        )


def test_extra_spaces_do_not_count_as_shared_tokens(spark):
    result_df = remove_repeated_lines(
        documents(spark, [" a b  c d e f g x \n a b  c d e f g y \na b c d e f g x"])
    )
    assert result_df.first().removed_lines == [2]
