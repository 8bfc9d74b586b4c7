"""Test phrase search and benchmark contamination detection against brute-force scans of synthetic texts."""

import random
import re
import string
from itertools import groupby

from leaksieve.llm.decontamination import find_contamination
from leaksieve.llm.frames import stored
from leaksieve.llm.phrase_index import PhraseIndex, terms
from tests.llm.made_up import documents, generate_prose

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def find_phrase_matches(words, phrase, slop=0):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for pos in range(start, min(start + len(phrase) + slop, len(words))):
            matched += words[pos] == phrase[matched]
            if matched == len(phrase):
                yield start, pos + 1
                break


def brute_force_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        for offset in range(max(len(tokenize(item)) - 9, bool(tokenize(item)))):
            for start, stop in find_phrase_matches(
                words, tokenize(item)[offset : offset + 10]
            ):
                hit_positions.update(range(start, stop))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    return (
        len(words),
        len(hit_positions),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(map(str, matched_ids - {None})),
    )


def test_contamination_matches_brute_force(spark):
    rng = random.Random(1)
    items = [
        (n, generate_prose(rng, size))
        for n, size in enumerate([30, 11, 10, 9, 25, 40], 7)
    ]
    items += [
        items[0],
        (7, "Ünï 42"),
        (20, "ka"),
        (21, "?!"),
        (22, None),
        (None, "no id"),
        (23, "la " * 12),
    ]
    texts = [
        "ÜNï_42",
        "ünï 42",
        "no-id",
        "la " * 9,
        "la " * 30,
        items[1][1].upper() + "\n" + items[2][1],
    ]
    for _ in range(60):
        quotes = [tokenize(rng.choice(items[:6])[1]) for _ in range(rng.randint(0, 3))]
        parts = [
            ", ".join(quote[rng.randint(0, 2) :][: rng.randint(8, 20)])
            for quote in quotes
        ]
        texts.append(
            f" {generate_prose(rng, rng.randint(0, 20), 'bb')} ".join(["", *parts])
        )
    result_df = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(items, "item_id int, text string"),
    )
    rows = sorted(
        result_df.select(
            "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
        ).collect()
    )
    assert rows == [
        (n, *brute_force_contamination(text, items)) for n, text in enumerate(texts)
    ]
    assert [row.n_hit for row in rows[:6]] == [2, 0, 2, 0, 30, 21]


def test_proximity_search_on_reopened_index(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("aaabbcde", k=40)) for _ in range(25)]
    phrases = ["a a a", "e", "d e", "b c a d", "a b a b a", "a absent"]
    index_path = str(tmp_path / "index")
    PhraseIndex.build(
        documents(spark, texts).selectExpr("doc_id AS key", "text"),
        lambda df: stored(df, index_path),
    )
    queries_df = (
        documents(spark, phrases)
        .select("doc_id", terms("text"))
        .toDF("phrase", "terms")
    )
    assert sorted(
        PhraseIndex.open(spark, index_path).search(queries_df, slop=2).collect()
    ) == [
        (key, phrase_id, *span)
        for key, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in find_phrase_matches(text.split(), phrase.split(), slop=2)
    ]


def test_indexes_every_word_without_sort_or_shuffle(spark):
    plans = []

    def capture_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    texts = [None, "", "?!", "ka ri KA", "ka ri KA", "la " * 3000]
    docs = documents(spark, texts).selectExpr("doc_id AS key", "text")
    index = PhraseIndex.build(docs, capture_plan_and_store)
    (plan,) = plans
    assert "Sort" not in plan and "Exchange" not in plan
    tokenized_rows = docs.select("key", terms("text")).collect()
    expected = [
        (term, key, pos)
        for key, doc_terms in tokenized_rows
        for pos, term in enumerate(doc_terms or [])
    ]
    assert sorted(index.postings.collect()) == sorted(expected)
    assert sorted(index.lengths().collect()) == [(3, 3), (4, 3), (5, 3000)]
