"""Test MinHash signatures and near-duplicate grouping on synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leaksieve.llm.bag_minhash import MultisetBatch
from leaksieve.llm.near_duplicates import group_near_duplicates
from tests.llm.made_up import documents, replace_random_words, generate_prose


def bag_of(text):
    words = text.lower().replace(".", "").split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def make_bags(*counters):
    bag_ids, elements, weights = zip(
        *((n, *item) for n, bag in enumerate(counters) for item in bag.items())
    )
    return MultisetBatch(
        np.array(bag_ids),
        np.array(elements, np.uint64),
        np.array(weights),
        len(counters),
    )


def brute_force_duplicate_groups(texts):
    bags, groups = list(map(bag_of, texts)), list(range(len(texts)))
    for (a, x), (b, y) in combinations(enumerate(bags), 2):
        if (
            x
            and groups[a] != groups[b]
            and 9 * (x & y).total() >= 4 * (x.total() + y.total())
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return groups


@pytest.mark.parametrize(
    "a, b",
    [
        ({1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 4: 1}),
        ({1: 3}, {1: 4}),
        ({1: 700, 2: 5}, {1: 1000, 3: 90}),
        ({n: n for n in range(1, 40)}, {n: 40 - n for n in range(1, 40)}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(a, b):
    a, b = Counter(a), Counter(b)
    signature_a, signature_b = make_bags(a, b).signatures(20_000)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        (a & b).total() / (a | b).total(), abs=0.012
    )


def test_union_signature_is_elementwise_minimum_regardless_of_batch():
    a = Counter({1: 9, 2: 1})
    b = Counter({1: 2, 3: 1_000_000})
    individual = [make_bags(bag).signatures(64)[0] for bag in (a, b)]
    batched = make_bags(Counter(range(5000)), a | b, a).signatures(64)
    assert (batched[1] == np.minimum(*individual)).all() and (
        batched[2] == individual[0]
    ).all()


def test_overlaps_count_repeated_shingles():
    texts = [
        "a b " * 9,
        "",
        "a b " * 6 + "c",
        "A b.",
        "a b",
        generate_prose(random.Random(1), 9000) * 2,
    ]
    texts.append(texts[-1][:70_000])
    bags = MultisetBatch.of_shingles(pa.array(texts), 5)
    assert bags.sizes().tolist() == [bag_of(text).total() for text in texts]
    overlaps = bags.overlaps()
    for a, b in combinations(range(len(texts)), 2):
        assert overlaps[a, b] == (bag_of(texts[a]) & bag_of(texts[b])).total()


@pytest.mark.parametrize("block_documents", [256, 3])
def test_duplicate_groups_match_brute_force(spark, block_documents):
    rng = random.Random(block_documents)
    chain = [generate_prose(rng, 100)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    original = generate_prose(rng, 120)
    passage = generate_prose(rng, 60)
    texts = [
        *chain,
        *(replace_random_words(rng, original, rng.randint(1, 3)) for _ in range(70)),
        *(f"{passage} {generate_prose(rng, rng.randint(1, 25))}" for _ in range(40)),
        *(generate_prose(rng, 50) for _ in range(20)),
        *[
            "Too short",
            "too  short.",
            "too",
            "",
            "",
            "go on " * 50,
            "go on " * 45,
            "go on " * 20,
        ],
        *[generate_prose(rng, 30)] * 40,
    ]
    rng.shuffle(texts)
    grouped_df = group_near_duplicates(
        documents(spark, texts), block_documents=block_documents
    )
    groups = brute_force_duplicate_groups(texts)
    expected = [
        (n, group, groups.count(group), n == group) for n, group in enumerate(groups)
    ]
    assert (
        sorted(grouped_df.select("doc_id", "group_id", "group_size", "kept").collect())
        == expected
    )
