"""Test source mixing on synthetic documents."""

import random
from collections import Counter

import pytest

from leaksieve.llm.jobs import build_source_weights
from leaksieve.llm.mixing import plan_mix, repeat_documents, allocate_budget
from tests.llm.made_up import DOCUMENT_SCHEMA


@pytest.mark.parametrize(
    "sources, budget, targets",
    [
        ([(100, 1.0), (100, 3.0)], 1, [50, 150]),
        ([(10, 1.0), (110, 1.0), (880, 1.0)], 0.9, [30, 330, 540]),
        ([(10, 5.0), (20, 1.0)], 9, [30, 60]),
        ([(0, 9.0), (50, None), (60, -1.0), (70, 2.0)], 1, [0, 0, 0, 180]),
    ],
)
def test_redistributes_excess_budget_within_epoch_limit(
    spark, sources, budget, targets
):
    allocation_df = allocate_budget(
        spark.createDataFrame(sources, "source_size bigint, weight double"), budget, 3
    )
    assert [row.target for row in sorted(allocation_df.collect())] == pytest.approx(
        targets
    )


def test_mix_meets_source_targets_and_is_deterministic(spark):
    rng = random.Random(9)
    sources = ["Z"] * 400 + ["a"] * 90 + ["b"] * 4 + ["é"] * 50 + [None] * 70
    docs = spark.createDataFrame(
        [(n, "w\t" * rng.randint(1, 60), None, s) for n, s in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    weights_df = build_source_weights(docs)
    assert dict(weights_df.collect()) == {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}
    plan_df = plan_mix(docs, weights_df)
    rows = sorted(plan_df.collect())
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        sum(len(row.text.split()) for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 30
        assert all(
            abs(row.copies - target / row.source_size) < 1 and row.copies <= 3
            for row in source_rows
        )
    assert Counter(
        repeat_documents(plan_df).select("doc_id", "epoch").collect()
    ) == Counter((row.doc_id, epoch + 1) for row in rows for epoch in range(row.copies))
    assert sorted(plan_mix(docs.repartition(7), weights_df).collect()) == rows
    assert sorted(plan_mix(docs, weights_df, seed=1).collect()) != rows
