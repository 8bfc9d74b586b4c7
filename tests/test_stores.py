"""Tests for tables persisted across runs. All samples and model responses in this file are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaksieve.plans.campaigns import upsert_campaign_days
from leaksieve.plans.labelling import LabellingInputs, classify_pending
from leaksieve.plans.review import extend_golden_set
from leaksieve.plans.shows import upsert_show_catalog
from leaksieve.sources.tables import Tables
from leaksieve.stores import results
from leaksieve.stores.campaign_days import CampaignDayStore
from leaksieve.stores.golden import GoldenStore
from leaksieve.stores.results import ResultStore
from leaksieve.stores.show_catalog import ShowCatalog
from leaksieve.stores.verdicts import VerdictStore
from leaksieve.taxonomy import STANDARD_TAXONOMY
from tests.brute_force import campaigns, labels, shows
from tests.comparing import assert_same_rows
from tests.made_up import answer, call, create_dataframe, sample

pytestmark = pytest.mark.usefixtures("eager_combining")


def test_run_retries_failed_samples_and_skips_completed_ones(spark, output):
    def run_labelling(run_number, sample_ids, calls):
        samples_df = create_dataframe(
            spark, "text_samples", [sample(n, "text") for n in sample_ids]
        )
        calls_df = create_dataframe(spark, "model_calls", calls)
        return ResultStore(output).label_pending(
            run_number, samples_df, calls_df, STANDARD_TAXONOMY
        )

    public_response = answer(sensitivity="PUBLIC")
    assert run_labelling(1, [1, 2], [call(1, 1, answer())])
    assert run_labelling(
        2,
        [1, 2, 3, 3],
        [call(2, 1, public_response, minutes=-5), call(3, 2, public_response)],
    )
    assert not run_labelling(2, [4], [])
    stored_df = (
        ResultStore(output)
        .read()
        .select("sample_id", "sensitivity", "first_run", "last_run")
    )
    assert sorted(stored_df.collect()) == [
        (1, "INTERNAL", 1, 1),
        (2, "PUBLIC", 1, 2),
        (3, None, 2, 2),
    ]


def test_repeated_labelling_produces_same_labels(spark, odd, output):
    classify_pending(spark, odd.path, output.folder)
    expected = [
        (*row, 1, 2 if row[1] == "failed" else 1)
        for row in labels.classify_samples(odd)
    ]
    assert_same_rows(classify_pending(spark, odd.path, output.folder), expected)


def test_handles_late_and_duplicate_decisions(spark, odd, output):
    inputs = LabellingInputs(spark, odd.path)
    store = VerdictStore(output)
    store.add_results(inputs.bare_results())
    for batch_filter in ("decided_at >= '2025-03-30'", "decided_at < '2025-04-02'"):
        store.add_decisions(inputs.decisions().where(batch_filter), inputs.taxonomy)
    store.add_results(inputs.bare_results())
    assert_same_rows(store.read(), labels.merge_review_decisions(odd))
    problem_counts = Counter(
        row.problem for row in store.unusable_decisions().collect()
    )
    valid_ids = {
        d.decision_id
        for r in labels.results(odd)
        for d in labels.decisions(odd)[r.sample_id]
    }
    assert set(problem_counts) == {"unknown_sample", "bad_sensitivity", "bad_category"}
    assert problem_counts.total() + len(valid_ids) == len(
        odd.distinct("review_decisions", "decision_id")
    )


def test_handles_decision_arriving_before_its_result(spark, odd, output):
    inputs = LabellingInputs(spark, odd.path)
    store = VerdictStore(output)
    store.add_decisions(inputs.decisions(), inputs.taxonomy)
    assert store.read().isEmpty()
    assert {row.problem for row in store.unusable_decisions().collect()} == {
        "unknown_sample"
    }
    store.add_results(inputs.bare_results())
    assert_same_rows(store.read(), labels.merge_review_decisions(odd))
    unknown_ids = {
        row.sample_id
        for row in store.unusable_decisions()
        .where("problem = 'unknown_sample'")
        .collect()
    }
    assert unknown_ids.isdisjoint(result.sample_id for result in labels.results(odd))


def test_resumed_run_skips_model_calls_of_completed_samples(spark, output, monkeypatch):
    judged_sample_ids = []
    original_judge_calls = results.judge_calls

    def spy_judge_calls(calls, taxonomy):
        judged_sample_ids.append(sorted(row.sample_id for row in calls.collect()))
        return original_judge_calls(calls, taxonomy)

    monkeypatch.setattr(results, "judge_calls", spy_judge_calls)
    calls_df = create_dataframe(
        spark, "model_calls", [call(n, n, answer()) for n in range(4)]
    )
    for run_number, sample_count in enumerate((2, 4), start=1):
        samples_df = create_dataframe(
            spark, "text_samples", [sample(n, "text") for n in range(sample_count)]
        )
        ResultStore(output).label_pending(
            run_number, samples_df, calls_df, STANDARD_TAXONOMY
        )
    assert judged_sample_ids == [[0, 1], [2, 3]]


def test_relabelling_golden_record_overwrites_previous_label(spark, output):
    store = GoldenStore(output)
    for level in ("PUBLIC", "RESTRICTED", "PUBLIC"):
        store.extend(
            create_dataframe(spark, "golden_set", [(1, None, "text", level, "PII")]),
            store.read().limit(0),
        )
        assert [row.sensitivity for row in store.read().collect()] == [level]


def test_extend_golden_set_is_idempotent(spark, odd, output):
    extend_golden_set(spark, odd.path, output.folder)
    assert_same_rows(
        extend_golden_set(spark, odd.path, output.folder), labels.extend_golden_set(odd)
    )


def test_campaign_days_are_independent_of_batching_load_order_and_replays(
    spark, odd, output
):
    events_df = Tables(spark, odd.path).read("ad_events")
    for load_id in (2, 0, 2, 1):
        CampaignDayStore(output).add_load(
            events_df.where(F.pmod(F.hash("dt"), F.lit(3)) == load_id), load_id
        )
    replayed_df = upsert_campaign_days(spark, odd.path, output.folder, load_id="0")
    assert_same_rows(replayed_df, campaigns.upsert_campaign_days(odd))


def test_catalog_deduplicates_overlapping_loads(spark, odd, output):
    fetches_df = Tables(spark, odd.path).read("show_pages")
    catalog = ShowCatalog(output)
    for load_filter in ("fetched_at >= '2025-03-31'", "fetch_id % 2 = 0"):
        catalog.add_load(fetches_df.where(load_filter))
    assert_same_rows(
        upsert_show_catalog(spark, odd.path, output.folder),
        shows.upsert_show_catalog(odd),
    )
    assert Counter(row.problem for row in catalog.rejects().collect()) == {
        "unreadable_body": len(odd.distinct("show_pages", "fetch_id"))
        - len(shows.readable(odd)),
        "no_show_id": sum(
            record.show_id is None
            for record in shows.flatten_records(shows.readable(odd))
        ),
    }
