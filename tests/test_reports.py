"""Tests for report job options and side outputs. All names and responses are synthetic."""

import json
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest

from leaksieve.errors import DataError
from leaksieve.operators import campaigns, evaluation
from leaksieve.plans import grids, shows
from leaksieve.plans.campaigns import ad_event_reconciliation
from leaksieve.plans.evaluation import evaluate_golden_set
from leaksieve.plans.leaks import scan_table_columns
from tests import made_up
from tests.brute_force import campaigns as plain_campaigns
from tests.brute_force import grids as plain_grids
from tests.brute_force import shows as plain_shows
from tests.comparing import assert_same_rows


def published(output, name):
    return output.spark.read.parquet(output.current(name))


def test_failure_report_uses_exact_matching_unless_lenient(spark):
    customers = [(1, "Zed", "Z"), (2, "ána", "A"), (3, "Bo", "B")]
    events = [(None, campaign, "failure") for campaign in (1, 1, 2, 2, 3)] + [
        (None, 3, "FAÍLURE")
    ]
    input_dfs = (
        made_up.create_dataframe(spark, "ad_events", events),
        made_up.create_dataframe(
            spark, "ad_campaigns", [(n, n, None) for n in (1, 2, 3)]
        ),
        made_up.create_dataframe(spark, "ad_customers", customers),
    )
    exact_df = campaigns.failing_customers(*input_dfs, threshold=1)
    assert exact_df.collect() == [(1, "Zed Z", 2), (2, "ána A", 2)]
    lenient_df = campaigns.failing_customers(*input_dfs, threshold=1, lenient=True)
    assert [row.customer for row in lenient_df.collect()] == ["ána A", "Bo B", "Zed Z"]


def test_every_unlinked_event_is_quarantined(spark, odd, output):
    ad_event_reconciliation(spark, odd.path, output.folder)
    events = plain_campaigns.events(odd)
    unlinked_events = [
        (e.dt, e.campaign_id, e.status, e.link) for e in events if e.link != "linked"
    ]
    assert len({reason for *_, reason in unlinked_events}) == 4
    assert_same_rows(published(output, "unlinked_events"), unlinked_events)


def test_accuracy_rounds_half_to_even(spark):
    correct_counts = range(1, 2000, 2)
    rows = [
        (str(n), "A", predicted, weight)
        for n in correct_counts
        for predicted, weight in (("A", n), ("B", 2000 - n))
    ]
    cases_df = spark.createDataFrame(
        rows, "model string, expected string, predicted string, weight bigint"
    )
    accuracy = {
        int(row.model): row.accuracy
        for row in evaluation.class_metrics(cases_df).collect()
    }
    assert accuracy == {n: float(round(Fraction(n, 2000), 3)) for n in correct_counts}


def test_evaluation_writes_one_report_per_model(spark, odd, output):
    evaluate_golden_set(spark, odd.path, output.folder)
    reports = [
        json.loads(file.read_text())
        for file in Path(output.current("metrics")).glob("*/*.json")
    ]
    assert sorted(report["model"] for report in reports) == ["B", "a/b", "c", "d"]
    assert all(
        sum(level["support"] for level in r["per_class"]) == r["n"] for r in reports
    )
    assert published(output, "unanswered").where("model = 'idle'").count() == len(
        odd.rows("golden_set")
    )


def test_requested_genres_are_trimmed_and_case_folded(spark, odd, output):
    best_shows_df = shows.best_show_in_genre(
        spark, odd.path, output.folder, genres=[" STRAßE"]
    )
    best_per_genre = plain_shows.stream_best_per_genre(odd)
    expected = [
        (feed, " STRAßE", *show)
        for feed, genre, *show in best_per_genre
        if genre == "strasse"
    ]
    assert_same_rows(best_shows_df.where("rating IS NOT NULL"), expected)
    assert_same_rows(
        published(output, "missing_pages"), plain_shows.feed_page_gaps(odd)
    )
    unreadable_count = len(odd.distinct("show_pages", "fetch_id")) - len(
        plain_shows.readable(odd)
    )
    assert published(output, "unreadable_pages").count() == unreadable_count


def test_page_gap_detection_scales_to_two_billion_declared_pages(spark, tmp_path):
    last_page = 2**31 - 1
    bodies = {
        1: json.dumps({"total_pages": last_page}),
        70_000: None,
        200_000: "{}",
        last_page: None,
    }
    fetches = [
        (page, 1, page, made_up.START_TIME, body) for page, body in bodies.items()
    ]
    gaps_df = shows.feed_page_gaps(
        spark, made_up.write_tables(tmp_path, show_pages=fetches)
    )
    assert sorted(gaps_df.collect()) == [
        (1, 2, 199_999, last_page, 1),
        (1, 200_001, last_page, last_page, 1),
    ]


def test_solve_boards_matches_hand_computed_counts(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, boards=[(1, [[1, 0, 0, 0], [0, 0, 1, 0], [1, 0, 0, 0]])]
    )
    (board,) = grids.solve_boards(spark, data_dir, strict=True).collect()
    assert board.counts == [[9, 2, 1, 1], [2, 3, 9, 1], [9, 2, 1, 1]]


def test_invalid_boards_cells_and_grids_are_quarantined(spark, odd, output):
    for job in (
        grids.solve_boards,
        grids.grid_neighbour_counts,
        grids.solve_dense_grids,
    ):
        job(spark, odd.path, output.folder)
    problem_counts = Counter(
        row.problem for row in published(output, "invalid_boards").collect()
    )
    assert problem_counts == {"not_a_list": 3, "ragged": 3, "bad_cell": 2}
    assert published(output, "bad_cells").count() == 3
    invalid_grids = [row[:1] for row in plain_grids.grid_violations(odd) if not row[-1]]
    assert_same_rows(published(output, "rejected_grids"), invalid_grids)


@pytest.mark.parametrize(
    "job",
    [
        evaluate_golden_set,
        shows.best_show_in_genre,
        grids.solve_boards,
        grids.grid_violations,
    ],
)
def test_strict_jobs_abort_on_invalid_data(spark, odd, job):
    with pytest.raises(DataError):
        job(spark, odd.path, strict=True)


def test_column_scan_accepts_arbitrary_tables(spark, odd):
    findings_df = scan_table_columns(spark, odd.path, tables=["customer", "grid_cells"])
    assert findings_df.collect() == [("customer", "odd.name", 1, 1, 2, "EMAIL")]
