"""Compare every batch job with its brute-force reference implementation on edge-case data."""

from pathlib import Path

import pytest

from leaksieve import plans
from leaksieve.cli import discover_jobs
from leaksieve.plans import label_quality
from leaksieve.taxonomy import Level, Taxonomy
from tests import made_up
from tests.brute_force import (
    campaigns,
    evaluation,
    grids,
    labels,
    leaks,
    shows,
    tolerances,
)
from tests.brute_force.folder import DataFolder
from tests.comparing import assert_matches_sql, assert_same_rows

JOBS_WITH_EXTRA_ARGS = {
    "classify_pending",
    "taxonomy_change_impact",
    "upsert_campaign_days",
    "upsert_show_catalog",
}
BATCH_JOBS = [
    name
    for name in discover_jobs()
    if name not in JOBS_WITH_EXTRA_ARGS and not name.startswith("stream_")
]
SQL_FILES = sorted(Path(plans.__file__).parent.glob("*.sql"))


def assert_agrees_with_brute_force(spark, dataset, job_name):
    rows = discover_jobs()[job_name](spark, dataset.path).collect()
    assert rows
    if hasattr(tolerances, job_name):
        getattr(tolerances, job_name)(dataset, rows)
    else:
        modules = (leaks, labels, evaluation, campaigns, shows, grids)
        (reference_fn,) = (
            getattr(module, job_name) for module in modules if hasattr(module, job_name)
        )
        assert_same_rows(rows, reference_fn(dataset))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_brute_force(spark, odd, name):
    assert_agrees_with_brute_force(spark, odd, name)


@pytest.mark.parametrize(
    "name",
    [
        "credential_sharing_groups",
        "daily_leak_trend",
        "export_result_lines",
        "label_drift",
        "review_backlog",
    ],
)
def test_job_handles_extreme_ids_and_timestamps(spark, tmp_path, name):
    tables = made_up.generate_edge_case_tables()
    table_names = ("text_samples", "model_calls", "review_decisions", "taxonomy")
    data_dir = made_up.write_tables(
        tmp_path, **{t: made_up.with_extreme_values(t, tables[t]) for t in table_names}
    )
    assert_agrees_with_brute_force(spark, DataFolder(data_dir), name)


@pytest.mark.parametrize("file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_sql_equivalent(spark, odd, delivered, file):
    for dataset in (odd, delivered):
        assert_matches_sql(
            discover_jobs()[file.stem](spark, dataset.path),
            file.read_text(),
            dataset.path,
        )


def test_taxonomy_change_reports_affected_labels(spark, odd):
    levels = (*odd.levels[1:], "SECRET")
    categories = ("PII", "HR", "OTHER")
    edited_taxonomy = Taxonomy(tuple(map(Level, levels)), categories)
    changes = label_quality.taxonomy_change_impact(
        spark, odd.path, edited=edited_taxonomy
    ).collect()
    assert {row.new_outcome for row in changes} == {
        "first",
        "repaired",
        "closed",
        "failed",
    }
    assert_same_rows(changes, labels.label_changes(odd, levels, categories))


def test_noop_taxonomy_change_returns_no_rows(spark, odd):
    equivalent_taxonomy = Taxonomy(tuple(map(Level, odd.levels)), odd.categories[::-1])
    assert label_quality.taxonomy_change_impact(
        spark, odd.path, edited=equivalent_taxonomy
    ).isEmpty()


def test_assert_same_rows_detects_mismatched_missing_and_duplicate_rows():
    for actual in ([(1, 0.6)], [(True, 0.5)], [], [(1, 0.5), (1, 0.5)]):
        with pytest.raises(AssertionError):
            assert_same_rows(actual, [(1, 0.5)])
