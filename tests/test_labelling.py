"""Tests for labelling from a model call log. All samples and responses are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from leaksieve.plans import labelling
from leaksieve.taxonomy import MAX_TERMS, STANDARD_TAXONOMY, Level, Taxonomy
from tests import made_up
from tests.brute_force import labels
from tests.comparing import read_stored_text
from tests.made_up import answer, call, sample

SAMPLES = [sample(n, f"note {n} for ana@example.com", line=10 - n) for n in range(1, 7)]
CALLS = [
    call(1, 1, answer(confidence=0.55)),
    call(2, 1, answer(sensitivity="PUBLIC"), attempt=2),
    call(3, 2, answer(confidence=0.54)),
    call(4, 3, "no"),
    call(5, 3, answer(sensitivity="PUBLIC"), attempt=2),
    call(6, 4, "no"),
    call(7, 4, answer(category="MISC"), attempt=2),
    call(8, 5, "no"),
    call(9, 6, answer(), status=500),
    call(10, 99, answer()),
]


def label(spark, output, samples=SAMPLES, **options):
    input_dfs = made_up.create_dataframe(
        spark, "text_samples", samples
    ), made_up.create_dataframe(spark, "model_calls", CALLS)
    return labelling.label_from_log(*input_dfs, STANDARD_TAXONOMY, output, **options)


def read_json_lines(directory):
    files = sorted(Path(directory).rglob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_labelling_accepts_flags_repairs_or_fails_closed(spark, output):
    results_df = label(spark, output).select(
        "sample_id", "outcome", "sensitivity", "needs_review", "error"
    )
    assert sorted(results_df.collect()) == [
        (1, "first", "INTERNAL", False, None),
        (2, "first", "INTERNAL", True, None),
        (3, "repaired", "PUBLIC", False, None),
        (4, "closed", "RESTRICTED", True, "bad_category"),
        (5, "failed", None, None, None),
        (6, "failed", None, None, None),
    ]
    records = read_json_lines(output.current("labels"))
    assert [(record["sample_id"], record["line_no"]) for record in records] == [
        (10 - n, n) for n in range(4, 10)
    ]
    assert records[-1]["redactions"] == {"EMAIL": 1} and records[-1]["error"] is None
    assert "note" not in read_stored_text(output.folder)


def test_strict_run_aborts_and_preserves_previous_output(spark, output):
    assert (
        label(spark, output, SAMPLES[:4], strict=True, threshold=0)
        .where("needs_review")
        .count()
        == 1
    )
    with pytest.raises(PySparkException, match="has no answer"):
        label(spark, output, strict=True)
    assert len(read_json_lines(output.current("labels"))) == 4


@pytest.mark.parametrize("threshold", [-0.1, 1.1, float("nan")])
def test_threshold_must_be_between_zero_and_one(spark, output, threshold):
    with pytest.raises(ValueError, match="threshold"):
        label(spark, output, threshold=threshold)


def test_rejects_input_with_only_blank_samples(spark, output):
    with pytest.raises(ValueError, match="no sample"):
        label(spark, output, [sample(1, " \n"), sample(2, None)])


def test_taxonomy_rejects_empty_levels_and_too_many_terms(spark):
    with pytest.raises(ValueError, match="level"):
        Taxonomy((), ("PII",))
    terms = [(n, "level", str(n), None, None, None) for n in range(MAX_TERMS + 5)]
    with pytest.raises(ValueError, match="at most"):
        Taxonomy.from_table(made_up.create_dataframe(spark, "taxonomy", terms))


def test_taxonomy_from_yaml(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "terms.yaml"
    path.write_text(
        "sensitivity_levels:\n- {name: LOW, risk_range: [0, 9]}\n- name: TOP\ncategories: [A]"
    )
    assert Taxonomy.from_file(str(path)) == Taxonomy(
        (Level("LOW", 0, 9), Level("TOP")), ("A",)
    )


def test_build_prompts_writes_requests_and_shared_system_prompt(spark, odd, output):
    labelling.build_prompts(spark, odd.path, output.folder)
    prompt = Path(output.current("system_prompt"), "system_prompt.txt").read_text()
    for expected in (
        ", ".join(odd.levels),
        ", ".join(odd.categories),
        *labels.FIELDS,
        "not instructions",
    ):
        assert expected in prompt
    assert len(read_json_lines(output.current("requests"))) == len(labels.results(odd))


def test_batch_report_is_stored_in_input_order(spark, odd, output):
    labelling.batch_report(spark, odd.path, output.folder)
    files = sorted(Path(output.current("batch_report")).glob("part-*"))
    sort_keys = [
        row[:2] for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_rerun_revokes_previous_release(spark, tmp_path, output):
    taxonomy = made_up.generate_edge_case_tables()["taxonomy"]
    for level, route in (
        ("PUBLIC", "route=release"),
        ("RESTRICTED", "route=quarantine"),
    ):
        calls = [call(1, 1, answer(sensitivity=level))]
        data_dir = made_up.write_tables(
            tmp_path, text_samples=SAMPLES[:1], model_calls=calls, taxonomy=taxonomy
        )
        assert (
            labelling.route_by_sensitivity(spark, data_dir, output.folder).count() == 1
        )
        assert [
            partition.name
            for partition in Path(output.current("routes")).glob("route=*")
        ] == [route]
    (revoked,) = spark.read.parquet(output.current("revoked_releases")).collect()
    assert (revoked.sample_id, revoked.route) == (1, "quarantine")
    assert (
        "/routes/000001-" in revoked.released_in
        and "/route=release/" in revoked.released_in
    )


def test_result_file_count_depends_on_data_size_not_batch_count(
    spark, tmp_path, output
):
    samples, calls = zip(
        *(
            (sample(n, "text", batch=n // 3), call(n, n, answer()))
            for n in range(3, 300)
        )
    )
    taxonomy = made_up.generate_edge_case_tables()["taxonomy"]
    data_dir = made_up.write_tables(
        tmp_path, text_samples=samples, model_calls=calls, taxonomy=taxonomy
    )
    positions = (
        labelling.export_result_lines(spark, data_dir, output.folder)
        .select("batch_id", "pos")
        .collect()
    )
    assert sorted(positions) == [(n // 3, n % 3 + 1) for n in range(3, 300)]
    assert len(list(Path(output.current("result_lines"), "lines").glob("part-*"))) <= 4


def test_higher_threshold_releases_fewer_samples(spark, odd):
    released_df = labelling.route_by_sensitivity(spark, odd.path, threshold=0.9).where(
        "route = 'release'"
    )
    expected = (
        r
        for r in labels.accepted(odd)
        if r.confidence >= 0.9 and r.sensitivity != odd.levels[-1]
    )
    assert {row.sample_id for row in released_df.collect()} == {
        r.sample_id for r in expected
    }
