"""Tests for the command-line interface. All texts and responses are synthetic."""

import io
import json

import pytest

from leaksieve.cli import main
from tests import made_up
from tests.made_up import answer, call


@pytest.fixture
def run(spark, output, capsys):
    def run_cli(*args):
        assert main([*map(str, args), "--out", output.folder]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_job_accepts_keyword_parameters_as_options(run, odd, output):
    assert {
        row["pos"] for row in run("run", "top_shows_per_genre", odd.path, "--keep", 2)
    } == {1, 2}
    assert output.current("top_shows_per_genre")


@pytest.mark.parametrize("source", ["text", "lines", "stdin"])
def test_classify_reads_from_argument_file_or_stdin(run, tmp_path, monkeypatch, source):
    made_up.write_parquet(
        tmp_path / "calls.parquet", "model_calls", [call(1, 1, answer())]
    )
    (tmp_path / "in.txt").write_text("\nask ana@example.com\n")
    monkeypatch.setattr("sys.stdin", io.StringIO("\nask ana@example.com\n"))
    options = {
        "text": ["--text", "ask ana@example.com"],
        "lines": ["--lines", tmp_path / "in.txt"],
    }
    (result,) = run(
        "classify", *options.get(source, []), "--calls", tmp_path / "calls.parquet"
    )
    assert (result["sensitivity"], result["redactions"]) == ("INTERNAL", {"EMAIL": 1})


def test_evaluate_computes_metrics_from_json_lines(run, tmp_path):
    expected = ["PUBLIC"] * 2 + ["INTERNAL", "CONFIDENTIAL"] + ["RESTRICTED"] * 4
    golden = [
        {"id": f"c{n}", "text": "t", "sensitivity": level}
        for n, level in enumerate(expected)
    ]
    predictions = [
        answer(sensitivity=level.replace("CONFIDENTIAL", "INTERNAL"))
        for level in expected
    ]
    recorded = [
        {"id": f"c{n}", "response": json.loads(prediction)}
        for n, prediction in enumerate(predictions)
    ]
    for name, records in (("golden", golden), ("recorded", recorded)):
        (tmp_path / name).write_text("\n\n".join(map(json.dumps, records)))
    rows = run("evaluate", tmp_path / "golden", tmp_path / "recorded", "--strict")
    assert {(row["n"], row["accuracy"]) for row in rows} == {(8, 0.875)}
    assert {
        row["label"]: (row["precision"], row["recall"], row["support"]) for row in rows
    } == {
        "PUBLIC": (1, 1, 2),
        "INTERNAL": (0.5, 1, 1),
        "CONFIDENTIAL": (0, 0, 1),
        "RESTRICTED": (1, 1, 4),
    }


def test_best_show_defaults_to_action(run, tmp_path):
    (feed_dir := tmp_path / "pages" / "feed-1").mkdir(parents=True)
    data = [
        {"name": name, "genre": "Drama, action", "imdb_rating": 8}
        for name in ("Mu", "Alpha", "Zeta")
    ]
    (feed_dir / "page-1.json").write_text(json.dumps({"data": data}))
    rows = run("best-show", "--pages", feed_dir.parent, "--strict")
    assert rows == [
        {"feed_id": 1, "genre": "Action", "show_name": "Alpha", "rating": 8}
    ]


def test_truncated_preview_reports_output_path(spark, odd, output, capsys):
    assert (
        main(
            [
                "run",
                "top_shows_per_genre",
                odd.path,
                "--show",
                "2",
                "--out",
                output.folder,
            ]
        )
        == 0
    )
    captured = capsys.readouterr()
    assert (
        len(captured.out.splitlines()) == 2
        and f"all are under {output.folder}" in captured.err
    )


def test_invalid_input_returns_exit_code_two(spark, odd, output, capsys):
    assert (
        main(
            [
                "run",
                "classify_samples",
                odd.path,
                "--threshold",
                "2",
                "--out",
                output.folder,
            ]
        )
        == 2
    )
    assert "between 0 and 1" in capsys.readouterr().err


def test_missing_api_key_fails_before_any_request(spark, output, capsys):
    endpoint_args = [
        "--url",
        "https://model.invalid",
        "--model",
        "m",
        "--key-variable",
        "MADE_UP_UNSET_KEY",
    ]
    assert (
        main(["classify", "--text", "hello", *endpoint_args, "--out", output.folder])
        == 2
    )
    assert "no API key" in capsys.readouterr().err
    assert not any(output.versions("labels"))


def test_unreadable_taxonomy_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["evaluate", "a", "b", "--taxonomy", "absent.json", "--out", "unused"])
    assert "cannot use absent.json" in capsys.readouterr().err
