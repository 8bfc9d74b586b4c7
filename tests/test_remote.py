"""Tests for remote service calls using stub clients. All texts, keys and addresses are synthetic."""

import json
import random
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections import Counter
from dataclasses import replace
from importlib import import_module
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark import TaskContext

from leaksieve.errors import DataError, OutOfCredit
from leaksieve.operators import labelling
from leaksieve.operators.call_reports import retry_outcomes
from leaksieve.plans.live_labelling import (
    LiveLabeller,
    classify_files,
    classify_with_hosted_model,
)
from leaksieve.plans.shows import fetch_best_shows, fetch_feeds
from leaksieve.remote import calling
from leaksieve.remote.calling import CallFailed, CallLimits, send_over_http
from leaksieve.remote.feed_fetcher import PageFetcher
from leaksieve.remote.hosted_model import HostedModel
from leaksieve.remote.model_client import MissingApiKey
from leaksieve.session import ship_with_tasks
from leaksieve.taxonomy import STANDARD_TAXONOMY, Taxonomy
from tests import made_up
from tests.brute_force import shows
from tests.comparing import assert_same_rows, read_stored_text

ship_with_tasks(__name__)

VALID_RESPONSE = made_up.answer()
NO_BACKOFF_LIMITS = CallLimits(concurrency=1, first_pause=0)


class TaskLog:
    """File-backed log that Spark tasks write to and the test reads on the driver."""

    def __init__(self, log_dir):
        self.folder = str(log_dir)

    def add(self, entry):
        Path(self.folder, f"{uuid.uuid4().hex}.note").write_text(json.dumps(entry))

    def read(self):
        return [
            json.loads(file.read_text()) for file in Path(self.folder).glob("*.note")
        ]


def create_samples_df(spark, *texts):
    return made_up.create_dataframe(
        spark, "text_samples", [made_up.sample(n, t) for n, t in enumerate(texts)] * 2
    )


def make_chat_response(content):
    return json.dumps(
        {"choices": [{"message": {"content": content}}], "usage": {"total_tokens": 7}}
    ).encode()


@pytest.mark.parametrize("wave", [2, 100])
def test_sends_each_masked_prompt_once_with_at_most_one_repair(
    spark, output, tmp_path, wave
):
    task_log = TaskLog(tmp_path)

    def client(system, user):
        task_log.add(user)
        if "crash" in user:
            raise KeyError(user)
        return (
            "no"
            if "never" in user or "later" in user and "Error:" not in user
            else VALID_RESPONSE
        )

    samples_df = create_samples_df(spark, "ana@example.com", "later", "never", "crash")
    results_df = LiveLabeller(
        client, "m", STANDARD_TAXONOMY, output, NO_BACKOFF_LIMITS, samples_per_wave=wave
    ).label(samples_df)
    for _ in range(2):
        outcomes = sorted(
            results_df.select("sample_id", "outcome", "attempts").collect()
        )
        assert outcomes == [
            (0, "first", 1),
            (1, "repaired", 2),
            (2, "closed", 2),
            (3, "failed", 1),
        ]
    prompts = task_log.read()
    assert len(prompts) == 6 and "<sample>\n[REDACTED_EMAIL]\n</sample>" in prompts
    assert "ana@" not in str(prompts) and "crash" not in read_stored_text(output.folder)


def test_retries_only_transient_failures(spark, output):
    def client(system, user):
        raise CallFailed(json.loads(user.split()[1]))

    labeller = LiveLabeller(client, "m", STANDARD_TAXONOMY, output, NO_BACKOFF_LIMITS)
    labeller.label(create_samples_df(spark, "429", "503", "null", "400"))
    requests = (
        retry_outcomes(labeller.calls())
        .orderBy("sample_id")
        .select("outcome", "tries")
        .collect()
    )
    assert requests == [("exhausted", 4)] * 3 + [("refused", 1)]


def test_retries_failures_raised_by_separately_imported_library(spark, output):
    module_path = calling.__file__

    def client(system, user):
        sys.path.append(str(Path(module_path).parents[2]))
        raise import_module("leaksieve.remote.calling").CallFailed(503)

    labeller = LiveLabeller(client, "m", STANDARD_TAXONOMY, output, NO_BACKOFF_LIMITS)
    labeller.label(create_samples_df(spark, "text"))
    assert [row.http_status for row in labeller.calls().collect()] == [503] * 4


def test_malformed_response_affects_only_its_sample(spark, output):
    lone_surrogate_response = VALID_RESPONSE.replace('""', f'"{chr(0xD800)}"')
    responses = {
        "surrogate": lone_surrogate_response,
        "object": {"a": 1},
        "tokens": (VALID_RESPONSE, "many"),
        "nothing": None,
    }
    labeller = LiveLabeller(
        lambda system, user: responses[user.split()[1]],
        "m",
        STANDARD_TAXONOMY,
        output,
        NO_BACKOFF_LIMITS,
    )
    results = (
        labeller.label(create_samples_df(spark, *responses))
        .orderBy("sample_id")
        .collect()
    )
    assert [row.outcome for row in results] == ["first", "failed", "failed", "closed"]


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    assert list(CallLimits(first_pause=0.5).tries()) == [1, 2, 3, 4]
    assert delays == [0.5, 1, 2]


def test_strict_labeller_stops_at_first_failure(spark, output):
    labeller = LiveLabeller(
        lambda system, user: 1 / 0,
        "m",
        STANDARD_TAXONOMY,
        output,
        NO_BACKOFF_LIMITS,
        strict=True,
    )
    with pytest.raises(DataError, match="ZeroDivisionError"):
        labeller.label(create_samples_df(spark, *"abcde"))
    assert labeller.calls().count() == 1


def test_out_of_credit_fails_fast_and_resume_skips_completed_calls(
    spark, output, tmp_path
):
    task_log = TaskLog(tmp_path)
    samples_df = create_samples_df(spark, *"abcdefgh")

    def make_labeller(credit):
        def client(system, user):
            if len(task_log.read()) >= credit:
                raise CallFailed(402)
            task_log.add(user)
            return VALID_RESPONSE

        return LiveLabeller(
            client, "m", STANDARD_TAXONOMY, output, NO_BACKOFF_LIMITS, resume=True
        )

    low_credit_labeller = make_labeller(3)
    with pytest.raises(OutOfCredit):
        low_credit_labeller.label(samples_df)
    assert low_credit_labeller.calls().count() == 4
    resumed_labeller = make_labeller(100)
    assert (
        resumed_labeller.label(samples_df).where("outcome = 'first'").count()
        == len(task_log.read())
        == 8
    )
    assert resumed_labeller.calls().select("call_id").distinct().count() == 9


@pytest.mark.parametrize("change", ["text", "model", "taxonomy"])
def test_resume_relabels_sample_when_request_changes(spark, output, change):
    def label(level, text="lunch at noon", model="m", taxonomy=STANDARD_TAXONOMY):
        response = made_up.answer(sensitivity=level)
        labeller = LiveLabeller(
            lambda system, user: response,
            model,
            taxonomy,
            output,
            NO_BACKOFF_LIMITS,
            resume=True,
        )
        return labeller.label(create_samples_df(spark, text)).first().sensitivity

    overrides = {
        "text": "pwd=madeup",
        "model": "n",
        "taxonomy": Taxonomy(
            STANDARD_TAXONOMY.levels, (*STANDARD_TAXONOMY.categories, "HR")
        ),
    }
    assert label("PUBLIC") == "PUBLIC"
    assert label("RESTRICTED", **{change: overrides[change]}) == "RESTRICTED"


def test_strict_failure_stops_other_tasks(spark, output):
    def client(system, user):
        time.sleep(0.05)
        return 1 / 0 if TaskContext.get().partitionId() == 0 else VALID_RESPONSE

    labeller = LiveLabeller(
        client, "m", STANDARD_TAXONOMY, output, CallLimits(concurrency=2), strict=True
    )
    with pytest.raises(DataError):
        labeller.label(create_samples_df(spark, *"x" * 1000))
    assert labeller.calls().count() < 300


def test_classify_files_publishes_batch_report_and_summary(spark, output, tmp_path):
    (tmp_path / "in.txt").write_text("ask ana@example.com\n\n\x1c\ncrash\nlater\n")

    def client(system, user):
        return (
            1 / 0
            if "crash" in user
            else ("no" if user.endswith("later\n</sample>") else VALID_RESPONSE, 7)
        )

    rows = sorted(
        classify_files(
            str(tmp_path / "in.txt"),
            client,
            "m",
            STANDARD_TAXONOMY,
            output,
            NO_BACKOFF_LIMITS,
        ).collect()
    )
    assert [(row.pos, row.failed, row.preview) for row in rows] == [
        (1, False, "ask [REDACTED_EMAIL]"),
        (2, True, "crash"),
        (3, False, "later"),
    ]
    (summary,) = spark.read.parquet(output.current("batch_summary")).collect()
    assert (summary.samples, summary.failed, summary.pii_items, summary.tokens) == (
        3,
        1,
        1,
        21,
    )
    assert rows[0].batch_tokens == 21 and "ana@" not in read_stored_text(output.folder)


@pytest.mark.parametrize("limit", [2, 9])
def test_concurrent_calls_stay_within_limit(spark, output, tmp_path, limit):
    task_log = TaskLog(tmp_path)

    def client(system, user):
        start_time = time.time()
        time.sleep(0.1)
        task_log.add([(start_time, 1), (time.time(), -1)])
        return VALID_RESPONSE

    LiveLabeller(client, "m", STANDARD_TAXONOMY, output, CallLimits(limit)).label(
        create_samples_df(spark, *"x" * 48)
    )
    events = sorted(event for entry in task_log.read() for event in entry)
    assert 1 < max(accumulate(delta for _, delta in events)) <= limit


def test_hosted_model_requests_json_with_api_key_from_environment(monkeypatch):
    sent_requests = []

    def transport(request, timeout):
        sent_requests.append(request)
        return make_chat_response(VALID_RESPONSE)

    hosted_model = HostedModel(
        "https://model.invalid/v1/", "m", "MADE_UP_KEY", transport=transport
    )
    with pytest.raises(MissingApiKey):
        hosted_model("system", "user")
    monkeypatch.setenv("MADE_UP_KEY", "not-a-key")
    assert hosted_model("system", "user") == (VALID_RESPONSE, 7)
    (request,) = sent_requests
    assert request.full_url == "https://model.invalid/v1/chat/completions"
    assert request.get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(request.data) == {
        "model": "m",
        "temperature": 0,
        "response_format": {"type": "json_object"},
        "messages": [
            {"role": "system", "content": "system"},
            {"role": "user", "content": "user"},
        ],
    }


def test_hosted_job_logs_token_usage(spark, odd, output):
    hosted_model = HostedModel(
        "https://model.invalid",
        "m",
        None,
        transport=lambda *_: make_chat_response(VALID_RESPONSE),
    )
    labelled_count = classify_with_hosted_model(
        spark, odd.path, output.folder, hosted=hosted_model
    ).count()
    call_log_df = spark.read.parquet(
        *(version.path for version in output.versions("call_log"))
    )
    assert (
        call_log_df.selectExpr("sum(total_tokens)").first()[0] == 7 * labelled_count > 0
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: CallLimits(concurrency=0),
        lambda: CallLimits(max_tries=0),
        lambda: HostedModel("https://model.invalid", ""),
        lambda: HostedModel("https://model.invalid", "m", temperature=-1),
        lambda: HostedModel("https://model.invalid", "m", timeout=0),
    ],
)
def test_rejects_out_of_range_settings(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    "error, status",
    [(urllib.error.HTTPError("", 429, "", None, None), 429), (TimeoutError(), None)],
)
def test_http_errors_raise_call_failed(monkeypatch, error, status):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    with pytest.raises(CallFailed) as exc_info:
        send_over_http(urllib.request.Request("https://model.invalid"), 1)
    assert exc_info.value.status == status


def test_fetches_all_pages_despite_transient_failures(spark, output, tmp_path):
    task_log = TaskLog(tmp_path)

    def transport(request, timeout):
        feed, page = map(int, request.selector.strip("/").split("/"))
        is_first_attempt = [feed, page] not in task_log.read()
        task_log.add([feed, page])
        if feed == 2 or page == 2 and is_first_attempt:
            raise CallFailed(404 if feed == 2 else 503)
        if page == 3 and is_first_attempt:
            return b"<html>"
        show = {"name": f"Show {page}", "genre": "Action", "imdb_rating": page}
        return json.dumps(
            {"total_pages": 4 if page == 1 else 5, "data": [show]}
        ).encode()

    fetcher = PageFetcher(
        "https://feed.invalid/{feed_id}/{page_no}",
        NO_BACKOFF_LIMITS,
        transport=transport,
    )
    best_shows_df = fetch_best_shows(
        spark.createDataFrame([(1,), (2,)], "feed_id bigint"),
        fetcher,
        output,
        ["Action", "War"],
    )
    assert sorted(best_shows_df.collect()) == [
        (1, "Action", "found", "Show 5", 5, None),
        (1, "War", "no_match", "", None, None),
        (2, "Action", "failed", None, None, 1),
        (2, "War", "failed", None, None, 1),
    ]
    assert sorted(page for feed, page in task_log.read() if feed == 1) == [
        1,
        2,
        2,
        3,
        3,
        4,
        5,
    ]


def make_mock_feeds(spark, feed_responses, stretch_pages=64):
    """Return a DataFrame of feed IDs and a fetcher stubbed with ``feed_responses[feed][page, attempt]``."""
    attempts = Counter()

    def transport(request, timeout):
        feed, page = map(int, request.selector.strip("/").split("/"))
        attempts[feed, page] += 1
        status, body = feed_responses[feed].get(
            (page, attempts[feed, page]), (None, None)
        )
        if status != 200:
            raise CallFailed(status)
        return (body or "").encode()

    limits = CallLimits(concurrency=3, max_tries=3, first_pause=0)
    fetcher = PageFetcher(
        "https://feed.invalid/{feed_id}/{page_no}", limits, 10, transport, stretch_pages
    )
    return spark.range(len(feed_responses)).toDF("feed_id"), fetcher


def test_pagination_continues_while_total_pages_grows(spark, output):
    def make_body(page):
        show = {"name": f"S{page}", "genre": "Action", "imdb_rating": page}
        return json.dumps({"total_pages": min(page + 1, 8), "data": [show]})

    growing_feed = {(page, 1): (200, make_body(page)) for page in range(1, 10)}
    assert (
        fetch_best_shows(
            *make_mock_feeds(spark, [growing_feed], stretch_pages=3), output
        )
        .first()
        .show_name
        == "S8"
    )


@pytest.mark.parametrize("stretch_pages", [4, 64])
def test_parallel_page_range_fetch_matches_sequential_fetch(
    spark, output, stretch_pages
):
    inflated_total_feed = {
        (1, 1): (200, '{"total_pages": 2147483647}'),
        (9, 1): (200, '{"total_pages": 0}'),
    }
    feed_responses = [
        inflated_total_feed,
        {},
        *(made_up.generate_feed_responses(random.Random(seed)) for seed in range(120)),
    ]
    fetch_log_df = fetch_feeds(
        *make_mock_feeds(spark, feed_responses, stretch_pages), output, strict=False
    ).fetch_log
    expected_logs = (
        shows.fetch_log(feed, list(shows.walk(responses)))
        for feed, responses in enumerate(feed_responses)
    )
    assert_same_rows(fetch_log_df, [row for rows in expected_logs for row in rows])


def test_feeds_per_task_stay_bounded_for_large_inputs(spark, output):
    def transport(request, timeout):
        show = {
            "name": f"Task {TaskContext.get().taskAttemptId()}",
            "genre": "Action",
            "imdb_rating": 1,
        }
        return json.dumps({"data": [show]}).encode()

    fetcher = PageFetcher(
        "https://feed.invalid/{feed_id}/{page_no}",
        NO_BACKOFF_LIMITS,
        transport=transport,
    )
    best_shows = fetch_best_shows(
        spark.range(11_000).toDF("feed_id"), fetcher, output
    ).collect()
    assert sorted((row.feed_id, row.status) for row in best_shows) == [
        (feed, "found") for feed in range(11_000)
    ]
    assert max(Counter(row.show_name for row in best_shows).values()) < 3_000


def test_batched_page_range_fetch_matches_sequential_fetch(spark, output):
    feed_responses = [
        {},
        *(made_up.generate_feed_responses(random.Random(seed)) for seed in range(30)),
    ]
    feeds_df, fetcher = make_mock_feeds(spark, feed_responses, stretch_pages=8)
    fetch_log_df = fetch_feeds(
        feeds_df, replace(fetcher, stretches_per_caller=2), output, strict=False
    ).fetch_log
    expected_logs = (
        shows.fetch_log(feed, list(shows.walk(responses)))
        for feed, responses in enumerate(feed_responses)
    )
    assert_same_rows(fetch_log_df, [row for rows in expected_logs for row in rows])


def test_empty_feed_list_returns_no_shows(spark, output):
    assert fetch_best_shows(*make_mock_feeds(spark, []), output).isEmpty()


def test_unreachable_feed_raises_data_error(spark, output):
    with pytest.raises(DataError, match="page 1 of feed 0"):
        fetch_feeds(*make_mock_feeds(spark, [{}]), output)


def test_task_does_not_buffer_all_responses_in_memory(spark):
    def make_handler():
        in_memory_count = [0]

        class TrackedResponse(dict):
            def __del__(self):
                in_memory_count[0] -= 1

        def handler(row):
            in_memory_count[0] += 100
            return [TrackedResponse(held=in_memory_count[0]) for _ in range(100)]

        return handler

    responses_df = calling.call_per_row(
        spark.range(300), make_handler, "held int", concurrency=1
    )
    count, peak_in_memory = responses_df.selectExpr("count(*)", "max(held)").first()
    assert count == 30_000 and peak_in_memory < 5_000


def test_live_labeller_evaluates_samples_once(spark, output, tmp_path):
    def record_read(row):
        (tmp_path / f"read-{uuid.uuid4().hex}").touch()
        return row

    samples_rdd = spark.sparkContext.parallelize([(1, 1, 1, "hello")], 1).map(
        record_read
    )
    samples_df = spark.createDataFrame(
        samples_rdd, "sample_id bigint, batch_id bigint, line_no bigint, text string"
    )
    labels_df = LiveLabeller(
        lambda system, user: "no", "mute", STANDARD_TAXONOMY, output
    ).label(samples_df)
    assert (
        labels_df.first().outcome == "closed"
        and len(list(tmp_path.glob("read-*"))) == 1
    )


def fickle_client(system, user):
    if "crash" in user or "once" in user and "Error:" in user:
        raise CallFailed(400)
    is_invalid = (
        "never" in user or "once" in user or "later" in user and "Error:" not in user
    )
    return "no" if is_invalid else VALID_RESPONSE, 7


def test_only_rejected_samples_are_joined_to_responses_twice(
    spark, output, monkeypatch
):
    sample_counts = []
    original_pair_with_answers = labelling.pair_with_answers

    def spy_pair_with_answers(samples, judged_calls):
        sample_counts.append(samples.count())
        return original_pair_with_answers(samples, judged_calls)

    for module in ("labelling", "prompts"):
        monkeypatch.setattr(
            f"leaksieve.operators.{module}.pair_with_answers", spy_pair_with_answers
        )
    samples_df = create_samples_df(spark, "later", "never", "once", "crash", *"abcdef")
    results_df = LiveLabeller(
        fickle_client, "m", STANDARD_TAXONOMY, output, NO_BACKOFF_LIMITS
    ).label(samples_df)
    assert sample_counts == [10, 3]
    plan = results_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan
        and "Generate" not in plan
    )
    assert results_df.orderBy("sample_id").select(
        "outcome", "attempts", "tokens"
    ).collect() == [
        ("repaired", 2, 14),
        ("closed", 2, 14),
        ("failed", 2, 7),
        ("failed", 1, 0),
        *[("first", 1, 7)] * 6,
    ]


def test_labels_and_batch_report_share_one_sort(spark, output, monkeypatch):
    plans, original_write = {}, output.write

    def spy_write(name, df, *args):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(name, df, *args)

    monkeypatch.setattr(output, "write", spy_write)
    LiveLabeller(
        fickle_client, "m", STANDARD_TAXONOMY, output, NO_BACKOFF_LIMITS
    ).label_and_report(create_samples_df(spark, "a", "later"))
    assert "Exchange" not in plans["labels"] + plans["batch_report"]
    assert "Python" not in plans["labels"] + plans["batch_summary"]


def test_live_labeller_publishes_edge_case_samples_in_input_order(spark, output):
    edge_cases = [
        (None, 1, 3, "later"),
        (None, 1, 3, "later"),
        (1, None, None, "never"),
        (2, 1, 1, "crash"),
    ]
    edge_cases += [
        (3, 1, 2, None),
        (4, 1, 2, " "),
        (5, 1, 3, "once"),
        (5, 1, 3, "once"),
    ]
    long_batch = [(100 - n, 2, n, "later" if n % 3 else "fine") for n in range(1, 41)]
    samples_df = spark.createDataFrame(
        long_batch + edge_cases,
        "sample_id bigint, batch_id bigint, line_no bigint, text string",
    )
    samples_df = samples_df.selectExpr("*", "'a.txt' AS file", "'mine' AS pos")
    run = LiveLabeller(
        fickle_client, "m", STANDARD_TAXONOMY, output, NO_BACKOFF_LIMITS
    ).label_and_report(samples_df)

    files = sorted(Path(output.current("labels")).glob("part-*"))
    labels = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [label["sample_id"] for label in labels] == [
        1,
        2,
        None,
        5,
        *range(99, 59, -1),
    ]
    assert [label["outcome"] for label in labels[:4]] == [
        "closed",
        "failed",
        "repaired",
        "failed",
    ]
    assert {label["file"] for label in labels} == {"a.txt"}
    expected_positions = [
        (None, 1, 1),
        (1, 1, 2),
        (1, 2, None),
        (1, 3, 5),
        *((2, n, 100 - n) for n in range(1, 41)),
    ]
    assert_same_rows(
        run.batch_report.select("batch_id", "pos", "sample_id"), expected_positions
    )
    summary_df = run.batch_summary.select("batch_id", "samples", "failed", "tokens")
    assert_same_rows(
        summary_df, [(None, 1, 0, 14), (1, 3, 2, 21), (2, 40, 0, 7 * (40 + 27))]
    )
