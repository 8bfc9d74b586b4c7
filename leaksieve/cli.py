"""The command line. Every command writes under ``--out`` and prints the first rows as JSON lines."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import get_type_hints

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.errors import DataError, OutOfCredit
from leaksieve.operators.labelling import REVIEW_THRESHOLD
from leaksieve.plans import (
    campaigns,
    evaluation,
    grids,
    label_quality,
    labelling,
    leaks,
    learning,
    redaction,
    review,
    shows,
    streams,
)
from leaksieve.plans.live_labelling import LiveLabeller
from leaksieve.remote.calling import CallLimits
from leaksieve.remote.feed_fetcher import PageFetcher
from leaksieve.remote.hosted_model import HostedModel
from leaksieve.remote.model_client import MissingApiKey
from leaksieve.session import build_session, get_checkpoint_root
from leaksieve.sources import filesystem, json_lines, lines
from leaksieve.sources.outputs import Output
from leaksieve.sources.page_files import read_page_files
from leaksieve.sources.tables import read_table
from leaksieve.taxonomy import STANDARD_TAXONOMY, Taxonomy

_STDIN_CHUNK = 2**20
_JOB_MODULES = (
    redaction,
    leaks,
    labelling,
    label_quality,
    review,
    evaluation,
    learning,
    campaigns,
    shows,
    grids,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 2 if its input or configuration is rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leaksieve").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = args.command(spark, args, Output(spark, args.out))
    except (
        ValueError,
        DataError,
        MissingApiKey,
        OutOfCredit,
        PySparkException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    rows = result.limit(args.show + 1).select(as_json).collect()
    for (line,) in rows[: args.show]:
        print(line)
    if len(rows) > args.show:
        print(
            f"note: only the first {args.show} rows were printed; all are under {args.out}",
            file=sys.stderr,
        )
    return 0


def _run_job(spark: SparkSession, args: Namespace, output: Output) -> DataFrame:
    job = discover_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, args.data_dir, output.folder, **options)
    return output.publish(args.job, job(spark, args.data_dir, **options))


def _run_classify(spark: SparkSession, args: Namespace, output: Output) -> DataFrame:
    if args.table:
        return _label_samples(
            read_table(spark, args.table, "text_samples"), args, output
        )
    if args.lines:
        return _label_samples(lines.samples_from_lines(spark, args.lines), args, output)
    if args.text:
        return _label_samples(lines.samples_from_texts(spark, args.text), args, output)
    with filesystem.passing_folder(spark, get_checkpoint_root(spark)) as temp_dir:
        chunks = iter(
            lambda: sys.stdin.read(_STDIN_CHUNK).encode(errors="replace"), b""
        )
        filesystem.write_new_file(spark, f"{temp_dir}/stdin.txt", chunks)
        return _label_samples(
            lines.samples_from_lines(spark, temp_dir).drop("file"), args, output
        )


def _label_samples(samples: DataFrame, args: Namespace, output: Output) -> DataFrame:
    if args.calls:
        calls = read_table(output.spark, args.calls, "model_calls")
        results = labelling.label_from_log(
            samples, calls, args.taxonomy, output, args.threshold, args.strict
        )
    else:
        client = HostedModel(
            args.url, args.model, args.key_variable, args.temperature, args.timeout
        )
        limits = CallLimits(args.concurrency, args.max_tries)
        labeller = LiveLabeller(
            client,
            client.model,
            args.taxonomy,
            output,
            limits,
            strict=args.strict,
            resume=args.resume,
        )
        results = labeller.label_and_report(samples, args.threshold).labels
    parsed_redactions = F.from_json(
        "redactions", json_lines.RESULT_FIELDS["redactions"]
    )
    return results.withColumn("redactions", parsed_redactions).orderBy("sample_id")


def _run_evaluate(spark: SparkSession, args: Namespace, output: Output) -> DataFrame:
    golden_df = json_lines.read_golden_set(spark, args.golden)
    responses_df = json_lines.read_recorded_responses(spark, args.responses)
    return evaluation.evaluate(
        golden_df, responses_df, args.taxonomy, output, args.strict
    )


def _run_best_show(spark: SparkSession, args: Namespace, output: Output) -> DataFrame:
    if args.url:
        feeds = spark.createDataFrame(
            [(feed_id,) for feed_id in args.feeds], "feed_id bigint"
        )
        return shows.fetch_best_shows(
            feeds, PageFetcher(args.url), output, args.genres, args.strict
        )
    pages = (
        read_page_files(spark, args.pages)
        if args.pages
        else read_table(spark, args.table, "show_pages")
    )
    return shows.best_shows(pages, output, args.genres, args.strict)


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--out", required=True, help="folder for all that the command writes"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument(
        "--verbose", action="store_true", help="log counts and lengths"
    )

    parser = ArgumentParser(prog="leaksieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, description: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=description, description=description
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--strict", action="store_true", help="abort instead of carrying on"
        )
        return subparser

    _add_job_subcommands(
        subparsers.add_parser("run", help="run a job on a folder of Parquet tables"),
        common_parser,
    )
    _add_classify_options(
        add_command(
            "classify", _run_classify, "label texts, by default the lines on stdin"
        )
    )

    evaluate_parser = add_command(
        "evaluate", _run_evaluate, "score recorded answers in JSON-lines files"
    )
    evaluate_parser.add_argument("golden")
    evaluate_parser.add_argument("responses")
    evaluate_parser.add_argument(
        "--taxonomy",
        type=_load_taxonomy_file,
        default=STANDARD_TAXONOMY,
        help="JSON or YAML file",
    )

    best_show_parser = add_command(
        "best-show", _run_best_show, "find the best show of a genre in paged feeds"
    )
    source_group = best_show_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help="Parquet table of fetched pages")
    source_group.add_argument(
        "--pages", help="folder of files such as feed-7/page-12.json"
    )
    source_group.add_argument(
        "--url",
        help="address to fetch from, with {page_no} and perhaps {feed_id} in it",
    )
    best_show_parser.add_argument(
        "--feeds", type=int, nargs="+", default=[1], help="feed ids to fetch"
    )
    best_show_parser.add_argument(
        "--genres", nargs="+", default=list(shows.DEFAULT_GENRES)
    )
    return parser


def _add_classify_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--text", action="append", help="a text to label; may be repeated"
    )
    source_group.add_argument("--lines", help="file or folder with one sample per line")
    source_group.add_argument("--table", help="Parquet table of samples")
    response_group = parser.add_mutually_exclusive_group(required=True)
    response_group.add_argument(
        "--calls", help="Parquet log of model calls to take the answers from"
    )
    response_group.add_argument(
        "--url", help="base address of a chat-completions service"
    )
    parser.add_argument("--model", help="name of the hosted model")
    parser.add_argument(
        "--key-variable", default=HostedModel.key_variable, help="default: %(default)s"
    )
    parser.add_argument("--temperature", type=float, default=HostedModel.temperature)
    parser.add_argument(
        "--timeout", type=float, default=HostedModel.timeout, help="seconds per call"
    )
    parser.add_argument(
        "--concurrency",
        type=int,
        default=CallLimits.concurrency,
        help="calls at a time",
    )
    parser.add_argument("--max-tries", type=int, default=CallLimits.max_tries)
    parser.add_argument(
        "--resume", action="store_true", help="reuse the answers logged under --out"
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=REVIEW_THRESHOLD,
        help="confidence to flag below",
    )
    parser.add_argument(
        "--taxonomy",
        type=_load_taxonomy_file,
        default=STANDARD_TAXONOMY,
        help="JSON or YAML file",
    )


def _add_job_subcommands(parser: ArgumentParser, common_parser: ArgumentParser) -> None:
    """Add a subcommand per job, with an option for each of its keyword-only parameters."""
    kwargs_by_type = {
        bool: {"action": "store_true"},
        Sequence[str]: {"nargs": "+"},
        str | None: {"type": str},
        Taxonomy: {"type": _load_taxonomy_file},
        datetime: {"type": _parse_utc_time},
    }
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=_run_job)
        subparser.add_argument(
            "data_dir", help="folder with a <table>.parquet for each input table"
        )
        for option in _get_job_options(job):
            option_type = get_type_hints(job)[option.name]
            required = option.default is option.empty
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                required=required,
                default=option.default,
                help=None if required else "default: %(default)s",
                **kwargs_by_type.get(option_type, {"type": option_type}),
            )


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _load_taxonomy_file(path: str) -> Taxonomy:
    try:
        return Taxonomy.from_file(path)
    except (OSError, KeyError, ValueError) as error:
        raise ArgumentTypeError(f"cannot use {path}: {error!r}") from None


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
