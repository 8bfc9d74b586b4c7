"""Run one corpus job on a directory of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leaksieve.llm import jobs
from leaksieve.session import build_session

JOBS = (
    jobs.judge_urls,
    jobs.extract_main_texts,
    jobs.identify_languages,
    jobs.apply_quality_rules,
    jobs.score_quality,
    jobs.report_personal_data,
    jobs.deduplicate_lines,
    jobs.group_near_copies,
    jobs.find_benchmark_passages,
    jobs.mix_sources,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m leaksieve.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="folder with a <table>.parquet for each input table"
        )
        job_parser.add_argument(
            "--out", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
