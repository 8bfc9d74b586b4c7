"""Test the corpus jobs on realistic tables, using reference SQL or accuracy on held-out rows."""

import html
import re
import zlib
from hashlib import sha256
from importlib.resources import files

import duckdb
import pandas as pd
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from leaksieve.llm import jobs
from leaksieve.llm.__main__ import main


def join_tables(result_df, dataset, *table_names):
    joined_pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns)
    for name in table_names:
        joined_pdf = joined_pdf.merge(
            pd.read_parquet(f"{dataset.path}/{name}.parquet"), on=result_df.columns[0]
        )
    return joined_pdf


@pytest.mark.parametrize(
    "job, statement, is_native",
    [
        (jobs.deduplicate_lines, "deduplicated_lines", True),
        (jobs.group_near_copies, "near_copy_classes", False),
        (jobs.find_benchmark_passages, "benchmark_passages", True),
    ],
)
def test_job_matches_reference_sql(
    spark, delivered, monkeypatch, job, statement, is_native
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = job(spark, delivered.path)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{delivered.path}/{table}.parquet'"
            )
        expected = conn.execute(
            files("leaksieve.llm")
            .joinpath(f"{statement}.sql")
            .read_text(encoding="utf-8")
        )
        assert result_df.columns == [column[0] for column in expected.description]
        assert sorted(result_df.collect()) == sorted(expected.fetchall())
    assert is_native != any(re.search("Python|Pandas|Arrow", plan) for plan in plans)


def test_language_accuracy_on_held_out_documents(spark, delivered):
    result_pdf = join_tables(
        jobs.identify_languages(spark, delivered.path), delivered, "documents"
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[
        result_pdf.held_out
    ].mean() > 0.98 and result_pdf.score.between(0, 1).all()


def test_predicts_held_out_quality_without_label_leakage(spark, delivered, tmp_path):
    result_pdf = join_tables(
        jobs.score_quality(spark, delivered.path), delivered, "labels"
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.quality == result_pdf.predicted)[
        result_pdf.held_out
    ].mean() > 0.95
    (tmp_path / "documents.parquet").symlink_to(f"{delivered.path}/documents.parquet")
    flipped_labels_pdf = result_pdf[["doc_id"]].assign(
        quality=(result_pdf.quality + result_pdf.held_out) % 2
    )
    flipped_labels_pdf.to_parquet(tmp_path / "labels.parquet")
    rerun_scores = dict(
        jobs.score_quality(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert result_pdf.score.tolist() == [
        rerun_scores[doc_id] for doc_id in result_pdf.doc_id
    ]


def test_rules_keep_good_documents_and_reject_most_bad_ones(spark, delivered):
    result_pdf = join_tables(
        jobs.apply_quality_rules(spark, delivered.path), delivered, "labels"
    )
    pass_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_extracted_text_matches_article_content(spark, delivered):
    for row in join_tables(
        jobs.extract_main_texts(spark, delivered.path), delivered, "pages"
    ).itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)


def test_url_filter_classifies_every_page(spark, delivered):
    result_pdf = join_tables(jobs.judge_urls(spark, delivered.path), delivered, "pages")
    expected_blocked = result_pdf.url.str.contains(
        r"\.example\.com/en/|\.net/es/|\.net/fr/"
    )
    assert (
        len(result_pdf) == 250
        and ((result_pdf.verdict == "block") == expected_blocked).all()
    )


def test_mix_size_matches_corpus_size(spark, delivered):
    result_pdf = join_tables(jobs.mix_sources(spark, delivered.path), delivered)
    sources_pdf = result_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources_pdf.target.sum() == pytest.approx(result_pdf["size"].sum())
    assert (
        (sources_pdf.taken - sources_pdf.target).abs() <= sources_pdf["size"] / 2
    ).all()


def test_cli_writes_job_output(spark, delivered, tmp_path):
    main(["report_personal_data", delivered.path, "--out", str(tmp_path / "out")])
    assert len(pd.read_parquet(tmp_path / "out")) == len(delivered.rows("documents"))
