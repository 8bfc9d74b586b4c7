"""Test the corpus pipeline on synthetic documents that give each stage something to remove."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    generate_low_quality_text,
    edge_case_documents,
    generate_prose,
)

CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "row",
    "score",
    "kept",
    "size",
    "n_hit",
    "removed_lines",
]
JUNK, CLEAN = set(range(20)), set(range(20, 80))
COPY, REWRAPPED, QUOTING, WITH_NOTICE = range(100, 104)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(10)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_prose(rng, 15)
    notice = generate_prose(rng, 12)
    texts = {n: generate_low_quality_text(rng, 90, n) for n in JUNK} | {
        n: f"{generate_prose(rng, 45)}\n{generate_prose(rng, 45)}" for n in CLEAN
    }
    texts[22] += f"\n{notice}"
    texts[COPY], texts[REWRAPPED] = texts[20], texts[21].replace("\n", " ")
    texts[QUOTING], texts[WITH_NOTICE] = (
        f"{generate_prose(rng, 80)} {benchmark_text}",
        f"{notice} Again.\n{generate_prose(rng, 80)}",
    )
    rows = [
        (n, text, "aa", f"s{n % 3}") for n, text in texts.items()
    ] + edge_case_documents()
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    ).write.parquet(f"{path}/documents.parquet")
    labels_df = docs.selectExpr("doc_id", "int(doc_id NOT BETWEEN 0 AND 19) AS quality")
    labels_df.write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    mixed_rows = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    remaining_ids = JUNK | CLEAN | {COPY, REWRAPPED, QUOTING, WITH_NOTICE}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [JUNK, {COPY}, {REWRAPPED}, {QUOTING}]
    ):
        stage_df = spark.read.parquet(str(tmp_path / name))
        rows = stage_df.collect()
        remaining_ids -= removed_ids
        assert stage_df.schema == schema
        assert {
            row.doc_id for row in rows if row.doc_id is not None and row.doc_id >= 0
        } == remaining_ids
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert [
        row.text.count("\n") for row in rows if row.doc_id in (WITH_NOTICE, -3)
    ] == [0, 0]
    assert {row[:-1] for row in mixed_rows} < set(rows) and {
        row.epoch for row in mixed_rows
    } == {1, 2, 3}
    assert {row[name] for row in mixed_rows for name in CONFLICTING_COLUMNS} == {"mine"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    result_df = stage(spark, docs, folder)
    assert result_df.collect() == [] and result_df.columns == docs.columns + [
        "epoch"
    ] * (name == "source_mix")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_texts_without_words_pass_later_stages_except_source_mix(
    spark, folder, name, stage
):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(
        "doc_id < -6 OR text IS NULL"
    )
    assert set(stage(spark, docs, folder).collect()) == (
        set() if name == "source_mix" else set(docs.collect())
    )
