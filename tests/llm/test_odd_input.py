"""Test that every operator handles edge-case rows, column name conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaksieve.llm.decontamination import find_contamination
from leaksieve.llm.html_text import MainTextExtractor
from leaksieve.llm.jobs import URL_RULES, build_source_weights
from leaksieve.llm.language import LanguageModel
from leaksieve.llm.line_dedup import remove_repeated_lines
from leaksieve.llm.mixing import plan_mix
from leaksieve.llm.near_duplicates import group_near_duplicates
from leaksieve.llm.personal_data import find_personal_data
from leaksieve.llm.quality_ranking import QualityRanker, with_features
from leaksieve.llm.quality_rules import QualityRules
from leaksieve.llm.url_filter import filter_urls
from leaksieve.session import materialize_as_parquet
from tests.llm.made_up import DOCUMENT_SCHEMA, edge_case_documents

CONFLICTING_COLUMNS = "key row line pos size score kept host features term group_id n_words spans _taken a.b".split()


def classify_quality(docs):
    features_df = with_features(docs)
    labels_df = docs.selectExpr("doc_id", "int(doc_id > -4) AS quality")
    return QualityRanker.from_labels(
        materialize_as_parquet(features_df), labels_df
    ).score(features_df)


def decontaminate(docs):
    return find_contamination(
        docs, docs.where("doc_id IN (-9, -3)").selectExpr("doc_id AS item_id", "text")
    )


# Name -> (operator, expected output for null text, expected output for the two duplicate rows).
OPERATORS = {
    "language": (
        lambda docs: LanguageModel.fit(docs).identify(docs),
        {"lang_pred": "und", "score": 0},
        {"lang_pred": ["aa", "aa"]},
    ),
    "urls": (
        lambda docs: filter_urls(docs, URL_RULES),
        {"host": "", "path": "", "rule": None, "verdict": "allow"},
        {"rule": ["com/", "com/"]},
    ),
    "lines": (
        remove_repeated_lines,
        {"text": None, "n_lines": 0},
        {"removed_lines": [[], [0]]},
    ),
    "html": (
        lambda docs: MainTextExtractor.fit(docs).extract(docs),
        {"text": ""},
        {"text": [row[1] for row in edge_case_documents() if row[0] == -3]},
    ),
    "rules": (
        lambda docs: QualityRules().judge(docs, QualityRules().learn_profiles(docs)),
        {"n_words": 0, "base_failed": True, "kept": False},
        {"kept": [True, True]},
    ),
    "classifier": (classify_quality, {"predicted": 0}, {"predicted": [1, 1]}),
    "mix": (
        lambda docs: plan_mix(docs, build_source_weights(docs)),
        {"size": 0, "copies": 0},
        {"copies": [3, 3]},
    ),
    "personal": (find_personal_data, {"spans": [], "masked": ""}, {"spans": [[], []]}),
    "copies": (
        group_near_duplicates,
        {"group_id": -9, "group_size": 1, "kept": True},
        {"kept": [False, True]},
    ),
    "benchmark": (
        decontaminate,
        {"n_words": 0, "n_hit": 0, "item_ids": []},
        {"n_hit": [70, 70]},
    ),
}


@pytest.fixture(scope="module")
def odd_table(spark):
    page_columns = {
        "url": F.expr("'http://a.com/' || length(text)"),
        "html": F.expr("'<article><p>' || text"),
    }
    docs = spark.createDataFrame(edge_case_documents(), DOCUMENT_SCHEMA).withColumns(
        page_columns
    )
    return materialize_as_parquet(
        docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(odd_table, name):
    operator, expected_for_null, expected_for_duplicates = OPERATORS[name]
    result_df = operator(odd_table)
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row.doc_id, row.lang, row.source) for row in rows) == Counter(
        (doc_id, lang, source) for doc_id, _, lang, source in edge_case_documents()
    )
    overwritten_columns = {
        *expected_for_null,
        *(("features", "score") if name == "classifier" else ()),
    }
    assert {
        row[column]
        for row in rows
        for column in CONFLICTING_COLUMNS
        if column not in overwritten_columns
    } == {"mine"}
    (null_row,) = (row for row in rows if row.doc_id == -9)
    assert {
        column: null_row[column] for column in expected_for_null
    } == expected_for_null
    assert {
        column: sorted(row[column] for row in rows if row.doc_id == -3)
        for column in expected_for_duplicates
    } == expected_for_duplicates


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(odd_table, name):
    operator, expected_for_null, _ = OPERATORS[name]
    result_df = operator(odd_table.limit(0))
    assert result_df.collect() == [] and set(expected_for_null) <= set(
        result_df.columns
    )
