"""Validation of raw model responses against the answer schema and the taxonomy."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.functions import strict_json
from leaksieve.operators.columns import evaluate_once
from leaksieve.taxonomy import Taxonomy

ANSWER_FIELDS = ("sensitivity", "category", "risk_score", "confidence", "rationale")
VERDICTS = ("valid", "invalid_json", "schema_error", "bad_sensitivity", "bad_category")

_NUMBER_IN_STRING = f" *({strict_json.DECIMAL}) *"


def judge(frame: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Parse and validate ``response``, replacing it with a ``verdict`` and the five typed answer fields.

    The fields are null if the answer fails schema validation. They are retained if it only fails
    taxonomy validation, so that the invalid label can be reported or fed back to the model.
    """
    passthrough_cols = [name for name in frame.columns if name != "response"]
    frame = strict_json.with_members(frame, "response", ANSWER_FIELDS, "_members")
    for projection in _build_parsing_steps():
        frame = frame.withColumns(projection)
    taxonomy_verdict = validate_taxonomy_terms(
        F.col("sensitivity"), F.col("category"), taxonomy
    )
    return evaluate_once(
        frame,
        passthrough_cols,
        verdict=F.coalesce("_fault", taxonomy_verdict),
        **_build_typed_fields(),
    )


def validate_taxonomy_terms(
    sensitivity: Column, category: Column, taxonomy: Taxonomy
) -> Column:
    """Check the labels of a schema-valid answer against the taxonomy and return the verdict."""
    return (
        F.when(~taxonomy.is_level(sensitivity), "bad_sensitivity")
        .when(~taxonomy.is_category(category), "bad_category")
        .otherwise("valid")
    )


def judge_calls(calls: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Apply ``judge`` to the successful (HTTP 200) calls in a call log, without deduplicating."""
    return judge(calls.where("http_status = 200"), taxonomy)


def extract_typed_answers(judged_calls: DataFrame) -> DataFrame:
    """Return one row per call with its verdict and answer fields, which are null for invalid answers."""
    fields = (
        f"if(verdict = 'valid', {name}, NULL) AS {name}" for name in ANSWER_FIELDS
    )
    return judged_calls.selectExpr("call_id", "verdict", *fields).dropDuplicates(
        ["call_id"]
    )


@cache
def _build_parsing_steps() -> list[dict[str, Column]]:
    response = F.col("response")
    members = F.col("_members")
    has_valid_values = """
        sensitivity IS NOT NULL AND category IS NOT NULL AND rationale IS NOT NULL
        AND risk_score >= 0 AND risk_score <= 100 AND risk_score = rint(risk_score)
        AND confidence >= 0 AND confidence <= 1
    """
    matches_schema = F.expr(has_valid_values) & strict_json.has_exact_keys(
        response, ANSWER_FIELDS
    )
    error_type = F.when(strict_json.is_json(response), "schema_error").otherwise(
        "invalid_json"
    )
    return [
        {
            "sensitivity": strict_json.as_string(members.sensitivity),
            "category": strict_json.as_string(members.category),
            "risk_score": strict_json.as_number(members.risk_score, _NUMBER_IN_STRING),
            "confidence": strict_json.as_number(members.confidence, _NUMBER_IN_STRING),
            "rationale": strict_json.as_string(members.rationale),
        },
        {"_fault": F.when(~matches_schema.eqNullSafe(True), error_type)},
    ]


@cache
def _build_typed_fields() -> dict[str, Column]:
    fields = {
        name: F.expr(f"if(_fault IS NULL, {name}, NULL)") for name in ANSWER_FIELDS
    }
    return fields | {"risk_score": fields["risk_score"].cast("int")}
