"""Tests for strict JSON parsing of model responses and feed pages. All malformed JSON is synthetic."""

import random

from leaksieve.operators.answers import judge
from leaksieve.operators.feed_pages import parse_fetches
from leaksieve.taxonomy import STANDARD_TAXONOMY
from tests import made_up
from tests.brute_force import labels, shows
from tests.comparing import assert_same_rows
from tests.made_up import answer

JSON_FRAGMENTS = [
    *'{}[]",:\\ \n1-.e',
    "",
    "null",
    "NaN",
    "+INF",
    ',{"a":1}',
    '"end"',
    "]}",
    "\xa0",
]


def corrupt_json(rng, text):
    """Apply up to two random edits to ``text``, mostly at its ends or next to JSON delimiters."""
    for _ in range(rng.randint(0, 2)):
        boundaries = [
            i + offset
            for i, c in enumerate(text)
            if c in '{}[],:"'
            for offset in (0, 1)
        ]
        pos = rng.choice(
            [
                0,
                len(text),
                rng.randint(0, len(text)),
                *rng.choices(boundaries or [0], k=5),
            ]
        )
        text = text[:pos] + rng.choice(JSON_FRAGMENTS) + text[pos + rng.randint(0, 1) :]
    return text


def judge_responses(spark, responses):
    return judge(
        spark.createDataFrame(list(enumerate(responses)), "id int, response string"),
        STANDARD_TAXONOMY,
    )


def test_first_matching_verdict_takes_precedence(spark):
    expected_verdicts = {
        f" {answer(risk_score='90', confidence=True)}\n": "valid",
        '{"category": "nonsense", ' + answer()[1:]: "valid",
        answer() + " Hope that helps.": "invalid_json",
        answer(confidence=float("nan")): "schema_error",
        answer(sensitivity="nonsense", extra=1): "schema_error",
        answer(rationale=12): "schema_error",
        answer(sensitivity="public", category="nonsense"): "bad_sensitivity",
        answer(category="PII "): "bad_category",
    }
    rows = judge_responses(spark, expected_verdicts).orderBy("id").collect()
    assert [row.verdict for row in rows] == list(expected_verdicts.values())
    assert (rows[0].risk_score, rows[0].confidence) == (90, 1.0)


def test_pathological_responses_do_not_fail_job(spark):
    pathological = [
        "[" * 200_000,
        '{"a":' * 200_000,
        '"' + r"\"" * 200_000,
        answer(risk_score="9" * 200_000),
    ]
    long_but_valid = answer(rationale='\\"' * 200_000)
    verdicts = [
        row.verdict
        for row in judge_responses(spark, [*pathological, long_but_valid])
        .orderBy("id")
        .collect()
    ]
    assert verdicts == ["invalid_json"] * 3 + ["schema_error", "valid"]


def test_fuzzed_response_validation_matches_strict_parser(spark):
    rng = random.Random(1)
    responses = [corrupt_json(rng, made_up.response(rng) or "") for _ in range(20_000)]
    verdicts = (
        labels.validate_response(
            text, STANDARD_TAXONOMY.level_names, STANDARD_TAXONOMY.categories
        )
        for text in responses
    )
    expected = [
        (n, v["verdict"], *map(v.get, labels.FIELDS)) for n, v in enumerate(verdicts)
    ]
    assert_same_rows(judge_responses(spark, responses), expected)


def test_fuzzed_page_parsing_matches_strict_parser(spark):
    rng = random.Random(2)
    bodies = [
        corrupt_json(rng, made_up.generate_page_body(rng) or "") for _ in range(10_000)
    ]
    fetches_df = made_up.create_dataframe(
        spark,
        "show_pages",
        [(n, 1, 1, made_up.START_TIME, b) for n, b in enumerate(bodies)],
    )
    for row in parse_fetches(fetches_df).collect():
        page = shows.parse_page(bodies[row.fetch_id])
        assert row.readable == (page is not None), bodies[row.fetch_id]
        records = (
            map(shows.typed, page["data"])
            if page and isinstance(page.get("data"), list)
            else []
        )
        expected = [
            tuple(map(r.get, ("show_id", "name", "genre", "rating", "problem")))
            for r in records
        ]
        assert list(map(tuple, row.shows or [])) == expected, bodies[row.fetch_id]


DEEP, LONG = "[" * 1100 + "]" * 1100, "1" * 1100


def test_validates_responses_exceeding_spark_parser_limits(spark):
    expected_verdicts = {
        answer(confidence=0.25).replace("0.25", f"0.{LONG}"): "valid",
        answer(risk_score=77).replace("77", LONG): "schema_error",
        f'{{"rationale": {DEEP}, {answer()[1:]}': "valid",
        f'{{"{"k" * 60_000}": 1}}': "schema_error",
        "[" * 100_000 + "]" * 100_000: "schema_error",
        DEEP.replace("[]", "[1 2]"): "invalid_json",
        DEEP.replace("[]", '["]"}'): "invalid_json",
        f"0{LONG}": "invalid_json",
    }
    rows = judge_responses(spark, expected_verdicts).orderBy("id").collect()
    assert [row.verdict for row in rows] == list(expected_verdicts.values())
    assert rows[0].confidence == float(f"0.{LONG}")


def test_element_exceeding_parser_limits_does_not_invalidate_page(spark):
    valid_show = '{"name": "Ñ", "genre": "Drama", "imdb_rating": 7.5, "id": 3}'
    body = f'{{"total_pages": 2, "data": [{DEEP}, {valid_show}, {valid_show.replace("3", LONG)}]}}'
    page = parse_fetches(
        made_up.create_dataframe(
            spark, "show_pages", [(1, 1, 1, made_up.START_TIME, body)]
        )
    ).first()
    assert page.total_pages == 2 and page.shows[0].problem == "not_object"
    assert page.shows[1:] == [
        (3, "Ñ", "Drama", 7.5, None),
        (None, "Ñ", "Drama", 7.5, None),
    ]
