"""Strict parsing of untrusted JSON.

``from_json`` alone is too permissive for model output or unreliable feeds: it ignores trailing
content after the first value, and a string field cannot distinguish ``12`` from ``"12"``. Every JSON
string, key or value, is therefore prefixed with a one-letter tag. All fields can then be read as text,
and the tag identifies the original strings. For duplicate keys the last value is used; unquoted NaN
and Infinity are accepted. An escaped unpaired surrogate, which Spark strings cannot represent, is
read as '?'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.functions import extreme_json
from leaksieve.functions.binding import let
from leaksieve.operators.columns import evaluate_once

_STRING_TAG = "s"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Matches a string literal, or the sign of an infinity literal that only Spark's parser accepts.
# Tagging the latter turns it into a syntax error.
_TAGGING_PATTERN = r'(?s)(")([^"\\]*+(?:\\.?[^"\\]*+)*+"?)|[+-](?=INF|(?<=\+)Inf)'

DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def is_json(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON value.

    The value is parsed as the first element of an array whose second element must be an untagged
    sentinel, which nothing in ``text`` can spoof.
    """
    items = F.from_json(
        _tag_strings("[", text, ',"end"]'), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.get(items, 1).eqNullSafe("end")


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Return the ``members`` struct of ``text`` if it is exactly one JSON object, else null."""
    first_key = _STRING_TAG + keys[0]
    parsed = F.from_json(
        _tag_strings('{"items":[', text, f',{{"{first_key}":"end"}}]}}'),
        f"items array<{_build_struct_schema(keys, _STRING_TAG)}>, broken string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"},
    )

    def extract_single_item(wrapper: Column) -> Column:
        items = wrapper["items"]
        return F.when(
            wrapper["broken"].isNull() & (F.get(items, 1)[first_key] == "end"), items[0]
        )

    return let(parsed, extract_single_item).cast(_build_struct_schema(keys))


def with_members(
    df: DataFrame, input_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col`` with ``parse_object``, even if it exceeds Spark's parser limits.

    Only long texts that Spark failed to parse are sent to the Python fallback. If such a text is valid
    JSON, ``input_col`` is overwritten with an equivalent that Spark can parse.
    """
    text = F.col(input_col)
    sanitized = F.col("_tamed")
    parsed_df = evaluate_once(df, df.columns, **{output_col: parse_object(text, keys)})
    fallback_text = F.when(
        F.isnull(output_col) & (F.length(text) >= extreme_json.MIN_FALLBACK_LENGTH),
        F.make_valid_utf8(text),
    )
    updates = {
        input_col: F.coalesce(sanitized, text),
        output_col: F.coalesce(output_col, parse_object(sanitized, keys)),
    }
    return (
        parsed_df.withColumn("_tamed", extreme_json.sanitize_json(fallback_text))
        .withColumns(updates)
        .drop("_tamed")
    )


def has_exact_keys(text: Column, keys: Sequence[str]) -> Column:
    """Return true if ``text`` has exactly the given ``keys``. Assumes ``parse_object`` accepts ``text``."""
    # json_object_keys cannot parse unquoted NaN or Infinity.
    finite_json = F.regexp_replace(text, "NaN|Infinity", "0")
    actual_keys = F.coalesce(F.json_object_keys(text), F.json_object_keys(finite_json))
    return F.sort_array(F.array_distinct(actual_keys)) == F.lit(sorted(keys))


def is_object(value: Column) -> Column:
    """Return true if the tagged ``value`` is a JSON object; false for null."""
    return F.coalesce(value.startswith("{"), F.lit(False))


def members(value: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from the tagged object ``value`` as a struct of tagged values."""
    return F.from_json(value, _build_struct_schema(keys, _STRING_TAG)).cast(
        _build_struct_schema(keys)
    )


def elements(value: Column) -> Column:
    """Return the tagged elements of ``value`` if it is a JSON array, else null."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def as_string(value: Column) -> Column:
    """Return the untagged content of ``value`` if it is a JSON string, else null."""
    return F.when(
        value.startswith(_STRING_TAG), F.substr(value, F.lit(len(_STRING_TAG) + 1))
    )


def as_integer(value: Column) -> Column:
    """Cast ``value`` to bigint if it is a JSON integer that fits in 64 bits, else return null."""
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))


def as_number(value: Column, pattern: str) -> Column:
    """Cast ``value`` to double, returning null for NaN or non-numeric values.

    Booleans map to 1 or 0. A string is accepted if it fully matches ``pattern``, whose first group
    captures the number.
    """
    numeric_text = (
        F.when(
            value.startswith(_STRING_TAG),
            F.regexp_extract(value, rf"\A{_STRING_TAG}(?:{pattern})\z", 1),
        )
        .when(value == "true", "1")
        .when(value == "false", "0")
        .when(value != "NaN", value)
    )
    return numeric_text.try_cast("double")


def _tag_strings(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(
        F.lit(prefix),
        F.regexp_replace(text, _TAGGING_PATTERN, f"$1{_STRING_TAG}$2"),
        F.lit(suffix),
    )


def _build_struct_schema(keys: Sequence[str], prefix: str = "") -> str:
    return f"struct<{', '.join(f'{prefix}{key}: string' for key in keys)}>"
