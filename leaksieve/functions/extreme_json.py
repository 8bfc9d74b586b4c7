"""Fallback parser for rare valid JSON that exceeds Spark's limits on number length, key length or nesting."""

from __future__ import annotations

import json
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

# Spark's limits are about 1,000 digits or nesting levels, so shorter text cannot exceed them.
MIN_FALLBACK_LENGTH = 900

_MAX_DEPTH_PER_PASS = 64
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.?)*+"?|[\[\]{}]', re.DOTALL)


def load(text: str) -> Any:
    """Parse JSON without the limits of ``json.loads``; raise ValueError unless ``text`` is exactly one value.

    Containers nested 64 levels deep are validated and then replaced with an empty list. Integers with
    hundreds of digits are parsed as floats, and keys are truncated to ``MIN_FALLBACK_LENGTH`` characters.
    """
    if text.count("[") + text.count("{") < _MAX_DEPTH_PER_PASS:
        return _load_shallow(text)
    stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth % _MAX_DEPTH_PER_PASS == 0:
                stack[-1].append(text[offset : token.start()] + "[]")
                stack.append([])
                offset = token.start()
        elif token[0] in "]}" and depth:
            if depth % _MAX_DEPTH_PER_PASS == 0:
                _load_shallow("".join(stack.pop()) + text[offset : token.end()])
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("a bracket is not closed")
    return _load_shallow("".join(stack[0]) + text[offset:])


def sanitize_json(text: Column) -> Column:
    """Parse ``text`` with ``load`` and reserialize it so Spark can parse it; return null for invalid JSON."""
    return F.arrow_udf(
        lambda texts: pa.array(map(_reserialize_json, texts.to_pylist()), pa.string()),
        "string",
    )(text)


def _reserialize_json(text: str | None) -> str | None:
    try:
        return text and json.dumps(load(text))
    except ValueError:
        return None


def _load_shallow(text: str) -> Any:
    return json.loads(
        text,
        parse_int=lambda digits: int(digits) if len(digits) < 300 else float(digits),
        object_pairs_hook=lambda pairs: {
            key[:MIN_FALLBACK_LENGTH]: value for key, value in pairs
        },
    )
