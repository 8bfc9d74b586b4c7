"""Leak prevention on Spark: mask sensitive text, label it by sensitivity, and report on both."""

from leaksieve.operators.answers import judge, judge_calls
from leaksieve.operators.labelling import classify
from leaksieve.operators.redaction import findings, mask_samples, redact
from leaksieve.session import build_session
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables
from leaksieve.taxonomy import Level, Taxonomy

__all__ = [
    "Level",
    "Output",
    "Tables",
    "Taxonomy",
    "build_session",
    "classify",
    "findings",
    "judge",
    "judge_calls",
    "mask_samples",
    "redact",
]
