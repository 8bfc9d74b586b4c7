"""The detector chain as a single column expression.

The chain is a fold over the steps that pass the hint prefilter. Each step scans the text once and
splits it into segments, with candidate matches at the odd indices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaksieve.functions.binding import let
from leaksieve.functions.detectors import (
    DETECTOR_CHAIN,
    NO_HINTS,
    STEPS,
    Detector,
    extract_hints,
)

Steps = Sequence[tuple[int, Detector]]

# Marks split positions. It never occurs in normalised text; in other text it is replaced with a space
# character that every detector treats as equivalent.
_DELIMITER = "\N{NO-BREAK SPACE}"
_DELIMITER_REPLACEMENT = "\N{FIGURE SPACE}"

_EMPTY_HITS = "cast(array() AS array<struct<step: int, hit_no: int, value: string>>)"


def label_of(step: Column) -> Column:
    """Return the label of the detector at ``step``."""
    return F.element_at(F.lit([detector.label for detector in DETECTOR_CHAIN]), step)


def placeholder(step: Column, value: Column) -> Column:
    """What stands in for a masked ``value``, such as [REDACTED_EMAIL]."""
    return F.concat(F.lit("[REDACTED_"), label_of(step), F.lit("]"))


def unnormalised(text: Column) -> Column:
    """Replace the reserved delimiter so ``text`` is safe for ``run_chain``, without affecting detection."""
    return F.replace(text, F.lit(_DELIMITER), F.lit(_DELIMITER_REPLACEMENT))


def run_chain(
    text: Column,
    steps: Steps = STEPS,
    mask: Callable[[Column, Column], Column] = placeholder,
) -> Column:
    """Mask normalised ``text`` and return a struct of the masked ``text`` and its ``hits`` (step, hit_no, value)."""

    def apply_step(state: Column, step: Column) -> Column:
        def update_state(segments: Column) -> Column:
            hits = F.transform(
                _get_accepted_matches(segments, step, steps),
                lambda value, i: F.struct(
                    step.alias("step"), (i + 1).alias("hit_no"), value.alias("value")
                ),
            )
            masked_segments = F.transform(
                segments,
                lambda segment, i: F.when(
                    _is_accepted_match(segment, i, step, steps), mask(step, segment)
                ).otherwise(segment),
            )
            new_state = _build_state(
                F.concat_ws("", masked_segments), F.concat(state["hits"], hits)
            )
            return F.when(F.size(segments) > 1, new_state).otherwise(state)

        return let(_split_on_matches(state["text"], step, steps), update_state)

    return F.aggregate(
        _get_candidate_steps(text, steps),
        _build_state(text, F.expr(_EMPTY_HITS)),
        apply_step,
    )


def run_detectors_independently(text: Column) -> Column:
    """Return an array of (step, hits) for the detectors that match the unmasked ``text``."""

    def count_hits(step: Column) -> Column:
        matches = _get_accepted_matches(
            _split_on_matches(text, step, STEPS), step, STEPS
        )
        return F.struct(step.alias("step"), F.size(matches).alias("hits"))

    return F.filter(
        F.transform(_get_candidate_steps(text, STEPS), count_hits),
        lambda result: result["hits"] > 0,
    )


def count_hits_by_label(hits: Column) -> Column:
    """Return a map of label to hit count, sorted by label and omitting zero counts."""

    def count_labels(labels: Column) -> Column:
        def build_entry(label: Column) -> Column:
            return F.struct(
                label, F.size(labels) - F.size(F.array_remove(labels, label))
            )

        return F.map_from_entries(
            F.transform(F.sort_array(F.array_distinct(labels)), build_entry)
        )

    return let(F.transform(hits["step"], label_of), count_labels)


def _build_state(text: Column, hits: Column) -> Column:
    return F.struct(text.alias("text"), hits.alias("hits"))


def _get_candidate_steps(text: Column, steps: Steps) -> Column:
    def filter_steps(hints: Column) -> Column:
        step_numbers = F.array(
            *(
                F.when(detector.may_match(hints), n).otherwise(0)
                for n, detector in steps
            )
        )
        return F.when(hints != NO_HINTS, F.array_remove(step_numbers, 0)).otherwise(
            F.array()
        )

    return let(extract_hints(text), filter_steps)


def _split_on_matches(text: Column, step: Column, steps: Steps) -> Column:
    delimited_texts = (
        F.when(
            step == step_number,
            F.regexp_replace(text, detector.regex, f"{_DELIMITER}$0{_DELIMITER}"),
        )
        for step_number, detector in steps
    )
    return F.split(F.coalesce(*delimited_texts), _DELIMITER)


def _is_accepted_match(
    segment: Column, index: Column, step: Column, steps: Steps
) -> Column:
    checks = (
        F.when(step == step_number, detector.accept(segment))
        for step_number, detector in steps
        if detector.accept
    )
    return (index % 2 == 1) & F.coalesce(*checks, F.lit(True))


def _get_accepted_matches(segments: Column, step: Column, steps: Steps) -> Column:
    return F.filter(
        segments, lambda segment, index: _is_accepted_match(segment, index, step, steps)
    )
