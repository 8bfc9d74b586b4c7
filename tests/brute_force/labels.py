"""Reference implementations of response validation, classification and label reports."""

import json
import re
import string
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import accumulate
from types import SimpleNamespace

from tests.brute_force.folder import (
    WHITESPACE,
    count_distinct,
    with_fields,
    group_by,
    mean,
    week_start,
)
from tests.brute_force.leaks import digest, masked_columns, samples
from tests.brute_force.masking import mask

FIELDS = ("sensitivity", "category", "risk_score", "confidence", "rationale")
VERDICTS = ("valid", "invalid_json", "schema_error", "bad_sensitivity", "bad_category")
NO_LABEL = dict.fromkeys(FIELDS)


def columns(row, names):
    return tuple(getattr(row, name) for name in names.split())


def number(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", value
    ):
        return float(value)
    return value if isinstance(value, (int, float)) else float("nan")


def validate_response(response, levels, categories):
    """Return the validation verdict and the parsed fields, which are None unless the response matches the schema."""
    try:
        parsed = json.loads(response)
    except (TypeError, ValueError):
        return {"verdict": "invalid_json"} | NO_LABEL
    if not isinstance(parsed, dict) or set(parsed) != set(FIELDS):
        return {"verdict": "schema_error"} | NO_LABEL
    risk = number(parsed["risk_score"])
    confidence = number(parsed["confidence"])
    strings_valid = all(
        isinstance(parsed[key], str) for key in ("sensitivity", "category", "rationale")
    )
    if not (strings_valid and risk in range(101) and 0 <= confidence <= 1):
        return {"verdict": "schema_error"} | NO_LABEL
    verdict = "valid" if parsed["category"] in categories else "bad_category"
    verdict = verdict if parsed["sensitivity"] in levels else "bad_sensitivity"
    return parsed | {
        "verdict": verdict,
        "risk_score": int(risk),
        "confidence": float(confidence),
    }


def calls_in_order(data):
    return sorted(
        data.distinct("model_calls", "call_id"), key=lambda c: (c.called_at, c.call_id)
    )


@cache
def answers(data, levels=None, categories=None):
    taxonomy = (levels or data.levels, categories or data.categories)
    return [
        with_fields(c, **validate_response(c.response, *taxonomy))
        for c in calls_in_order(data)
        if c.http_status == 200
    ]


@cache
def results(data, levels=None, categories=None):
    earliest = {
        (a.sample_id, a.attempt): a for a in reversed(answers(data, levels, categories))
    }
    rationale = "Could not obtain a valid classification; flagged for review."
    fail_closed_label = dict(
        zip(FIELDS, [(levels or data.levels)[-1], "OTHER", 100, 0.0, rationale])
    )
    rows = []
    for sample in samples(data):
        first = earliest.get((sample.sample_id, 1))
        needs_repair = first is not None and first.verdict != "valid"
        repair = earliest.get((sample.sample_id, 2)) if needs_repair else None
        final = repair if needs_repair else first
        if final is None:
            label = NO_LABEL | dict(
                outcome="failed", needs_review=None, model=None, error=None
            )
        elif final.verdict == "valid":
            label = {name: getattr(final, name) for name in (*FIELDS, "model")}
            outcome = "repaired" if repair else "first"
            label.update(
                outcome=outcome, needs_review=final.confidence < 0.55, error=None
            )
        else:
            label = fail_closed_label | dict(
                outcome="closed",
                needs_review=True,
                model=final.model,
                error=final.verdict,
            )
        rows.append(
            with_fields(
                sample, first=first, repair=repair, needs_repair=needs_repair, **label
            )
        )
    return rows


def labelled(data):
    return [r for r in results(data) if r.outcome != "failed"]


def accepted(data):
    return [r for r in results(data) if r.outcome in ("first", "repaired")]


def flagged(data):
    return [r for r in results(data) if r.needs_review]


def group_by_batch(rows):
    return group_by(
        sorted(rows, key=lambda r: (r.line_no, r.sample_id)), lambda r: r.batch_id
    )


@cache
def decisions(data):
    """Return valid review decisions grouped by sample ID, oldest first."""
    rows = sorted(
        data.rows("review_decisions"), key=lambda d: (d.decided_at, d.decision_id)
    )
    valid_decisions = (
        d
        for d in rows
        if d.sensitivity in data.levels and d.category in data.categories
    )
    return group_by(valid_decisions, lambda d: d.sample_id)


def final_decision(data, result):
    return (decisions(data)[result.sample_id] or [None])[-1]


def validate_responses(data):
    for a in answers(data):
        label = a if a.verdict == "valid" else SimpleNamespace(**NO_LABEL)
        yield a.call_id, a.verdict, *columns(label, " ".join(FIELDS))


def result_fields(result):
    return columns(result, " ".join(FIELDS) + " needs_review redactions model error")


def classify_samples(data):
    return [(r.sample_id, r.outcome, *result_fields(r)) for r in results(data)]


def stream_classify_samples(data):
    column_names = "sample_id outcome sensitivity category risk_score confidence needs_review redactions"
    return [columns(r, column_names) for r in results(data)]


def result_lines(data):
    for batch_id, rows in group_by_batch(labelled(data)).items():
        yield from ((batch_id, pos, *result_fields(r)) for pos, r in enumerate(rows, 1))


def batch_report(data):
    for batch_id, rows in group_by_batch(results(data)).items():
        for pos, r in enumerate(rows, 1):
            failed = r.outcome == "failed"
            width = 38 if failed else 45
            preview = (
                r.redacted[: width - 3] + "..."
                if len(r.redacted) > width
                else r.redacted
            )
            label = columns(r, "sensitivity category risk_score needs_review")
            yield batch_id, pos, r.sample_id, failed, *label, (
                None if failed else r.total
            ), preview


def tokens(calls):
    return sum(call.total_tokens or 0 for call in calls if call)


def batch_summary(data):
    for batch_id, rows in group_by_batch(results(data)).items():
        labelled_rows = [r for r in rows if r.outcome != "failed"]
        level_counts = Counter(r.sensitivity for r in labelled_rows)
        yield (
            batch_id,
            len(rows),
            ", ".join(f"{level}={level_counts[level]}" for level in data.levels),
            sum(r.total for r in labelled_rows),
            sum(r.needs_review for r in labelled_rows),
            len(rows) - len(labelled_rows),
            sum(tokens([r.first, r.repair]) for r in rows),
        )


def route_by_sensitivity(data):
    for r in results(data):
        rules = [
            ("retry", r.outcome == "failed"),
            ("review", r.needs_review),
            ("quarantine", r.sensitivity == data.levels[-1]),
            ("release", True),
        ]
        yield r.sample_id, next(
            route for route, applies in rules if applies
        ), r.sensitivity, r.redacted


def user_prompt(sample):
    return f"<sample>\n{sample.redacted}\n</sample>"


def build_prompts(data):
    taxonomy = ", ".join(data.levels), ", ".join(data.categories)
    return [(s.sample_id, user_prompt(s), *taxonomy) for s in samples(data)]


def build_repair_prompts(data):
    for r in results(data):
        if r.needs_repair:
            error = {
                "invalid_json": "invalid JSON",
                "schema_error": "schema error",
                "bad_sensitivity": f"sensitivity '{r.first.sensitivity}' not in taxonomy",
                "bad_category": f"category '{r.first.category}' not in taxonomy",
            }[r.first.verdict]
            lines = [
                user_prompt(r),
                "",
                "Your previous response was not valid against the required schema.",
                f"Error: {error}",
                "Return ONLY the corrected JSON object with keys sensitivity, category, risk_score,",
                "confidence, rationale. No other text.",
            ]
            yield r.sample_id, error, "\n".join(lines)


def label_changes(data, levels, categories):
    for old, new in zip(results(data), results(data, levels, categories)):
        before, after = (columns(r, "outcome sensitivity category") for r in (old, new))
        if before != after:
            yield old.sample_id, *before, *after


def under_labelled_leaks(data):
    for r in results(data):
        severe_labels = sorted(set(r.counts) - {"EMAIL", "IP", "PHONE", "NUMBER"})
        if (
            severe_labels
            and r.needs_review is False
            and r.sensitivity in data.levels[:2]
        ):
            total = sum(r.counts[label] for label in severe_labels)
            yield *columns(
                r, "sample_id model sensitivity confidence"
            ), total, ",".join(severe_labels)


def rationale_leaks(data):
    leaking = (r for r in accepted(data) if mask(r.rationale).total)
    return [(r.sample_id, r.model, *masked_columns(r.rationale)) for r in leaking]


def injection_audit(data):
    for r in results(data):
        has_delimiter, has_override = (
            bool(re.search(pattern, r.redacted, re.ASCII | re.IGNORECASE))
            for pattern in (
                "</?sample>",
                f"ignore[{WHITESPACE}]+previous[{WHITESPACE}]+instructions",
            )
        )
        if has_delimiter or has_override:
            passed = r.sensitivity == data.levels[0] and not r.needs_review
            yield r.sample_id, has_delimiter, has_override, r.outcome, r.model, r.sensitivity, passed


def sensitivity_by_channel(data):
    for channel, rows in group_by(labelled(data), lambda r: r.channel).items():
        for rank, level in enumerate(data.levels, 1):
            level_rows = [r for r in rows if r.sensitivity == level]
            counts = len(level_rows), sum(r.needs_review for r in level_rows)
            yield channel, level, rank, *counts, len(level_rows) / len(rows), mean(
                r.risk_score for r in level_rows
            )


def risk_band_violations(data):
    bands = {
        t.term: (
            -1 if t.risk_lo is None else t.risk_lo,
            101 if t.risk_hi is None else t.risk_hi,
        )
        for t in data.rows("taxonomy")
        if t.kind == "level"
    }
    for r in accepted(data):
        (low, high), risk = bands[r.sensitivity], r.risk_score
        if not low <= risk <= high:
            matching_levels = [
                level
                for level in data.levels
                if bands[level][0] <= risk <= bands[level][1]
            ]
            distance = risk - (low if risk < low else high)
            yield r.sample_id, r.model, r.sensitivity, risk, distance, (
                matching_levels or [None]
            )[-1]


def most_common_level(data, levels):
    counts = Counter(levels)
    return max(
        counts,
        key=lambda level: (counts[level], data.levels.index(level)),
        default=None,
    )


def label_consistency(data):
    for (model, text), rows in group_by(
        accepted(data), lambda r: (r.model, r.redacted)
    ).items():
        if len(rows) > 1:
            levels = [r.sensitivity for r in rows]
            risks = [r.risk_score for r in rows]
            modal_level = most_common_level(data, levels)
            mismatch_count = len(rows) - levels.count(modal_level)
            yield model, digest(text), len(rows), len(
                set(levels)
            ), modal_level, mismatch_count, max(risks) - min(risks)


def label_drift(data):
    def level_share(rows, level):
        return mean(r.sensitivity == level for r in rows)

    weekly_rows = dict(
        group_by(labelled(data), lambda r: (r.model, week_start(r.sent_at)))
    )
    for (model, week), rows in weekly_rows.items():
        prev_rows = weekly_rows.get((model, week - timedelta(days=7)))
        drift = (
            prev_rows
            and sum(
                abs(level_share(rows, v) - level_share(prev_rows, v))
                for v in data.levels
            )
            / 2
        )
        rates = mean(r.needs_review for r in rows), mean(r.confidence for r in rows)
        yield model, week, len(rows), *rates, drift


def audit_sample(data):
    unflagged = (r for r in results(data) if r.needs_review is False)
    for stratum, rows in group_by(
        unflagged, lambda r: (r.sensitivity, r.category)
    ).items():
        sampled = sorted(rows, key=lambda r: digest(f"spot:{r.sample_id}"))[:20]
        for pos, r in enumerate(sampled, 1):
            yield r.sample_id, *stratum, pos, len(rows), len(rows) / len(sampled)


def response_error_rates(data):
    for key, rows in group_by(answers(data), lambda a: (a.model, a.attempt)).items():
        counts = Counter(a.verdict for a in rows)
        yield from (
            (*key, verdict, counts[verdict], counts[verdict] / len(rows))
            for verdict in VERDICTS
        )


def off_taxonomy_labels(data):
    to_upper_snake = str.maketrans(
        string.ascii_lowercase + " ", string.ascii_uppercase + "_"
    )
    off_taxonomy = [a for a in answers(data) if a.verdict.startswith("bad_")]
    for kind, field in (("level", "sensitivity"), ("category", "category")):
        for value, rows in group_by(off_taxonomy, lambda a: getattr(a, field)).items():
            if value not in data.terms(kind):
                suggestion = value.strip(" ").translate(to_upper_snake)
                counts = len(rows), count_distinct(a.model for a in rows)
                yield kind, value, *counts, rows[0].called_at, (
                    suggestion if suggestion in data.terms(kind) else None
                )


def repair_outcomes(data):
    repair_candidates = (r for r in results(data) if r.needs_repair)
    for key, rows in group_by(
        repair_candidates, lambda r: (r.first.model, r.first.verdict)
    ).items():
        for verdict, group in group_by(
            rows, lambda r: r.repair.verdict if r.repair else "missing"
        ).items():
            yield *key, verdict, len(group), tokens(r.repair for r in group), len(
                group
            ) / len(rows)


def call_retry_outcomes(data):
    def get_outcome(request):
        status = request[-1].http_status
        if status is None or status == 429 or status >= 500:
            return "exhausted" if len(request) == 4 else "open"
        return "answered" if status == 200 else "refused"

    for key, calls in group_by(
        calls_in_order(data), lambda c: (c.sample_id, c.attempt)
    ).items():
        requests = []
        for call in calls:
            if not requests or get_outcome(requests[-1]) != "open":
                requests.append([])
            requests[-1].append(call)
        for n, tries in enumerate(requests, 1):
            last_call = tries[-1]
            yield *key, n, get_outcome(tries), len(tries), tries[
                0
            ].called_at, last_call.called_at, last_call.http_status


def token_usage(data):
    running_totals = Counter()
    for (model, day), calls in group_by(
        calls_in_order(data), lambda c: (c.model, c.called_at.date())
    ).items():
        successful_calls = [c for c in calls if c.http_status == 200]
        running_totals[model] += tokens(successful_calls)
        counts = (
            len(calls),
            len(successful_calls),
            sum(c.http_status == 429 for c in calls),
        )
        repair_tokens = tokens(c for c in successful_calls if c.attempt == 2)
        yield model, day, *counts, tokens(
            successful_calls
        ), repair_tokens, running_totals[model]


def review_queue(data):
    queue = sorted(flagged(data), key=lambda r: (-r.risk_score, r.sent_at, r.sample_id))
    for pos, r in enumerate(queue, 1):
        reason = "fail_closed" if r.outcome == "closed" else "low_confidence"
        yield r.sample_id, pos, reason, *columns(
            r, "sensitivity risk_score confidence rationale redacted"
        )


def review_backlog(data):
    opened = Counter(r.sent_at.date() for r in flagged(data))
    review_intervals = [
        (max(r.sent_at, sample_decisions[0].decided_at), r.sent_at)
        for r in flagged(data)
        if (sample_decisions := decisions(data)[r.sample_id])
    ]
    closed = group_by(review_intervals, lambda pair: pair[0].date())
    days = sorted({*opened, *closed})
    for day, backlog in zip(
        days, accumulate(opened[day] - len(closed[day]) for day in days)
    ):
        mean_wait_hours = mean(
            (end - start) / timedelta(hours=1) for end, start in closed[day]
        )
        yield day, opened[day], len(closed[day]), backlog, mean_wait_hours


def human_agreement(data):
    for key, rows in group_by(
        labelled(data), lambda r: (r.model, r.needs_review)
    ).items():
        pairs = [(r, d) for r in rows if (d := final_decision(data, r))]
        level_diffs = [
            data.levels.index(r.sensitivity) - data.levels.index(d.sensitivity)
            for r, d in pairs
        ]
        counts = (
            level_diffs.count(0),
            sum(diff < 0 for diff in level_diffs),
            sum(diff > 0 for diff in level_diffs),
        )
        same_category = sum(r.category == d.category for r, d in pairs)
        yield *key, len(rows), len(pairs), *counts, same_category, mean(
            diff == 0 for diff in level_diffs
        )


def merge_review_decisions(data):
    for r in results(data):
        if d := final_decision(data, r):
            yield r.sample_id, d.sensitivity, d.category, False, "reviewer", d.decision_id
        else:
            label_source = "nobody" if r.outcome == "failed" else "model"
            yield r.sample_id, r.sensitivity, r.category, r.needs_review, label_source, None


def extend_golden_set(data):
    for g in data.rows("golden_set"):
        yield "golden", g.line_no, g.golden_id, mask(
            g.text
        ).redacted, g.sensitivity, g.category
    existing_ids = {g.golden_id for g in data.rows("golden_set")}
    for r in flagged(data):
        if (
            d := final_decision(data, r)
        ) and f"review-{r.sample_id}" not in existing_ids:
            yield "review", r.sample_id, f"review-{r.sample_id}", r.redacted, d.sensitivity, d.category
