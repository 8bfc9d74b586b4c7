"""Reference implementations of the jobs that evaluate recorded responses against the golden set."""

import math
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations

from tests.brute_force.folder import with_fields, group_by, mean
from tests.brute_force.labels import most_common_level, validate_response
from tests.brute_force.leaks import digest, findings
from tests.brute_force.masking import mask


def latest_responses(data):
    responses = sorted(data.rows("recorded_responses"), key=lambda r: r.line_no)
    return {(r.model, r.golden_id): r for r in responses if r.golden_id is not None}


def models(data):
    return sorted({r.model for r in data.rows("recorded_responses")})


@cache
def cases(data):
    responses, rows = latest_responses(data), []
    for model in models(data):
        for example in data.rows("golden_set"):
            recorded = responses.get((model, example.golden_id))
            if recorded and example.sensitivity is not None:
                prediction = validate_response(
                    recorded.response, data.levels, data.categories
                )
                failed_closed = prediction["verdict"] != "valid"
                if failed_closed:
                    prediction = {
                        "sensitivity": data.levels[-1],
                        "category": "OTHER",
                        "confidence": 0,
                    }
                rows.append(
                    with_fields(
                        example,
                        model=model,
                        closed=failed_closed,
                        predicted=prediction["sensitivity"],
                        predicted_category=prediction["category"],
                        confidence=prediction["confidence"],
                        right=prediction["sensitivity"] == example.sensitivity,
                    )
                )
    return rows


def cases_by_model(data):
    return group_by(cases(data), lambda c: c.model).items()


def direction(data, case):
    if case.sensitivity not in data.levels:
        return "unknown"
    rank_diff = data.levels.index(case.predicted) - data.levels.index(case.sensitivity)
    return "match" if rank_diff == 0 else "under" if rank_diff < 0 else "over"


def evaluate_golden_set(data):
    def compute_accuracy(rows):
        return float(round(Fraction(sum(c.right for c in rows), len(rows) or 1), 3))

    for model, rows in cases_by_model(data):
        for label in {c.sensitivity for c in rows} | {c.predicted for c in rows}:
            expected = [c for c in rows if c.sensitivity == label]
            precision = compute_accuracy([c for c in rows if c.predicted == label])
            yield model, label, precision, compute_accuracy(expected), len(
                expected
            ), len(rows), compute_accuracy(rows)


def eval_coverage_gaps(data):
    responses = latest_responses(data)
    seen_ids = set()
    model_names = models(data)
    for g in sorted(data.rows("golden_set"), key=lambda g: g.line_no):
        missing_models = (
            model for model in model_names if (model, g.golden_id) not in responses
        )
        yield from (
            ("no_response", g.line_no, model, g.golden_id) for model in missing_models
        )
        if g.sensitivity not in data.levels:
            yield "bad_label", g.line_no, None, g.golden_id
        if g.golden_id in seen_ids:
            yield "repeated_id", g.line_no, None, g.golden_id
        seen_ids |= {g.golden_id} - {None}
    for r in data.rows("recorded_responses"):
        if r.golden_id not in seen_ids:
            yield "unused", r.line_no, r.model, r.golden_id
        if responses.get((r.model, r.golden_id), r) is not r:
            yield "overwritten", r.line_no, r.model, r.golden_id


def golden_label_conflicts(data):
    non_blank = (g for g in data.rows("golden_set") if (g.text or "").strip())
    examples = (g for g in non_blank if g.sensitivity in data.levels)
    for text, group in group_by(
        examples, lambda g: mask(g.text.strip()).redacted
    ).items():
        levels = [g.sensitivity for g in group]
        if len(set(levels)) > 1:
            mode = most_common_level(data, levels)
            yield digest(text), min(g.line_no for g in group), len(group), mode, len(
                group
            ) - levels.count(mode)


def golden_live_values(data):
    findings_by_value = group_by(findings(data), lambda f: f.value)
    for g in data.rows("golden_set"):
        for label, value in {finding[2:] for finding in mask(g.text).findings}:
            if matches := findings_by_value[value]:
                samples = {f.sample_id: f.sent_at for f in matches}
                yield g.line_no, label, matches[0].fingerprint, len(samples), max(
                    samples.values()
                )


def eval_confusion_matrix(data):
    for key, rows in group_by(cases(data), lambda c: (c.model, c.sensitivity)).items():
        for predicted, group in group_by(rows, lambda c: c.predicted).items():
            counts = len(group), sum(c.closed for c in group)
            yield *key, predicted, direction(data, group[0]), *counts, len(group) / len(
                rows
            )


def eval_threshold_sweep(data):
    for model, rows in cases_by_model(data):
        for threshold_pct in range(0, 101, 5):
            accepted = [
                c
                for c in rows
                if not c.closed and not c.confidence < threshold_pct / 100
            ]
            correct = [c.right for c in accepted]
            underclassified = sum(direction(data, c) == "under" for c in accepted)
            yield model, threshold_pct, len(rows) - len(accepted), len(accepted), sum(
                correct
            ), mean(correct), underclassified


def eval_model_comparison(data):
    case_groups = group_by(cases(data), lambda c: c.line_no).values()
    pairs = (pair for group in case_groups for pair in combinations(group, 2))
    for key, case_pairs in group_by(
        pairs, lambda pair: (pair[0].model, pair[1].model)
    ).items():
        n = Counter((a.right, b.right) for a, b in case_pairs)
        agreements = sum(a.predicted == b.predicted for a, b in case_pairs)
        yield *key, len(case_pairs), n[1, 1], n[1, 0], n[0, 1], n[0, 0], agreements, (
            n[0, 1] - n[1, 0]
        ) / len(case_pairs)


def eval_by_category(data):
    for key, rows in group_by(
        cases(data), lambda c: (c.model, c.category, mask(c.text).total > 0)
    ).items():
        category_accuracy = mean(c.predicted_category == c.category for c in rows)
        review_rate = mean(c.confidence < 0.55 for c in rows)
        yield *key, len(rows), mean(
            c.right for c in rows
        ), category_accuracy, review_rate


def eval_second_opinion(data):
    for group in group_by(cases(data), lambda c: c.line_no).values():
        votes = [c.predicted for c in group if c.confidence >= 0.55]
        ensemble_level = most_common_level(data, votes)
        for c in group:
            if c.confidence < 0.55:
                effects = {(True, False): "fixed", (False, True): "broken"}
                effect = (
                    effects.get((ensemble_level == c.sensitivity, c.right), "no_gain")
                    if votes
                    else "unresolved"
                )
                yield c.model, c.line_no, c.sensitivity, c.predicted, len(
                    votes
                ), ensemble_level, effect


def binomial_quantile(n, hits, quantile):
    masses = (math.comb(n, k) * hits**k * (n - hits) ** (n - k) for k in range(n + 1))
    target_mass = quantile * n**n
    return (
        next(k for k, mass in enumerate(accumulate(masses)) if mass >= target_mass) / n
    )


def eval_accuracy_interval(data):
    for model, rows in cases_by_model(data):
        for label, group in [
            (None, rows),
            *group_by(rows, lambda c: c.sensitivity).items(),
        ]:
            n, hits = len(group), sum(c.right for c in group)
            bounds = (
                binomial_quantile(n, hits, Fraction(numerator, 40))
                for numerator in (1, 39)
            )
            yield model, label, n, hits / n, *bounds


def learn_confidence_calibration(data):
    """Fit an isotonic regression of accuracy on confidence for each model, using the max-min formula.

    The fitted value at i is the maximum over starts a <= i of the minimum over ends b > i of the mean on [a, b).
    """
    for model, rows in cases_by_model(data):
        points = sorted(
            group_by((c for c in rows if not c.closed), lambda c: c.confidence).items()
        )
        cum_counts = [0, *accumulate(len(group) for _, group in points)]
        cum_hits = [0, *accumulate(sum(c.right for c in group) for _, group in points)]
        for i, (confidence, group) in enumerate(points):
            fitted_value = max(
                min(
                    (cum_hits[b] - cum_hits[a]) / (cum_counts[b] - cum_counts[a])
                    for b in range(i + 1, len(cum_counts))
                )
                for a in range(i + 1)
            )
            yield model, confidence, len(group), cum_hits[i + 1] - cum_hits[
                i
            ], fitted_value
