"""Tolerance checks for jobs that produce approximate results or model predictions."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

from tests.brute_force import labels, leaks
from tests.brute_force.folder import group_by, mean, week_start
from tests.comparing import assert_same_rows


def check_approx_distinct_leaks(data, rows):
    weekly_findings = group_by(
        leaks.findings(data), lambda f: (f.label, week_start(f.sent_at))
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in weekly_findings.items()
    )
    for label, week, _, weekly_estimate, cumulative_estimate in rows:
        groups_to_date = (
            group
            for key, group in weekly_findings.items()
            if key[0] == label and key[1] <= week
        )
        for estimate, groups in (
            (weekly_estimate, [weekly_findings[label, week]]),
            (cumulative_estimate, groups_to_date),
        ):
            exact_count = len({f.value for group in groups for f in group})
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.05 * exact_count
            )


def check_approx_frequent_leaks(data, rows):
    counts = Counter((f.label, f.fingerprint) for f in leaks.findings(data))
    total = counts.total()
    reported_keys = {row[:2] for row in rows}
    assert len(reported_keys) == len(rows)
    assert reported_keys >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for label, fingerprint, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            abs(estimate - counts[label, fingerprint])
            <= 0.0025 * total
            <= counts[label, fingerprint]
        )


def check_approx_latency_quantiles(data, rows):
    sent_at_by_id = {s.sample_id: s.sent_at for s in data.rows("text_samples")}
    first_responses = {
        a.sample_id: a for a in reversed(labels.answers(data)) if a.attempt == 1
    }
    metric_values = {}
    for response in (
        a for a in first_responses.values() if a.sample_id in sent_at_by_id
    ):
        latency = (
            response.called_at - sent_at_by_id[response.sample_id]
        ).total_seconds()
        for metric, value in (
            ("latency_seconds", latency),
            ("tokens", response.total_tokens),
        ):
            if value is not None:
                metric_values.setdefault((response.model, metric), []).append(value)
    expected = [
        (*key, pct, len(values))
        for key, values in metric_values.items()
        for pct in (50, 90, 99)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for model, metric, pct, n, estimate in rows:
        sorted_values = sorted(metric_values[model, metric])
        low = math.floor(n * (pct - 0.5) / 100)
        high = math.ceil(n * (pct + 0.5) / 100) + 1
        assert (
            sorted_values[max(low, 1) - 1]
            <= estimate
            <= sorted_values[min(high, n) - 1]
        )


def export_result_lines(data, rows):
    assert_same_rows([row[:2] + row[3:] for row in rows], labels.result_lines(data))
    for row in rows:
        fields = row.asDict() | {"redactions": json.loads(row.redactions)}
        assert list(json.loads(row.json_line).items()) == list(fields.items())[3:]


def check_learn_local_labeller(data, rows):
    """Validate the predictions and return each target's accuracy gain over the majority-class baseline."""
    texts = {s.sample_id: s.redacted for s in leaks.samples(data)}
    assert sorted(row.sample_id for row in rows) == sorted(texts)
    assert len({(texts[row.sample_id], *row[1:4]) for row in rows}) == len(
        set(texts.values())
    )
    for row in rows:
        decision = labels.final_decision(data, row)
        assert row[4:] == (
            (decision.sensitivity, decision.category) if decision else (None, None)
        )
        assert 0 <= row.confidence <= 1
    training_rows = [
        g
        for g in data.rows("golden_set")
        if g.text is not None
        and g.sensitivity in data.levels
        and g.category in data.categories
    ]
    if not training_rows:
        assert {row[1:4] for row in rows} <= {(data.levels[-1], "OTHER", 0)}
        return None
    gains = {}
    for target in ("sensitivity", "category"):
        class_counts = Counter(getattr(g, target) for g in training_rows)
        assert {row[target] for row in rows} <= set(class_counts)
        label_pairs = [
            (row[target], row[f"reviewed_{target}"])
            for row in rows
            if row.reviewed_category
        ]
        majority_class = class_counts.most_common(1)[0][0]
        gains[target] = mean(
            (predicted == actual) - (majority_class == actual)
            for predicted, actual in label_pairs
        )
        assert len(training_rows) < 500 or gains[target] >= 0.15
    return gains


def check_learn_review_priority(data, rows):
    """Validate the review priority scores and return the ROC AUC on the test split."""
    expected = []
    for result in labels.labelled(data):
        decision = labels.final_decision(data, result)
        split = "unreviewed"
        if decision:
            split = "train" if decision.decided_at < datetime(2025, 4, 7) else "test"
        expected.append(
            (
                result.sample_id,
                split,
                decision and decision.sensitivity != result.sensitivity,
            )
        )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)
    negatives = sorted(
        row.score for row in rows if row.split == "test" and not row.overturned
    )
    positives = [row.score for row in rows if row.split == "test" and row.overturned]
    auc = mean(
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2 / len(negatives)
        for s in positives
        if negatives
    )
    split_sizes = Counter(row.split for row in rows)
    assert min(split_sizes["train"], split_sizes["test"]) < 200 or auc >= 0.65
    return auc
