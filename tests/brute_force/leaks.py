"""Reference implementations of the redaction jobs and leak reports."""

import hashlib
import re
import unicodedata
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import combinations

import pyarrow as pa

from tests.brute_force.folder import (
    count_distinct,
    with_fields,
    connected_components,
    group_by,
)
from tests.brute_force.masking import (
    INVISIBLE,
    STEPS,
    passes_luhn,
    mask,
    find_matches,
    normalised,
)

CREDENTIALS = {"PRIVATE_KEY", "SECRET", "JWT", "TOKEN"}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def samples(data):
    trimmed = [
        with_fields(row, text=(row.text or "").strip())
        for row in data.distinct("text_samples", "sample_id")
    ]
    return [with_fields(row, **vars(mask(row.text))) for row in trimmed if row.text]


@cache
def findings(data):
    return [
        with_fields(
            s,
            step=step,
            hit_no=n,
            label=label,
            value=value,
            fingerprint=digest("audit:" + value),
        )
        for s in samples(data)
        for step, n, label, value in s.findings
    ]


def credentials(data):
    credential_findings = (f for f in findings(data) if f.label in CREDENTIALS)
    sorted_findings = sorted(
        credential_findings, key=lambda f: (f.sent_at, f.sample_id)
    )
    return group_by(sorted_findings, lambda f: (f.label, f.fingerprint))


def masked_columns(text):
    masked = mask(text)
    return masked.redacted, masked.redactions, masked.total


def redact_samples(data):
    return [(s.sample_id, *masked_columns(s.text)) for s in samples(data)]


def stream_redact_samples(data):
    return [
        (s.sample_id, s.sent_at, s.channel, *masked_columns(s.text))
        for s in samples(data)
    ]


def redact_documents(data):
    return [
        (d.doc_id, d.lang, d.source, *masked_columns(d.text))
        for d in data.rows("documents")
    ]


def redact_conversations(data):
    return [
        (t.conv_id, t.turn, t.role, *masked_columns(t.text))
        for t in data.rows("conversations")
    ]


def sample_findings(data):
    return [
        (f.sample_id, f.step, f.hit_no, f.label, len(f.value), f.fingerprint)
        for f in findings(data)
    ]


def finding_spans(data):
    return [(s.sample_id, *span) for s in samples(data) for span in s.spans]


def detector_hits(data):
    for step, (label, _) in enumerate(STEPS, 1):
        standalone = [
            len(find_matches(step, normalised(s.text))) for s in samples(data)
        ]
        chained = [sum(f[0] == step for f in s.findings) for s in samples(data)]
        yield step, label, sum(standalone), sum(map(bool, standalone)), sum(
            chained
        ), sum(map(bool, chained))


def document_detections(data):
    for document in data.rows("documents"):
        text = normalised(document.text or "")
        for step, (label, _) in enumerate(STEPS, 1):
            if matches := find_matches(step, text):
                yield document.doc_id, step, label, len(matches)


def card_candidates(data):
    for s in samples(data):
        for n, match in enumerate(find_matches(9, normalised(s.text)), 1):
            digit_count = sum(c.isdecimal() for c in match[0])
            yield s.sample_id, n, digit_count, digit_count < len(match[0]), passes_luhn(
                match[0]
            )


def evasion_report(data):
    for s in samples(data):
        if normalised(s.text) != s.text:
            raw_total = mask(s.text, False).total
            nfkc_changed = unicodedata.normalize("NFKC", s.text) != s.text
            invisible_count = len(INVISIBLE.findall(s.text))
            yield s.sample_id, s.sender_id, invisible_count, nfkc_changed, s.total, raw_total, s.total > raw_total


def redaction_residue(data):
    for s in samples(data):
        text = s.redacted
        inner_at_signs = [
            i
            for i in range(1, len(text) - 1)
            if text[i] == "@"
            and all(c.isalpha() or c.isdecimal() for c in text[i - 1] + text[i + 1])
        ]
        offsets_by_kind = {
            kind: [m.start() for m in re.finditer(pattern, text)]
            for kind, pattern in [
                ("digits", r"\d{7,}"),
                ("encoded_at", "%40"),
                ("key_header", "-----BEGIN"),
            ]
        }
        for kind, offsets in (offsets_by_kind | {"at_sign": inner_at_signs}).items():
            if offsets:
                yield s.sample_id, kind, len(offsets), offsets[0]


def leak_totals(data):
    for key, documents in group_by(
        data.rows("documents"), lambda d: (d.lang, d.source)
    ).items():
        counts = [mask(d.text).counts for d in documents]
        for label, total in sum(counts, Counter()).items():
            doc_count = sum(label in c for c in counts)
            yield *key, label, total, doc_count, doc_count / len(documents)


def scan_table_columns(data):
    for table in ("pages", "customer", "events", "golden_set", "ad_campaigns"):
        for field in data.arrow(table).schema:
            if field.type == pa.string():
                values = [
                    mask(v)
                    for v in data.arrow(table)[field.name].drop_null().to_pylist()
                ]
                counts = sum((v.counts for v in values), Counter())
                top_label = min(
                    counts, key=lambda label: (-counts[label], label), default=None
                )
                flagged_count = sum(v.total > 0 for v in values)
                yield table, field.name, len(
                    values
                ), flagged_count, counts.total(), top_label


def token_families(data):
    prefixes = [
        "sk-ant-",
        "sk-proj-",
        "sk-",
        "github_pat_",
        "gh",
        "AKIA",
        "AIza",
        "xox",
    ]
    hits = [
        with_fields(s, token=m[0])
        for s in samples(data)
        for m in find_matches(4, normalised(s.text))
    ]
    hits_by_issuer = group_by(
        hits, lambda h: next(filter(h.token.startswith, prefixes), "payment")
    )
    for issuer, group in hits_by_issuer.items():
        distinct_counts = (
            count_distinct(getattr(h, c) for h in group)
            for c in ("token", "sample_id", "sender_id")
        )
        timestamps = [h.sent_at for h in group]
        yield issuer, len(group), *distinct_counts, min(timestamps), max(timestamps)


def reused_secrets(data):
    for key, group in credentials(data).items():
        distinct_counts = [
            count_distinct(getattr(f, c) for f in group)
            for c in ("sample_id", "sender_id", "channel")
        ]
        if distinct_counts[0] > 1:
            yield *key, *distinct_counts, group[0].sent_at, group[-1].sent_at, group[
                0
            ].sample_id


def stream_new_secrets(data):
    for key, (first, *_) in credentials(data).items():
        yield *key, first.sent_at, first.sample_id, first.sender_id, first.channel


def credential_sharing_groups(data):
    senders_by_key = {
        key: {f.sender_id for f in group} - {None}
        for key, group in credentials(data).items()
    }
    edges = group_by(
        ((s, key) for key in senders_by_key for s in senders_by_key[key]),
        lambda pair: pair[0],
    )
    for component in connected_components(
        edges,
        lambda sender: {s for _, key in edges[sender] for s in senders_by_key[key]},
    ):
        component_credentials = {
            key for sender in component for _, key in edges[sender]
        }
        for sender in component:
            yield sender, min(component), len(component), len(edges[sender]), len(
                component_credentials
            )


def top_leaking_senders(data):
    samples_with_sender = (s for s in samples(data) if s.sender_id is not None)
    for channel, channel_samples in group_by(
        samples_with_sender, lambda s: s.channel
    ).items():
        sender_stats = [
            (
                sender,
                len(sender_samples),
                sum(s.total > 0 for s in sender_samples),
                sum(s.total for s in sender_samples),
                sum(s.counts[label] for s in sender_samples for label in CREDENTIALS),
            )
            for sender, sender_samples in group_by(
                channel_samples, lambda s: s.sender_id
            ).items()
        ]
        ranked = sorted(
            (row for row in sender_stats if row[3]), key=lambda row: (-row[3], row[0])
        )
        yield from ((channel, pos, *row) for pos, row in enumerate(ranked[:10], 1))


def daily_leak_trend(data):
    daily_findings = dict(
        group_by(findings(data), lambda f: (f.label, f.sent_at.date()))
    )
    for (label, day), group in daily_findings.items():
        trailing_avg = (
            sum(
                len(daily_findings.get((label, day - timedelta(days=n)), ()))
                for n in range(1, 8)
            )
            / 7
        )
        sample_count = count_distinct(f.sample_id for f in group)
        yield label, day, len(
            group
        ), sample_count, trailing_avg, 0 < 2 * trailing_avg < len(group)


def leak_cooccurrence(data):
    label_counts = Counter(label for s in samples(data) for label in s.counts)
    pair_counts = Counter(
        pair for s in samples(data) for pair in combinations(sorted(s.counts), 2)
    )
    for (a, b), count in pair_counts.items():
        yield a, b, count, label_counts[a], label_counts[b], count * len(
            samples(data)
        ) / label_counts[a] / label_counts[b]


def stream_leak_windows(data):
    def get_window_starts(event_time):
        latest_start = event_time.replace(
            hour=event_time.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        return [latest_start - timedelta(hours=6 * n) for n in range(4)]

    windowed = (
        ((start, f.channel, f.label), f.sample_id)
        for f in findings(data)
        for start in get_window_starts(f.sent_at)
    )
    for key, group in group_by(windowed, lambda pair: pair[0]).items():
        yield *key, len(group), len(set(group))


def stream_leak_bursts(data):
    leaking = (s for s in samples(data) if s.total and s.sender_id is not None)
    for sender, sender_samples in group_by(
        sorted(leaking, key=lambda s: s.sent_at), lambda s: s.sender_id
    ).items():
        bursts = [[sender_samples[0]]]
        for prev_sample, sample in zip(sender_samples, sender_samples[1:]):
            if sample.sent_at - prev_sample.sent_at > timedelta(minutes=30):
                bursts.append([])
            bursts[-1].append(sample)
        for burst in bursts:
            if len(burst) >= 3:
                yield sender, burst[0].sent_at, burst[-1].sent_at, len(burst), sum(
                    s.total for s in burst
                )
