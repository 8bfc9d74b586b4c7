"""Unoptimised reference implementation of the detector chain, using Python's ``re`` module."""

import json
import re
import unicodedata
from collections import Counter
from functools import cache
from types import SimpleNamespace

INVISIBLE = re.compile(
    "[" + "".join(map(chr, (0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))) + "]"
)

# The label and unoptimised regex for each detector, in execution order.
OCTET = r"(25[0-5]|2[0-4]\d|1?\d?\d)"
STEPS = [
    (
        "PRIVATE_KEY",
        r"(?s)-----BEGIN[ A-Z0-9]*PRIVATE KEY-----.*?-----END[ A-Z0-9]*PRIVATE KEY-----",
    ),
    (
        "SECRET",
        r"(?i)\b(password|passwd|pwd|contraseña|contrasena|clave|secret|api[_-]?key"
        r"|access[_-]?token|token)\b\s*[=:]\s*[\"']?[^\s\"']+",
    ),
    ("JWT", r"\beyJ[A-Za-z0-9_-]{10,}(\.[A-Za-z0-9_-]{10,}){2}\b"),
    (
        "TOKEN",
        r"\b(sk-(ant|proj)-[A-Za-z0-9_-]{20,}|sk-[A-Za-z0-9]{16,}|gh[opsu]_[A-Za-z0-9]{20,}"
        r"|github_pat_[A-Za-z0-9_]{20,}|AKIA[0-9A-Z]{16}|AIza[0-9A-Za-z_-]{35,}"
        r"|[srp]k_(live|test)_[0-9A-Za-z]{16,}|xox[baprs]-[A-Za-z0-9-]{10,})\b",
    ),
    ("EMAIL", r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"),
    ("IBAN", r"\b[A-Z]{2}\d{2}[A-Z0-9]{11,30}\b"),
    ("SECRET", r"[A-Za-z0-9]{24,}"),
    ("CARD", r"\b\d([ -]?\d){12,18}\b"),
    ("NUMBER", r"\b\d([ -]?\d){12,18}\b"),
    ("CUIT", r"\b\d{2}-\d{8}-\d\b"),
    ("DNI", r"(?i)\bDNI[\s:]+(\d{1,2}\.\d{3}\.\d{3}|\d{7,8})\b"),
    ("SSN", r"\b\d{3}-\d{2}-\d{4}\b"),
    ("SSN", r"\b\d{9}\b"),
    ("IP", rf"\b({OCTET}\.){{3}}{OCTET}\b"),
    ("PHONE", r"(?<!\w)\+?\d[\d .\-]{5,13}\d(?!\w)"),
]


def passes_luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdecimal()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def normalised(text):
    return INVISIBLE.sub("", unicodedata.normalize("NFKC", text))


def find_matches(step, text):
    matches = list(re.finditer(STEPS[step - 1][1], text))
    if step == 7:
        return [m for m in matches if not m[0].isalpha() and not m[0].isdigit()]
    return [m for m in matches if step != 8 or passes_luhn(m[0])]


@cache
def mask(text, normalise=True):
    """Return the redacted text, its findings and the source span of each placeholder."""
    findings, source_spans = [], []
    if text is not None:
        text = normalised(text) if normalise else text
        source_spans = [(i, i + 1, None) for i in range(len(text))]
        for step, (label, _) in enumerate(STEPS, 1):
            matches = find_matches(step, text)
            findings += [(step, n, label, m[0]) for n, m in enumerate(matches, 1)]
            placeholder = f"[REDACTED_{label}]"
            for start, end in (m.span() for m in reversed(matches)):
                span = (source_spans[start][0], source_spans[end - 1][1], label)
                source_spans[start:end] = [span] * len(placeholder)
                text = text[:start] + placeholder + text[end:]
    counts = Counter(label for _, _, label, _ in findings)
    return SimpleNamespace(
        redacted=text,
        findings=findings,
        counts=counts,
        redactions=json.dumps(counts, sort_keys=True, separators=(",", ":")),
        total=len(findings),
        spans={span for span in source_spans if span[2]},
    )
