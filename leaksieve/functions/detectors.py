"""The ordered chain of detectors for personal data and secrets.

Order matters: specific detectors run first so that a broad one such as PHONE cannot match part of
a card number. Every pattern runs in linear time in the text length, because samples are untrusted
input.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaksieve.functions.binding import let
from leaksieve.functions.text import extract_ascii_digits, supplementary_digits

# Regex patterns for each type of sensitive value.
_KEY_HEADER = r"-----BEGIN[ A-Z0-9]*PRIVATE KEY-----"
_KEY_FOOTER = r"-----END[ A-Z0-9]*PRIVATE KEY-----"
_ASSIGNED_SECRET = (
    r"(?i)\b(password|passwd|pwd|contraseña|contrasena|clave|secret|api[_-]?key"
    r"|access[_-]?token|token)\b\s*[=:]\s*[\"']?[^\s\"']+"
)
_JWT_PART = r"[A-Za-z0-9_-]{10,}"
_SERVICE_TOKEN = (
    r"\b(sk-(ant|proj)-[A-Za-z0-9_-]{20,}|sk-[A-Za-z0-9]{16,}|gh[opsu]_[A-Za-z0-9]{20,}"
    r"|github_pat_[A-Za-z0-9_]{20,}|AKIA[0-9A-Z]{16}|AIza[0-9A-Za-z_-]{35,}"
    r"|[srp]k_(live|test)_[0-9A-Za-z]{16,}|xox[baprs]-[A-Za-z0-9-]{10,})\b"
)
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+\-]"
_EMAIL_DOMAIN = r"[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"
_IBAN = r"\b[A-Z]{2}\d{2}[A-Z0-9]{11,30}\b"
_OPAQUE_SECRET = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{24,}"
)
_LONG_NUMBER = r"\b\d([ -]?\d){12,18}\b"
_CUIT = r"\b\d{2}-\d{8}-\d\b"
_DNI = r"(?i)\bDNI[\s:]+(\d{1,2}\.\d{3}\.\d{3}|\d{7,8})\b"
_DASHED_SSN = r"\b\d{3}-\d{2}-\d{4}\b"
_BARE_SSN = r"\b\d{9}\b"
_IP_ADDRESS = r"\b((25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(25[0-5]|2[0-4]\d|1?\d?\d)\b"
_PHONE = r"(?<!\w)\+?\d[\d .\-]{5,13}\d(?!\w)"

# Hint characters that are rare in prose, each with the context in which it indicates a sensitive value.
_AFTER_KEYWORD = r"(?<=(?i:word|wd|se[ñn]a|clave|secret|key|token|\s).)"
_HINT_PATTERNS = {
    "D": "(?<=-----END)",
    "=": _AFTER_KEYWORD,
    ":": _AFTER_KEYWORD,
    "J": "(?<=eyJ)",
    "_": "(?<=gh._|pat_|live_|test_)",
    "I": "(?:(?<=AKI)|(?=za))",
    "@": "",
    "-": "(?<=sk-|xox.-)",
}
_NUMBER_RUN = r"\d[\d .\-]{6,}+"
_DIGIT_IN_LONG_CODE = r"\d(?:(?=[A-Za-z0-9]{11})|(?<=[A-Za-z0-9]{13}))"
NO_HINTS = "||"

# Java's built-in word class also matches combining marks and joiners. The digits above U+FFFF have a
# second purpose: including one in a lookbehind makes Java step back by whole code points.
# The four ASCII separator control characters terminate a value like whitespace. Ranges are expanded
# so that Java can test a character class with a single table lookup.
_JAVA_REGEX_REPLACEMENTS = {
    r"\b": r"(?:(?<!\w)(?=\w)|(?!\w)(?<=\w))",
    r"\w": rf"[\p{{L}}\p{{N}}_{supplementary_digits()}]",
    r"\d": rf"[\d{supplementary_digits()}]",
    r"\s": r"[\s\x1c-\x1f]",
    "A-Z": string.ascii_uppercase,
    "a-z": string.ascii_lowercase,
    "0-9": string.digits,
}


def to_java_regex(pattern: str) -> str:
    """Convert ``pattern`` to a Java regex with Unicode-aware digits, whitespace and case.

    Word characters are letters, numbers and '_'.
    """
    for shorthand, replacement in _JAVA_REGEX_REPLACEMENTS.items():
        pattern = pattern.replace(shorthand, replacement)
    return "(?U)" + pattern


def extract_hints(text: Column) -> Column:
    """Extract pipe-delimited hint characters and digit sequences; most texts yield ``NO_HINTS``.

    A long alphanumeric sequence is reported as the hint '#'. Masking only removes matchable
    characters, so the hints remain valid for the whole chain.
    """
    alternatives = [
        _NUMBER_RUN,
        _DIGIT_IN_LONG_CODE,
        *map("".join, _HINT_PATTERNS.items()),
    ]
    pattern = rf"(?=[\d{''.join(_HINT_PATTERNS)}])(?:{'|'.join(alternatives)})"

    def format_hints(matches: Column) -> Column:
        has_long_code = matches.rlike(to_java_regex(r"\d")) & text.rlike(
            to_java_regex(_DIGIT_IN_LONG_CODE)
        )
        return F.concat(
            F.when(has_long_code, "|#|").otherwise("|"), matches, F.lit("|")
        )

    return let(
        F.concat_ws("|", F.regexp_extract_all(text, F.lit(to_java_regex(pattern)), 0)),
        format_hints,
    )


@dataclass(frozen=True)
class Detector:
    """A single step in the detector chain.

    ``pattern`` finds candidates, and the optional ``accept`` predicate validates them. The remaining
    fields are prefilters used only for performance. The hints of a matching text must contain one of
    the characters in ``telltales`` or a digit sequence matching ``run``, and every match must start
    with a character in the class ``first``.
    """

    label: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    telltales: str = ""
    run: str = ""
    first: str = ""

    @property
    def regex(self) -> str:
        return to_java_regex(
            f"(?={self.first}){self.pattern}" if self.first else self.pattern
        )

    def may_match(self, hints: Column) -> Column:
        """Return false if the output of ``extract_hints`` rules out a match."""
        if self.run:
            return hints.rlike(to_java_regex(self.run))
        return reduce(
            or_, (hints.contains(f"|{hint_char}|") for hint_char in self.telltales)
        )


def passes_luhn(number: Column) -> Column:
    """Return true if the digits of ``number``, in any script, have a valid Luhn checksum."""
    return F.call_function("luhn_check", extract_ascii_digits(number))


def _is_closed_key_block(block: Column) -> Column:
    return block.rlike(rf"(?s)\A{_KEY_HEADER}.*?{_KEY_FOOTER}")


def _has_all_jwt_parts(token: Column) -> Column:
    return token.contains(".")


TOKEN = Detector("TOKEN", _SERVICE_TOKEN, telltales="-_I", first="[Agprsx]")
CARD = Detector("CARD", _LONG_NUMBER, passes_luhn, run=r"\d([ -]?\d){12}", first=r"\d")

# To avoid rescanning text, unclosed key blocks and standalone JWT headers are matched and then
# rejected, and an email match starts only at the beginning of a sequence of local-part characters.
DETECTOR_CHAIN: tuple[Detector, ...] = (
    Detector(
        "PRIVATE_KEY",
        rf"(?s){_KEY_HEADER}.*?(?:{_KEY_FOOTER}|\z)",
        _is_closed_key_block,
        telltales="D",
    ),
    Detector("SECRET", _ASSIGNED_SECRET, telltales="=:", first="(?i)[acpst]"),
    Detector(
        "JWT",
        rf"\beyJ{_JWT_PART}((\.{_JWT_PART}){{2}}\b)?",
        _has_all_jwt_parts,
        telltales="J",
        first="e",
    ),
    TOKEN,
    Detector(
        "EMAIL",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@{_EMAIL_DOMAIN}",
        telltales="@",
    ),
    Detector("IBAN", _IBAN, telltales="#", first="[A-Z]"),
    Detector("SECRET", _OPAQUE_SECRET, telltales="#"),
    CARD,
    Detector("NUMBER", _LONG_NUMBER, run=CARD.run, first=r"\d"),
    Detector("CUIT", _CUIT, run=r"-\d{8}-", first=r"\d"),
    Detector("DNI", _DNI, run=r"\d{7}|\.\d{3}\.\d{3}", first="[Dd]"),
    Detector("SSN", _DASHED_SSN, run=r"-\d{2}-\d{4}", first=r"\d"),
    Detector("SSN", _BARE_SSN, run=r"\d{9}", first=r"\d"),
    Detector("IP", _IP_ADDRESS, run=r"(\.\d{1,3}){3}", first=r"\d"),
    Detector("PHONE", _PHONE, run=_NUMBER_RUN, first=r"[+\d]"),
)

STEPS: tuple[tuple[int, Detector], ...] = tuple(enumerate(DETECTOR_CHAIN, start=1))
LABELS: tuple[str, ...] = tuple(sorted({detector.label for detector in DETECTOR_CHAIN}))

# Credential labels mark values that grant access. Low-severity labels alone do not make a text sensitive.
CREDENTIAL_LABELS = ("PRIVATE_KEY", "SECRET", "JWT", "TOKEN")
LOW_SEVERITY_LABELS = ("EMAIL", "IP", "PHONE", "NUMBER")
HIGH_SEVERITY_LABELS = tuple(
    label for label in LABELS if label not in LOW_SEVERITY_LABELS
)
