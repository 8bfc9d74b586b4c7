"""Personal data (PII) and secret detection using regex matching, validation and context-based scoring."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.frames import with_struct_fields
from leaksieve.llm.words import make_text_udf
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

CONTEXT_CHARS = 40

_CONTEXT_WEIGHT = 0.3
# Context words indicating that a nearby number is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build commit invoice isbn order part serial sku tracking version".split()
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_RESULT_SCHEMA = "spans array<struct<kind: string, start: int, end: int, score: double>>, masked string"


@dataclass(frozen=True)
class Recogniser:
    """Detects one ``kind`` of entity: capture group 1 of each ``pattern`` match, if it passes ``valid``.

    The pattern only runs on texts that match the cheaper prefilter regex ``sign``. The base ``score`` is
    raised if a word from ``cues`` appears near the span, and lowered if a negative context word does.
    A recogniser with ``certain`` set reports all valid spans regardless of score.
    """

    kind: str
    sign: str
    pattern: str
    score: float
    cues: str
    valid: Callable[[str], bool] = bool
    certain: bool = False

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        for match in re.finditer(self.pattern, text):
            if match[1] and self.valid(match[1]):
                start, end = match.span(1)
                context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(_CONTEXT_WORD.findall(context.lower()))
                adjustment = words.isdisjoint(
                    _NEGATIVE_CONTEXT_WORDS
                ) - words.isdisjoint(self.cues.split())
                yield self.kind, start, end, round(
                    min(max(self.score + adjustment * _CONTEXT_WEIGHT, 0), 1), 2
                )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str, min_digits: int, max_digits: int) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return min_digits <= len(digits) <= max_digits and checksum % 10 == 0


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >= 2**124 and bool(
            _extract_digits(value)
        )
    except ValueError:
        return False


# Every pattern runs in linear time: possessive quantifiers prevent backtracking, and the email pattern also
# consumes a local part with no domain instead of retrying from each of its characters.
RECOGNISERS = (
    Recogniser(
        "email",
        sign="@",
        pattern=r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]++",
        score=0.8,
        cues="contact correo courriel email mail mailto",
        certain=True,
    ),
    Recogniser(
        "ip",
        sign="[0-9]",
        pattern=r"([0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3})",
        score=0.6,
        cues="address client host ip server",
        valid=_is_ipv4,
        certain=True,
    ),
    Recogniser(
        "card",
        sign="[0-9]",
        pattern=r"([0-9](?:[ -]?[0-9]++)+)",
        score=0.7,
        cues="card carte credit debit karte mastercard tarjeta visa",
        valid=lambda value: _passes_luhn(value, 16, 19),
        certain=True,
    ),
    Recogniser(
        "phone",
        sign=r"\+",
        pattern=r"(\+[0-9][ ().0-9-]+[0-9])",
        score=0.6,
        cues="call fax mobile phone tel telefon telephone teléfono téléphone",
        valid=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        certain=True,
    ),
    Recogniser(
        "iban",
        sign="[0-9]",
        pattern=r"\b([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]+\b)[A-Z0-9]{1,3})?))\b",
        score=0.8,
        cues="account bank compte cuenta iban konto transfer",
        valid=_passes_mod_97,
    ),
    Recogniser(
        "other_card",
        sign="[0-9]",
        pattern=r"\b([3-6][0-9]{3}(?:([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}|([ -])[0-9]{6}\3[0-9]{4,5}|[0-9]{9,12}))\b",
        score=0.55,
        cues="amex card carte credit debit diners karte mastercard tarjeta visa",
        valid=lambda value: _passes_luhn(value, 13, 16),
    ),
    Recogniser(
        "ssn",
        sign="[0-9]",
        pattern=r"(?<![\w-])((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![\w-])",
        score=0.5,
        cues="security social ssn taxpayer",
    ),
    Recogniser(
        "local_phone",
        sign="[0-9]",
        pattern=r"(?<![\w+.-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![\w-])",
        score=0.4,
        cues="call fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recogniser(
        "ipv6",
        sign=":",
        pattern=r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        score=0.6,
        cues="address client host ip server",
        valid=_is_ipv6,
    ),
    Recogniser(
        "access_key",
        sign="AKIA|gh[opsu]_|sk-|xox",
        pattern=r"\b(AKIA[0-9A-Z]{16}\b|(?:gh[opsu]_|sk-|xox[abprs]-)[A-Za-z0-9_-]{20,}+)",
        score=0.9,
        cues="access api key secret token",
    ),
    Recogniser(
        "secret",
        sign="[=:]",
        pattern=r"""(?i)(?:api[_-]?key|passwd|password|secret|token)["']? ?[=:] ?["']?([^\s"']{8,}+)""",
        score=0.5,
        cues="api apikey passwd password secret token",
        valid=lambda value: not value.rstrip(".,;").isalpha(),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans`` (``kind, start, end, score``) and ``masked``, the text with spans replaced by ``[KIND]``.

    Offsets are 0-based code point indices, and ``end`` is exclusive. Spans are ordered by position in
    ``recognisers``, then by start offset. Unless its recogniser is ``certain``, a span is dropped if it
    scores below ``min_score`` or is fully covered by earlier spans. Spans of different kinds may
    otherwise overlap.

    Texts are never truncated. A null text is treated as empty: it has no spans, and ``masked`` is empty.
    Identical texts get identical results.
    """

    def detect_and_mask(texts):
        texts = texts.to_pylist()
        spans_per_text = [_find_spans(text, recognisers, min_score) for text in texts]
        return {
            "spans": spans_per_text,
            "masked": list(map(_mask_spans, texts, spans_per_text)),
        }

    return with_struct_fields(
        docs, make_text_udf(detect_and_mask, _RESULT_SCHEMA)("text")
    )


def format_spans(spans: Column) -> Column:
    """Format ``spans`` as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _find_spans(
    text: str, recognisers: Sequence[Recogniser], min_score: float
) -> list[tuple]:
    prefilter_hits = {
        regex
        for regex in {recogniser.sign for recogniser in recognisers}
        if re.search(regex, text)
    }
    spans, covered = [], bytearray(len(text))
    for recogniser in recognisers:
        for kind, start, end, score in (
            recogniser.spans(text) if recogniser.sign in prefilter_hits else ()
        ):
            if recogniser.certain or (
                score >= min_score and not all(covered[start:end])
            ):
                spans.append((kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
