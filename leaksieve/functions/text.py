"""Unicode-aware text expressions.

Spark has no built-in for NFKC or full case folding. Both come from ICU, which Spark 4 bundles
for its collations, so no text has to leave the JVM. Spark treats such calls as non-deterministic:
use them in a projection, and apply filters before them to preserve predicate pushdown.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# The four ASCII separator control characters are also trimmed from samples.
SAMPLE_PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# Invisible characters that can be inserted into a value to evade pattern matching.
ZERO_WIDTH = "".join(map(chr, (0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))

# All decimal digits are in the first two Unicode planes.
_DIGIT_CODE_POINT_LIMIT = 0x20000


def trim_white_space(text: Column, trim_chars: str = WHITE_SPACE) -> Column:
    """Strip leading and trailing ``trim_chars`` from ``text``."""
    return F.btrim(text, F.lit(trim_chars))


def is_non_blank(text: Column, trim_chars: str = WHITE_SPACE) -> Column:
    """Return true if ``text`` is non-empty after trimming. Checks the first character as a fast path."""
    return F.ascii(text).between(ord("!"), ord("~")) | (
        trim_white_space(text, trim_chars) != ""
    )


def is_ascii(text: Column) -> Column:
    """Return true if ``text`` is all ASCII, and therefore unaffected by normalisation."""
    return F.length(text) == F.octet_length(text)


def normalize_nfkc(text: Column) -> Column:
    """Apply NFKC normalisation, converting full-width letters, ligatures and the like to plain forms."""
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )
    return F.when(text.isNotNull(), composed)


def drop_zero_width(text: Column) -> Column:
    """Remove ``ZERO_WIDTH`` characters from ``text``."""
    return F.regexp_replace(text, f"[{ZERO_WIDTH}]", "")


def normalise(text: Column) -> Column:
    """Normalise ``text`` for the detectors: apply NFKC, then remove zero-width characters."""
    return F.when(is_ascii(text), text).otherwise(drop_zero_width(normalize_nfkc(text)))


def fold_case(text: Column) -> Column:
    """Apply full Unicode case folding, so 'Straße' and 'STRASSE' compare equal. Accents are preserved."""
    folded = F.java_method(
        F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"), text, F.lit(True)
    )
    return F.when(is_ascii(text), F.lower(text)).when(text.isNotNull(), folded)


def extract_ascii_digits(text: Column) -> Column:
    """Convert decimal digits in any script to ASCII 0-9 and drop all other characters."""
    digits = F.regexp_replace(text, rf"[^\p{{Nd}}{supplementary_digits()}]+", "")
    return F.when(is_ascii(digits), digits).otherwise(
        F.translate(digits, *_get_non_ascii_digits())
    )


def supplementary_digits() -> str:
    """Build a regex class for decimal digits above U+FFFF, some of which are newer than Java's Unicode tables."""
    zeros = (
        digit
        for digit, value in zip(*_get_non_ascii_digits())
        if value == "0" and ord(digit) > 0xFFFF
    )
    ranges = "".join(f"{zero}-{chr(ord(zero) + 9)}" for zero in zeros)
    # The first range rejects all BMP characters with a single check.
    return rf"[\x{{10000}}-\x{{{_DIGIT_CODE_POINT_LIMIT:X}}}&&[{ranges}]]"


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate ``text`` to ``max_length`` code points, including a trailing '...' if it was shortened."""
    return F.when(F.length(text) <= max_length, text).otherwise(
        F.concat(F.substring(text, 1, max_length - 3), F.lit("..."))
    )


def sha256(text: Column, salt: str = "") -> Column:
    """Return the lowercase hex SHA-256 digest of ``salt`` followed by ``text``, encoded as UTF-8."""
    return F.sha2(F.concat(F.lit(salt), text) if salt else text, 256)


@cache
def _get_non_ascii_digits() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents as parallel strings."""
    digits = "".join(
        filter(str.isdecimal, map(chr, range(0x80, _DIGIT_CODE_POINT_LIMIT)))
    )
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
