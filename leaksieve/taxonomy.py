"""The labels a model may choose from: ordered sensitivity levels, and categories."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every prompt includes all terms, so a taxonomy is necessarily small. Jobs inline it as literals.
MAX_TERMS = 2_000


@dataclass(frozen=True)
class Level:
    """A sensitivity level and its expected risk score range. A bound of ``None`` means unbounded."""

    name: str
    risk_lo: int | None = None
    risk_hi: int | None = None
    description: str | None = None


@dataclass(frozen=True)
class Taxonomy:
    """The allowed categories and levels, with levels ordered from least to most sensitive."""

    levels: tuple[Level, ...]
    categories: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.levels:
            raise ValueError("a taxonomy needs at least one level")
        if len(self.levels) + len(self.categories) > MAX_TERMS:
            raise ValueError(f"a taxonomy may have at most {MAX_TERMS} terms")

    @classmethod
    def from_table(cls, terms: DataFrame) -> Taxonomy:
        """Build a taxonomy from a DataFrame with columns ``ord, kind, term, description, risk_lo, risk_hi``."""
        valid_terms = terms.where("kind IN ('level', 'category')")
        rows = valid_terms.orderBy("ord").limit(MAX_TERMS + 1).collect()
        return cls(
            tuple(
                Level(row.term, row.risk_lo, row.risk_hi, row.description)
                for row in rows
                if row.kind == "level"
            ),
            tuple(row.term for row in rows if row.kind == "category"),
        )

    @classmethod
    def from_file(cls, path: str) -> Taxonomy:
        """Read ``sensitivity_levels`` and ``categories`` from a JSON or (with PyYAML) YAML file."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            content = json.loads(text)
        else:
            import yaml

            content = yaml.safe_load(text)
        return cls(
            tuple(
                Level(
                    entry["name"],
                    *entry.get("risk_range", (None, None)),
                    entry.get("description"),
                )
                for entry in content["sensitivity_levels"]
            ),
            tuple(content["categories"]),
        )

    @property
    def level_names(self) -> list[str]:
        return [level.name for level in self.levels]

    @property
    def lowest(self) -> str:
        return self.levels[0].name

    @property
    def highest(self) -> str:
        return self.levels[-1].name

    def is_level(self, term: Column) -> Column:
        """Return whether ``term`` exactly matches a level name (false for null)."""
        return F.coalesce(term.isin(self.level_names), F.lit(False))

    def is_category(self, term: Column) -> Column:
        """Return whether ``term`` exactly matches a category (false for null)."""
        return F.coalesce(term.isin(list(self.categories)), F.lit(False))

    def rank(self, term: Column) -> Column:
        """Return the rank of ``term``, starting at 1 for the lowest level, or 0 if it is not a level."""
        return F.array_position(F.lit(self.level_names), term)


# Default levels, risk score ranges and categories, used when the caller does not provide a taxonomy.
STANDARD_TAXONOMY = Taxonomy(
    (
        Level("PUBLIC", 0, 20),
        Level("INTERNAL", 21, 50),
        Level("CONFIDENTIAL", 51, 80),
        Level("RESTRICTED", 81, 100),
    ),
    (
        "PII",
        "CREDENTIALS",
        "FINANCIAL",
        "HEALTH",
        "LEGAL",
        "SOURCE_CODE",
        "BUSINESS",
        "OTHER",
    ),
)
