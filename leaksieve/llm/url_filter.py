"""Filter web pages by URL using allow/block rules, falling back to trust propagation over the link graph."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.frames import unpack_rows
from leaksieve.llm.link_graph import propagate_trust
from leaksieve.operators.skew import broadcast_or_salted_join

# Rules are inlined into the query plan. Pass long host lists in the seeds table instead.
MAX_RULES = 1_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An 'allow' or 'block' rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("verdict must be 'allow' or 'block'")

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.05,
) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to pages with ``url, html`` columns.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    The longest matching rule sets the verdict, with block rules winning ties. A host becomes a trusted
    seed if rules allow more than half of its pages, or a blocked seed if they block more than half.
    ``seeds`` (``host, trusted``) supplies additional seeds. A page with no matching rule is blocked if
    its host's propagated distrust is at least ``min_distrust`` and exceeds its trust.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no links, and is allowed.
    Hosts unreachable from any seed are also allowed. Null HTML has no links, and long HTML is not truncated.
    Duplicate rows get identical results, and each counts as a separate page of its host.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"at most {MAX_RULES} rules are allowed; pass further hosts as seeds"
        )
    evaluated_pages = _apply_rules(pages.select("url", "html"), rules).where(
        "host != ''"
    )
    majority_vote = "CASE WHEN 2 * count_if(ruling = 'allow') > count(*) THEN true"
    majority_vote += (
        " WHEN 2 * count_if(ruling = 'block') > count(*) THEN false END AS trusted"
    )
    seed_hosts = evaluated_pages.groupBy("host").agg(F.expr(majority_vote))
    if seeds is not None:
        seed_hosts = seed_hosts.unionByName(seeds.select("host", "trusted"))
    scores = propagate_trust(extract_host_links(evaluated_pages), seed_hosts)

    packed = _apply_rules(pages.select(F.struct("*").alias("row"), "url"), rules)
    joined = broadcast_or_salted_join(
        packed, scores, ["host"], ["url"], how="left"
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    return unpack_rows(
        joined,
        **{name: F.col(name) for name in ("host", "path", "rule")},
        verdict=F.coalesce("ruling", F.when(is_distrusted, "block").otherwise("allow")),
        **{name: F.col(name) for name in ("trust", "distrust")},
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges from each page's ``host`` to every host linked by an anchor in its ``html``."""
    targets = F.regexp_extract_all(
        F.regexp_replace("html", _COMMENT_OR_SCRIPT, ""), F.lit(_LINK_HOST), 1
    )
    edges = pages.select(
        F.col("host").alias("src"), F.explode(F.array_distinct(targets)).alias("dst")
    )
    return edges.withColumn("dst", _lower_ascii(F.col("dst")))


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host, path`` and the highest-priority matching rule's name (``rule``) and verdict (``ruling``)."""
    url = F.coalesce("url", F.lit(""))
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    url_parts = {
        "host": _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }
    return pages.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "ruling": best_match[1]}
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
