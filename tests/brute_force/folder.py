"""Helpers for loading and processing Parquet tables as lists of plain Python objects."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


@dataclass(frozen=True)
class DataFolder:
    path: str

    @cache
    def rows(self, table):
        return [SimpleNamespace(**row) for row in self.arrow(table).to_pylist()]

    def arrow(self, table):
        return pq.read_table(f"{self.path}/{table}.parquet")

    def distinct(self, table, key):
        return list({getattr(row, key): row for row in self.rows(table)}.values())

    @cache
    def terms(self, kind):
        sorted_rows = sorted(self.rows("taxonomy"), key=lambda row: row.ord)
        return tuple(row.term for row in sorted_rows if row.kind == kind)

    @property
    def levels(self):
        return self.terms("level")

    @property
    def categories(self):
        return self.terms("category")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def with_fields(row, **fields):
    return SimpleNamespace(**vars(row) | fields)


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def count_distinct(values):
    return len(set(values) - {None})


def week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def connected_components(nodes, get_neighbours):
    """Yield each connected component of ``nodes`` as a set."""
    unvisited = set(nodes)
    while unvisited:
        component, frontier = set(), [unvisited.pop()]
        while frontier:
            node = frontier.pop()
            component.add(node)
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            frontier.extend(discovered)
        yield component
