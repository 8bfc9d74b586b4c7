"""A catalogue of every show ever seen in a feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.feed_pages import FETCH_COLUMNS, PAGE_KEY, parse_fetches
from leaksieve.operators.skew import salted_join
from leaksieve.session import checkpoint_frame
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output

_ENTRY = (
    "feed_id bigint, page_no int, show_id bigint, receipt bigint,"
    " newest struct<fetched_at: timestamp, fetch_id: bigint, place: int,"
    " show_name: string, genre: string, rating: double>,"
    " sightings bigint, first_seen timestamp"
)
_REJECT_SCHEMA = (
    "fetch_id bigint, feed_id bigint, page_no int, fetched_at timestamp, pos int, problem string,"
    " content string"
)


class ShowCatalog:
    """Shows keyed by feed and show id. Handles late, duplicate and out-of-order fetches.

    The table stores one entry per page and show, plus a marker row (``receipt``) per parseable fetch.
    Markers track which fetches have been ingested and which is the latest for each page. They share a
    table with the entries, so a load commits both atomically.
    """

    def __init__(self, output: Output) -> None:
        self._entries = MergedTable(output, "show_catalog", _ENTRY, _combine_entries)
        self._rejects = MergedTable(
            output, "show_rejects", _REJECT_SCHEMA, lambda df: df.distinct()
        )

    def add_load(self, fetches_df: DataFrame) -> None:
        """Ingest new fetches, quarantining unparseable response bodies and shows without an id."""
        ingested_ids_df = self._receipts().selectExpr("receipt AS fetch_id")
        parsed_df = parse_fetches(fetches_df).dropDuplicates(["fetch_id"])
        new_fetches_df = checkpoint_frame(
            parsed_df.join(ingested_ids_df, "fetch_id", "left_anti")
        )
        self._rejects.merge(_rejects(new_fetches_df))
        self._entries.merge(_combine_entries(_entries(new_fetches_df)))

    def read(self) -> DataFrame:
        """Return the latest record for each show. ``listed`` is false if no current page contains it."""
        latest_fetches_df = (
            self._receipts()
            .groupBy(*PAGE_KEY)
            .agg(F.expr("max(newest).fetch_id AS current"))
        )
        entries_df = self._entries.uncombined().where("show_id IS NOT NULL")
        return (
            salted_join(entries_df, latest_fetches_df, PAGE_KEY, ["show_id"])
            .groupBy("feed_id", "show_id")
            .agg(
                *_entry_aggregates(),
                F.expr("bool_or(newest.fetch_id = current) AS listed"),
            )
            .selectExpr(
                "feed_id",
                "show_id",
                "newest.show_name",
                "newest.genre",
                "newest.rating",
                "sightings",
                "first_seen",
                "newest.fetched_at AS last_seen",
                "listed",
            )
        )

    def rejects(self) -> DataFrame:
        """Return the quarantined response bodies and shows, with the rejection reason in ``problem``."""
        return self._rejects.read()

    def _receipts(self) -> DataFrame:
        return self._entries.uncombined().where("receipt IS NOT NULL")


def _entry_aggregates() -> list[Column]:
    return [
        F.expr("max(newest) AS newest"),
        F.expr("sum(sightings) AS sightings"),
        F.expr("min(first_seen) AS first_seen"),
    ]


def _combine_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*PAGE_KEY, "show_id", "receipt").agg(*_entry_aggregates())


def _entries(parsed_df: DataFrame) -> DataFrame:
    """Explode each parseable fetch into a marker row at position 0 and one entry per show with an id."""
    explode_expr = (
        "posexplode(array_prepend(coalesce(shows, array()), NULL)) AS (place, show)"
    )
    return (
        parsed_df.where("readable")
        .selectExpr(*FETCH_COLUMNS, explode_expr)
        .where("place = 0 OR show.show_id IS NOT NULL")
        .selectExpr(
            *PAGE_KEY,
            "show.show_id",
            "if(place = 0, fetch_id, NULL) AS receipt",
            "struct(fetched_at, fetch_id, place, show.show_name, show.genre, show.rating) AS newest",
            "1L AS sightings",
            "fetched_at AS first_seen",
        )
    )


def _rejects(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.selectExpr("*", "posexplode_outer(shows) AS (place, show)")
        .where("NOT readable OR place IS NOT NULL AND show.show_id IS NULL")
        .selectExpr(
            *FETCH_COLUMNS,
            "place + 1 AS pos",
            "if(readable, 'no_show_id', 'unreadable_body') AS problem",
            "if(readable, to_json(show), unreadable_body) AS content",
        )
    )
