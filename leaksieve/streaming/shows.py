"""Maintain the top-rated show per feed and genre as pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leaksieve.operators.columns import latest
from leaksieve.operators.feed_pages import FETCH_COLUMNS, PAGE_KEY, parse_fetches
from leaksieve.operators.shows import best_per_group, explode_genres
from leaksieve.session import checkpoint_frame
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output
from leaksieve.streaming.base import StreamJob

_PAGE_SCHEMA = (
    "fetch_id bigint, feed_id bigint, page_no int, fetched_at timestamp,"
    " leaders array<struct<genre: string, show_name: string, rating: double>>"
)
_LEADER_SCHEMA = (
    "feed_id bigint, genre string, show_name string, rating double, increment bigint"
)
_HAS_LEADER = "show_name IS NOT NULL"


class GenreLeaders(StreamJob):
    """Track the top-rated show per feed and genre.

    A running maximum would be incorrect because a refetched page may no longer contain a show. Instead,
    the leaders of each page's latest version are stored, and each micro-batch re-ranks only the affected
    feeds, reading only their buckets. A genre removed from a feed is overwritten by a tombstone row with
    a null ``show_name``.
    """

    name = "genre_leaders"

    def __init__(self, fetches: DataFrame, output: Output) -> None:
        super().__init__(output)
        self._fetches = fetches
        self._pages = MergedTable(
            output, "page_leaders", _PAGE_SCHEMA, _get_latest_pages, bucket_by="feed_id"
        )
        self._leaders = MergedTable(
            output, self.name, _LEADER_SCHEMA, _get_latest_leaders, bucket_by="feed_id"
        )

    def writer(self) -> DataStreamWriter:
        valid_fetches = (
            parse_fetches(self._fetches)
            .where("readable")
            .select(*FETCH_COLUMNS, "shows")
        )
        return valid_fetches.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._leaders.read().where(_HAS_LEADER).drop("increment")

    def _store(self, fetches: DataFrame, batch_id: int) -> None:
        batch_pages = checkpoint_frame(_get_leaders_by_fetch(fetches))
        self._pages.merge(batch_pages, batch_id)
        candidates = self._pages.lookup(batch_pages).selectExpr(
            "feed_id", "inline(leaders)"
        )
        tombstones = (
            self._leaders.lookup(batch_pages)
            .where(_HAS_LEADER)
            .select("feed_id", "genre")
        )
        updates = best_per_group(
            candidates.unionByName(tombstones, allowMissingColumns=True),
            "feed_id",
            "genre",
        )
        self._leaders.merge(
            updates.withColumn("increment", F.lit(batch_id).cast("bigint")), batch_id
        )


def _get_leaders_by_fetch(fetches: DataFrame) -> DataFrame:
    """Return each fetch with an array of its top-rated show per genre, empty if the page has none."""
    shows = fetches.selectExpr(
        *FETCH_COLUMNS, "inline_outer(filter(shows, s -> s.problem IS NULL))"
    )
    leaders_expr = (
        "collect_list(if(genre = '', NULL, (genre, show_name, rating))) AS leaders"
    )
    top_shows = best_per_group(
        explode_genres(shows.fillna("", ["genre"])), *FETCH_COLUMNS, "genre"
    )
    return top_shows.groupBy(*FETCH_COLUMNS).agg(F.expr(leaders_expr))


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return latest(pages, PAGE_KEY, ["fetched_at", "fetch_id"])


def _get_latest_leaders(leaders: DataFrame) -> DataFrame:
    return latest(leaders, ["feed_id", "genre"], ["increment"])
