"""Jobs for paginated JSON feeds of TV shows, using the latest readable fetch of each page."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.errors import DataError, require_empty
from leaksieve.operators import feed_pages, shows
from leaksieve.operators.skew import broadcast_or_salted_join
from leaksieve.remote.feed_fetcher import PageFetcher
from leaksieve.session import checkpoint_frame
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables, spread
from leaksieve.stores.show_catalog import ShowCatalog

DEFAULT_GENRES = ("Action",)
MAIN_GENRES = ("Action", "Comedy", "Drama", "Western")

_PAGES_PER_TASK = 10_000


def best_shows(
    fetches: DataFrame,
    output: Output,
    genres: Sequence[str] = DEFAULT_GENRES,
    strict: bool = False,
) -> DataFrame:
    """Publish the top-rated show per feed and genre, from a table or from ``sources.page_files``.

    Also publishes unreadable bodies and missing pages. With ``strict``, missing pages fail the job.
    """
    parsed = checkpoint_frame(feed_pages.parse_fetches(spread(fetches)))
    outputs = {
        "missing_pages": feed_pages.find_page_gaps(parsed),
        "unreadable_pages": feed_pages.get_unreadable_fetches(parsed),
        "best_shows": shows.best_in_genres(
            feed_pages.get_latest_shows(parsed), fetches, genres
        ),
    }
    if strict:
        gaps = output.publish("missing_pages", outputs.pop("missing_pages"))
        require_empty(gaps, "runs of missing pages")
    return output.publish_together(**outputs)["best_shows"]


class FetchedFeeds(NamedTuple):
    """The DataFrames published by ``fetch_feeds``."""

    fetched_pages: DataFrame
    missing_pages: DataFrame
    fetch_log: DataFrame


def fetch_feeds(
    feeds: DataFrame, fetcher: PageFetcher, output: Output, strict: bool = True
) -> FetchedFeeds:
    """Fetch all pages of each ``feed_id`` and publish the readable ones with the ``show_pages`` schema.

    The log has one row per page with its attempt count, body digest and whether its feed is complete.
    Pages still missing after retries are also published, and then fail the job if ``strict`` is set.
    """
    results = fetcher.walk(feeds).withColumn("fetched", F.isnotnull("body"))
    missing_pages = results.where("NOT fetched").select(
        "feed_id", "page_no", "tries", "last_status"
    )
    fetch_log = broadcast_or_salted_join(
        results,
        _get_first_missing_pages(missing_pages),
        ["feed_id"],
        ["page_no"],
        how="left",
    ).selectExpr(
        *"feed_id page_no fetched tries last_status total_pages".split(),
        "sha2(body, 256) AS body_digest",
        "first_missing_page IS NULL AS feed_complete",
    )
    pages = results.where("fetched").selectExpr(
        "xxhash64(feed_id, page_no, fetched_at) AS fetch_id",
        "feed_id",
        "page_no",
        "fetched_at",
        "body",
    )
    fetched = FetchedFeeds(
        **output.publish_together(
            fetched_pages=pages, missing_pages=missing_pages, fetch_log=fetch_log
        )
    )
    if strict and (
        first_missing := fetched.missing_pages.orderBy("feed_id", "page_no").first()
    ):
        raise DataError(
            f"page {first_missing.page_no} of feed {first_missing.feed_id} could not be fetched in {first_missing.tries} tries"
        )
    return fetched


def fetch_best_shows(
    feeds: DataFrame,
    fetcher: PageFetcher,
    output: Output,
    genres: Sequence[str] = DEFAULT_GENRES,
    strict: bool = False,
) -> DataFrame:
    """Fetch the feeds and publish the top-rated show per feed for each of ``genres``.

    ``status`` is 'found', 'no_match' with an empty name, or 'failed' if a page is missing. A failed feed
    returns no show, since the best one may be on the missing page; with ``strict`` it fails the job.
    """
    fetched = fetch_feeds(feeds, fetcher, output, strict)
    records = feed_pages.get_latest_shows(
        feed_pages.parse_fetches(spread(fetched.fetched_pages, _PAGES_PER_TASK))
    )
    top_rated = shows.best_in_genres(records, feeds, genres).join(
        _get_first_missing_pages(fetched.missing_pages), "feed_id", "left"
    )
    report = top_rated.selectExpr(
        "feed_id",
        "genre",
        "nvl2(first_missing_page, 'failed', nvl2(rating, 'found', 'no_match')) AS status",
        "nvl2(first_missing_page, NULL, show_name) AS show_name",
        "nvl2(first_missing_page, NULL, rating) AS rating",
        "first_missing_page",
    )
    return output.publish("best_shows", report)


def best_show_in_genre(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    genres: Sequence[str] = MAIN_GENRES,
    strict: bool = False,
) -> DataFrame:
    """Find the top-rated show per feed for each requested genre.

    Genres match whole items in a show's comma-separated list, ignoring case and surrounding whitespace.
    Invalid records are excluded, ties are broken by ascending name, and a feed with no match returns an
    empty name. See ``best_shows`` for the side outputs.
    """
    fetches = Tables(spark, data_dir).read("show_pages")
    return best_shows(fetches, Output(spark, out_dir), genres, strict)


def flatten_show_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the latest pages into one typed row per record.

    ``problem`` flags records that are not JSON objects or lack a valid genre, rating or name. These
    records and unreadable bodies are published separately from the valid shows.
    """
    parsed = checkpoint_frame(_load_parsed_fetches(spark, data_dir))
    records = feed_pages.get_latest_shows(parsed)
    published = Output(spark, out_dir).publish_together(
        shows=records.where("problem IS NULL"),
        unusable_shows=records.where("problem IS NOT NULL"),
        unreadable_pages=feed_pages.get_unreadable_fetches(parsed),
    )
    return published["shows"].union(published["unusable_shows"])


def feed_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page ranges that need to be refetched.

    Each row is a contiguous range of pages with no readable fetch, up to the feed's highest reported
    page count. ``unreadable`` counts the pages in the range for which a fetch was attempted.
    """
    return feed_pages.find_page_gaps(_load_parsed_fetches(spark, data_dir))


def genre_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index valid shows by genre.

    Returns one row per show and genre (trimmed and case-folded), with the show's position in the feed.
    """
    shows_by_genre = shows.explode_valid_shows(
        feed_pages.get_latest_shows(_load_parsed_fetches(spark, data_dir))
    )
    return shows_by_genre.select(
        "genre", "feed_id", "page_no", "pos", "show_name", "rating"
    )


def top_shows_per_genre(
    spark: SparkSession, data_dir: str, *, keep: int = 5
) -> DataFrame:
    """Rank the top shows in each genre across all feeds.

    Shows are deduplicated by name, keeping the highest rating. Ties are broken by ascending name.
    """
    return shows.top_shows(
        feed_pages.get_latest_shows(_load_parsed_fetches(spark, data_dir)), keep
    )


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each genre.

    Counts records, feeds and invalid records. For valid records, reports the mean and maximum rating
    and the number tied at the maximum.
    """
    return shows.profile_genres(
        feed_pages.get_latest_shows(_load_parsed_fetches(spark, data_dir))
    )


def upsert_show_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert a batch of fetches into the stored show catalogue.

    Each show, keyed by feed and id, has its latest values, the count and time range of its
    occurrences, and whether a current page still lists it.
    """
    catalog = ShowCatalog(Output(spark, out_dir))
    catalog.add_load(Tables(spark, data_dir).read_spread("show_pages"))
    return catalog.read()


def _load_parsed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_pages.parse_fetches(Tables(spark, data_dir).read_spread("show_pages"))


def _get_first_missing_pages(missing_pages: DataFrame) -> DataFrame:
    return missing_pages.groupBy("feed_id").agg(
        F.min("page_no").alias("first_missing_page")
    )
