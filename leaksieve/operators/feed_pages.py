"""Parse fetched pages of paginated JSON feeds into typed show records and detect missing pages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.functions import strict_json
from leaksieve.operators.ordering import aggregate_between_markers
from leaksieve.operators.skew import salted_join, prefilter_by_keys
from leaksieve.session import checkpoint_frame

PAGE_KEY = ("feed_id", "page_no")
FETCH_COLUMNS = ("fetch_id", "feed_id", "page_no", "fetched_at")

_SPACE = r"\p{IsWhite_Space}*+"
_RATING_IN_STRING = rf"{_SPACE}({strict_json.DECIMAL}(?:[eE][+-]?[0-9]+)?){_SPACE}"

# Page numbers fit in 31 bits, so a feed has at most 2^15 blocks of this many pages.
_PAGES_PER_BLOCK = 2**16


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` of each fetch.

    ``readable`` is true if the body is exactly one JSON object. ``total_pages`` is the reported page
    count of the feed. ``shows`` holds the typed records, each with a validation error in ``problem``
    (null if valid). The raw body is retained as ``unreadable_body`` only if parsing fails.
    """
    parsed = strict_json.with_members(
        fetches.select(*FETCH_COLUMNS, "body"), "body", ["total_pages", "data"], "page"
    )
    return parsed.withColumns(_build_page_columns()).drop("body", "page")


def get_unreadable_fetches(parsed: DataFrame) -> DataFrame:
    """Return the fetches that failed to parse, with their raw bodies, for quarantine."""
    unreadable = parsed.where("NOT readable")
    return unreadable.selectExpr(*FETCH_COLUMNS, "unreadable_body AS body").distinct()


def get_latest_pages(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest readable fetch per feed and page number."""
    latest_values = (
        F.expr(f"max_by({name}, (fetched_at, fetch_id)) AS {name}") for name in columns
    )
    return parsed.where("readable").groupBy(*PAGE_KEY).agg(*latest_values)


def get_latest_shows(parsed: DataFrame) -> DataFrame:
    """Explode the latest version of each page into one row per show, with its 1-based ``pos``."""
    return (
        get_latest_pages(parsed, "shows")
        .selectExpr(*PAGE_KEY, "posexplode(shows) AS (place, show)")
        .selectExpr(*PAGE_KEY, "place + 1 AS pos", "show.*")
    )


def find_page_gaps(parsed: DataFrame) -> DataFrame:
    """Return the missing page ranges of each feed, up to its highest reported page count.

    Gaps are derived from the pages that are present, so cost scales with the number of fetches even
    if a feed reports two billion pages. A count check filters out complete feeds first.
    """
    pages = checkpoint_frame(
        parsed.groupBy(*PAGE_KEY).agg(
            F.expr("bool_or(readable) AS present"),
            F.expr(
                "max_by(total_pages, (readable, fetched_at, fetch_id)) AS total_pages"
            ),
        )
    )
    page_counts = pages.groupBy("feed_id").agg(
        F.expr("coalesce(max(total_pages), 1) AS expected_pages"),
        F.expr("count_if(present AND page_no > 0) AS held"),
        F.expr("max(if(present, page_no, 0)) AS last_held"),
    )
    incomplete_feeds = page_counts.where(
        "held != expected_pages OR last_held != held"
    ).select("feed_id", "expected_pages")
    sentinels = incomplete_feeds.selectExpr(
        "feed_id", "explode(array(0L, expected_pages + 1L)) AS at", "true"
    )
    page_positions = (
        prefilter_by_keys(pages, incomplete_feeds, "feed_id")
        .selectExpr("feed_id", "bigint(page_no) AS at", "present")
        .union(sentinels)
        .groupBy("feed_id", "at")
        .agg(F.expr("bool_or(present) AS is_marker"))
        .withColumn("weight", F.expr("if(is_marker, 0L, 1L)"))
    )
    gaps = aggregate_between_markers(page_positions, "feed_id", _PAGES_PER_BLOCK).where(
        "opened_by >= 0 AND closed_by > opened_by + 1"
    )
    return (
        salted_join(gaps, incomplete_feeds, ["feed_id"], ["opened_by"])
        .where("opened_by < expected_pages")
        .selectExpr(
            "feed_id",
            "int(opened_by + 1) AS first_page",
            "int(closed_by - 1) AS last_page",
            "expected_pages",
            "weight AS unreadable",
        )
    )


@cache
def _build_page_columns() -> dict[str, Column]:
    raw_total = F.col("page.total_pages")
    total_text = F.coalesce(strict_json.as_string(raw_total), raw_total)
    records = F.transform(
        strict_json.elements(F.col("page.data")),
        lambda element: F.when(
            strict_json.is_object(element),
            strict_json.members(element, ["id", "name", "genre", "imdb_rating"]),
        ),
    )
    return {
        "readable": F.expr("page IS NOT NULL"),
        "unreadable_body": F.expr("if(page IS NULL, body, NULL)"),
        "total_pages": F.when(
            total_text.rlike(r"\A0*+[0-9]+\z"), total_text.try_cast("int")
        ),
        "shows": F.transform(
            F.transform(records, _parse_show_record), _with_validation_error
        ),
    }


def _parse_show_record(record: Column) -> Column:
    fields = F.struct(
        strict_json.as_integer(record["id"]).alias("show_id"),
        strict_json.as_string(record["name"]).alias("show_name"),
        strict_json.as_string(record["genre"]).alias("genre"),
        strict_json.as_number(record["imdb_rating"], _RATING_IN_STRING).alias("rating"),
    )
    return F.when(record.isNotNull(), fields)


def _with_validation_error(show: Column) -> Column:
    validation_error = (
        F.when(show.isNull(), "not_object")
        .when(show["genre"].isNull(), "bad_genre")
        .when(show["rating"].isNull(), "bad_rating")
        .when(show["show_name"].isNull(), "bad_name")
    )
    fields = (
        show[name].alias(name) for name in ("show_id", "show_name", "genre", "rating")
    )
    return F.struct(*fields, validation_error.alias("problem"))
