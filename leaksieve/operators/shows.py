"""Rankings and profiles by genre. Arguments named ``shows`` come from ``feed_pages.get_latest_shows``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.functions.text import WHITE_SPACE, fold_case, trim_white_space
from leaksieve.operators.ordering import top_per_group


def explode_genres(shows: DataFrame) -> DataFrame:
    """Explode the comma-separated ``genre`` into one row per show and genre, trimmed and case-folded.

    Empty values are kept, and each show's genres are deduplicated.
    """
    genres = F.array_distinct(
        F.transform(F.split("genre", ","), lambda genre: trim_white_space(genre))
    )
    return shows.withColumn("genre", fold_case(F.col("genre"))).withColumn(
        "genre", F.explode(genres)
    )


def explode_valid_shows(shows: DataFrame) -> DataFrame:
    """Return one row per valid show and non-empty genre."""
    return explode_genres(shows.where("problem IS NULL")).where("genre != ''")


def best_per_group(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's highest ``rating`` and its ``show_name`` (smallest on ties), or nulls if unrated."""
    top_rated = F.expr(
        "min(if(rating IS NULL, NULL, (-rating AS rank, show_name, rating))) AS best"
    )
    return (
        ratings.groupBy(*group_cols)
        .agg(top_rated)
        .select(*group_cols, "best.show_name", "best.rating")
    )


def best_in_genres(
    shows: DataFrame, feeds: DataFrame, genres: Sequence[str]
) -> DataFrame:
    """Return the top-rated show in each of ``genres`` for every ``feed_id`` in ``feeds``, or '' if none."""
    normalised = {genre: genre.strip(WHITE_SPACE).casefold() for genre in genres}
    if not normalised:
        raise ValueError("name at least one genre")
    requested_genres = F.explode(
        F.map_from_arrays(F.lit(list(normalised)), F.lit(list(normalised.values())))
    )
    candidates = explode_genres(shows.where("problem IS NULL")).where(
        F.col("genre").isin(*normalised.values())
    )
    return (
        feeds.select("feed_id")
        .distinct()
        .select("feed_id", requested_genres.alias("asked", "genre"))
        .join(
            best_per_group(candidates, "feed_id", "genre"), ["feed_id", "genre"], "left"
        )
        .selectExpr(
            "feed_id",
            "asked AS genre",
            "coalesce(show_name, '') AS show_name",
            "rating",
        )
    )


def top_shows(shows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` show names per genre across all feeds, ranked by their highest rating."""
    max_ratings = (
        explode_valid_shows(shows)
        .groupBy("genre", "show_name")
        .agg(F.max("rating").alias("rating"))
    )
    ranked = top_per_group(
        max_ratings, ["genre"], [F.desc("rating"), "show_name"], top_n
    )
    return ranked.select("genre", "pos", "show_name", "rating")


def profile_genres(shows: DataFrame) -> DataFrame:
    """Profile each genre: counts of shows, feeds and skipped invalid shows, and rating stats for valid shows."""
    show_genres = explode_genres(shows).where("genre != ''")
    ratings = show_genres.selectExpr(
        "genre", "feed_id", "if(problem IS NULL, rating, NULL) AS rating"
    )
    counts = ratings.groupingSets(
        [["genre", "feed_id"], ["genre", "rating"]], "genre", "feed_id", "rating"
    ).agg(F.expr("count(*) AS n"), F.expr("grouping(feed_id) = 0 AS is_feed"))
    return counts.groupBy("genre").agg(
        F.expr("sum(if(is_feed, n, 0)) AS shows"),
        F.expr("count_if(is_feed) AS feeds"),
        F.expr("sum(if(is_feed OR rating IS NOT NULL, 0, n)) AS skipped"),
        F.expr("sum(rating * n) / sum(if(rating IS NULL, NULL, n)) AS mean_rating"),
        F.expr("max(rating) AS best_rating"),
        F.expr("coalesce(max_by(n, rating), 0) AS tied_at_best"),
    )
