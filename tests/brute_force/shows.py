"""Reference implementations of the jobs that process paginated show feeds."""

import hashlib
import json
import re
from functools import cache
from itertools import groupby

from tests.brute_force.folder import (
    WHITESPACE,
    count_distinct,
    with_fields,
    group_by,
    mean,
)


def parse_page(body):
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return None
    return page if isinstance(page, dict) else None


def parse_text(value):
    """Replace unpaired surrogates, which UTF-8 cannot encode, with '?'. Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def parse_rating(value):
    if isinstance(value, str):
        decimal_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(WHITESPACE), re.ASCII
        )
        return float(value) if decimal_match else None
    return (
        float(str(value + 0))
        if isinstance(value, (int, float)) and value == value
        else None
    )


def typed(element):
    record = element if isinstance(element, dict) else {}
    name = parse_text(record.get("name"))
    genre = parse_text(record.get("genre"))
    rating = parse_rating(record.get("imdb_rating"))
    show_id = record.get("id")
    null_checks = [("bad_genre", genre), ("bad_rating", rating), ("bad_name", name)]
    problem = next(
        (error_code for error_code, value in null_checks if value is None), None
    )
    return {
        "show_id": (
            show_id if type(show_id) is int and -(2**63) <= show_id < 2**63 else None
        ),
        "name": name,
        "genre": genre,
        "genres": {
            part.strip(WHITESPACE).casefold() for part in (genre or "").split(",")
        }
        - {""},
        "rating": rating,
        "problem": problem if isinstance(element, dict) else "not_object",
    }


@cache
def readable(data):
    fetches = sorted(
        data.distinct("show_pages", "fetch_id"),
        key=lambda f: (f.fetched_at, f.fetch_id),
    )
    return [
        with_fields(f, page=page)
        for f in fetches
        if (page := parse_page(f.body)) is not None
    ]


def current(data):
    return list({(f.feed_id, f.page_no): f for f in readable(data)}.values())


def flatten_records(fetches):
    return [
        with_fields(f, pos=pos, **typed(element))
        for f in fetches
        if isinstance(f.page.get("data"), list)
        for pos, element in enumerate(f.page["data"], 1)
    ]


def members(data):
    return [
        with_fields(s, genre=genre)
        for s in flatten_records(current(data))
        for genre in s.genres
    ]


def rank_shows(data):
    return sorted(
        (s for s in members(data) if not s.problem), key=lambda s: (-s.rating, s.name)
    )


def flatten_show_pages(data):
    for s in flatten_records(current(data)):
        yield s.feed_id, s.page_no, s.pos, s.show_id, s.name, s.genre, s.rating, s.problem


def genre_members(data):
    return [
        (s.genre, s.feed_id, s.page_no, s.pos, s.name, s.rating)
        for s in rank_shows(data)
    ]


def stream_best_per_genre(data):
    for key, (best, *_) in group_by(
        rank_shows(data), lambda s: (s.feed_id, s.genre)
    ).items():
        yield *key, best.name, best.rating


def best_show_in_genre(data):
    best_shows = {row[:2]: row[2:] for row in stream_best_per_genre(data)}
    for feed_id in {f.feed_id for f in data.rows("show_pages")}:
        for genre in ("Action", "Comedy", "Drama", "Western"):
            yield feed_id, genre, *best_shows.get((feed_id, genre.lower()), ("", None))


def top_shows_per_genre(data):
    for genre, shows in group_by(rank_shows(data), lambda s: s.genre).items():
        name_groups = list(group_by(shows, lambda s: s.name).values())
        yield from (
            (genre, pos, best.name, best.rating)
            for pos, (best, *_) in enumerate(name_groups[:5], 1)
        )


def genre_profile(data):
    for genre, shows in group_by(members(data), lambda s: s.genre).items():
        ratings = [s.rating for s in shows if not s.problem]
        max_rating = max(ratings, default=None)
        counts = (
            len(shows),
            count_distinct(s.feed_id for s in shows),
            len(shows) - len(ratings),
        )
        yield genre, *counts, mean(ratings), max_rating, ratings.count(max_rating)


def feed_page_gaps(data):
    pages_by_feed = group_by(current(data), lambda f: f.feed_id)
    for feed_id, fetches in group_by(
        data.rows("show_pages"), lambda f: f.feed_id
    ).items():
        reported_totals = (
            str(f.page.get("total_pages")) for f in pages_by_feed[feed_id]
        )
        page_counts = (
            int(text) for text in reported_totals if re.fullmatch("[0-9]+", text)
        )
        expected_pages = max((n for n in page_counts if 1 <= n < 2**31), default=1)
        present = {f.page_no for f in pages_by_feed[feed_id]}
        attempted = {f.page_no for f in fetches}
        for is_present, run in groupby(
            range(1, expected_pages + 1), present.__contains__
        ):
            if not is_present:
                run = list(run)
                yield feed_id, run[0], run[-1], expected_pages, len(
                    attempted.intersection(run)
                )


def upsert_show_catalog(data):
    current_fetch_ids = {f.fetch_id for f in current(data)}
    records = (s for s in flatten_records(readable(data)) if s.show_id is not None)
    for key, history in group_by(records, lambda s: (s.feed_id, s.show_id)).items():
        latest = history[-1]
        is_listed = any(s.fetch_id in current_fetch_ids for s in history)
        yield *key, latest.name, latest.genre, latest.rating, len(history), history[
            0
        ].fetched_at, latest.fetched_at, is_listed


def walk(responses):
    """Simulate paginating one feed with retries, yielding ``(page_no, tries, status, total_pages, body)``.

    ``responses`` maps ``(page_no, try_no)`` to ``(status, body)``.
    """
    page_no, total_pages = 0, 1
    while (page_no := page_no + 1) <= total_pages:
        for tries in range(1, 7):
            status, body = responses.get((page_no, tries), (None, None))
            if (page := parse_page(body) if status == 200 else None) is not None:
                break
        reported_total = (page or {}).get("total_pages")
        if (
            type(reported_total) in (int, str)
            and re.fullmatch("[0-9]+", str(reported_total))
            and int(reported_total) < 2**31
        ):
            total_pages = int(reported_total)
        yield page_no, tries, status, total_pages, None if page is None else body


def fetch_log(feed_id, pages):
    is_complete = all(body for *_, body in pages)
    for page_no, *outcome, body in pages:
        yield feed_id, page_no, bool(body), *outcome, body and hashlib.sha256(
            body.encode()
        ).hexdigest(), is_complete


def best_fetched(pages, genre):
    if missing_pages := [page_no for page_no, *_, body in pages if not body]:
        return "failed", None, None, missing_pages[0]
    payloads = (parse_page(body).get("data") for *_, body in pages)
    shows = (
        typed(element)
        for data in payloads
        if isinstance(data, list)
        for element in data
    )
    candidates = [
        (-s["rating"], s["name"])
        for s in shows
        if not s["problem"] and genre.casefold() in s["genres"]
    ]
    return (
        ("found", min(candidates)[1], -min(candidates)[0], None)
        if candidates
        else ("no_match", "", None, None)
    )
