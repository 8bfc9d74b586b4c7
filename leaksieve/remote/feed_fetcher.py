"""Fetch paginated JSON feeds on the executors.

Pagination starts at page 1 and continues while the page number is at most the total page count. The total
starts at 1 and is overwritten, even with a lower value, by every readable page that reports
``total_pages``. A page still missing after retries does not stop pagination.
"""

from __future__ import annotations

import math
import urllib.request
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.functions.extreme_json import load
from leaksieve.operators.skew import salted_join
from leaksieve.remote.calling import (
    CallFailed,
    CallLimits,
    Transport,
    call_in_waves,
    is_instance_by_name,
    send_over_http,
)
from leaksieve.session import ship_with_tasks, materialize_as_parquet

ship_with_tasks(__name__)

_PAGE_SCHEMA = (
    "feed_id bigint, first_page bigint, assumed_total int, page_no int, fetched_at timestamp, tries int,"
    " last_status int, body string, stated_total int"
)
_MAX_PAGE_RANGES_PER_ROUND = 2**16


@dataclass(frozen=True)
class PageFetcher:
    """Fetches pages from a ``url`` template with ``{feed_id}`` and ``{page_no}`` placeholders.

    A response is readable if it is exactly one JSON object. Each page is retried according to ``limits``,
    with a second full set of attempts if it is still missing.
    """

    url: str
    limits: CallLimits = CallLimits(max_tries=3, first_pause=0.5)
    timeout: float = 10.0
    transport: Transport = send_over_http
    stretch_pages: int = 64
    stretches_per_caller: int = 2_000

    def walk(self, feeds: DataFrame) -> DataFrame:
        """Fetch all pages of each ``feed_id``, even if its page count keeps growing.

        Returns ``feed_id, page_no, fetched_at, tries, last_status, body, total_pages`` for each page.
        ``body`` is null for a missing page, and ``total_pages`` is the total in effect after that page.

        A task fetches one page range sequentially, which completes most feeds in a single round. The
        remaining ranges of a long feed are fetched in parallel, assuming its total is unchanged. If the
        total has decreased, pages past the actual end are discarded.

        Large numbers of ranges are fetched in batches, with at most roughly ``stretches_per_caller``
        ranges per concurrent worker. More feeds therefore increase task count rather than task duration.
        """
        progress = feeds.selectExpr("feed_id", "0L AS reached", "1 AS total").distinct()
        results = []
        page_ranges = self._stretches(progress)
        while (num_ranges := page_ranges.count()) or not results:
            num_batches = math.ceil(
                num_ranges / (self.limits.concurrency * self.stretches_per_caller)
            )
            pages = call_in_waves(
                page_ranges,
                lambda: self._fetch,
                _PAGE_SCHEMA,
                self.limits.concurrency,
                num_batches,
            )
            results.append(materialize_as_parquet(_filter_reachable_pages(pages)))
            last_pages = (
                results[-1]
                .groupBy("feed_id")
                .agg(F.expr("max(struct(page_no, total_pages)) AS last"))
            )
            progress = last_pages.selectExpr(
                "feed_id",
                "bigint(last.page_no) AS reached",
                "last.total_pages AS total",
            )
            page_ranges = self._stretches(progress.where("reached < total"))
        return reduce(DataFrame.union, results)

    def _stretches(self, progress: DataFrame) -> DataFrame:
        """Plan each feed's next page ranges, at most one per page visited so far, as totals may be inflated."""
        lookahead_expr = f"least(greatest(reached, 1), {_MAX_PAGE_RANGES_PER_ROUND}) * {self.stretch_pages}"
        start_pages_expr = f"sequence(reached + 1, least(total, reached + {lookahead_expr}), {self.stretch_pages})"
        return progress.selectExpr(
            "feed_id",
            f"explode({start_pages_expr}) AS first_page",
            "total AS assumed_total",
        )

    def _fetch(self, page_range: dict) -> list[dict]:
        """Fetch a page range in order. ``stated_total`` is the latest total reported so far in the range."""
        rows, stated_total = [], None
        for page_no in range(
            page_range["first_page"], page_range["first_page"] + self.stretch_pages
        ):
            result, content = self._get(
                self.url.format(feed_id=page_range["feed_id"], page_no=page_no)
            )
            stated_total = _parse_total_pages(content, stated_total)
            rows.append(
                page_range | result | {"page_no": page_no, "stated_total": stated_total}
            )
            if page_no >= (
                page_range["assumed_total"] if stated_total is None else stated_total
            ):
                break
        return rows

    def _get(self, url: str) -> tuple[dict, dict]:
        """Fetch a page with retries and return the result and parsed JSON (empty if no response was readable)."""
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        for attempt, _ in enumerate(
            chain(self.limits.tries(), self.limits.tries()), start=1
        ):
            result = {
                "fetched_at": datetime.now(timezone.utc),
                "tries": attempt,
                "last_status": 200,
            }
            try:
                body = self.transport(request, self.timeout).decode(errors="replace")
            except Exception as error:
                if not is_instance_by_name(error, CallFailed):
                    raise
                result["last_status"] = error.status
                continue
            with suppress(ValueError):
                if isinstance(content := load(body), dict):
                    return result | {"body": body}, content
        return result, {}


def _parse_total_pages(content: dict, default: int | None) -> int | None:
    """Return ``total_pages`` if it is an integer or digit string from 0 to 2^31 - 1, else ``default``."""
    digits = str(content.get("total_pages"))
    total = (
        int(digits.lstrip("0")[:11] or 0)
        if digits.isascii() and digits.isdigit()
        else 2**31
    )
    return total if total < 2**31 else default


def _filter_reachable_pages(pages: DataFrame) -> DataFrame:
    """Forward-fill reported totals across ranges and keep the pages that sequential pagination would reach.

    The current round also stops where a range ended early because of a total that later proved too low.
    """
    range_keys = ["feed_id", "first_page"]
    feed_window = Window.partitionBy("feed_id").orderBy("first_page")
    previous_total = F.last("stated", ignorenulls=True).over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = (
        F.lead("first_page").over(feed_window).eqNullSafe(F.col("last_page") + 1)
    )
    range_summaries = (
        pages.groupBy(*range_keys)
        .agg(
            F.expr("max_by(stated_total, page_no) AS stated"),
            F.expr("bigint(max(page_no)) AS last_page"),
        )
        .select(
            *range_keys,
            previous_total.alias("carried_total"),
            F.when(~is_contiguous, F.col("last_page")).alias("breaks_at"),
        )
    )
    total = F.coalesce("stated_total", "carried_total", "assumed_total")
    pages_with_totals = pages.join(range_summaries, range_keys).withColumn(
        "total_pages", total
    )
    stop_pages = pages_with_totals.where(
        "total_pages <= page_no OR page_no = breaks_at"
    )
    last_pages = stop_pages.groupBy("feed_id").agg(F.min("page_no").alias("last_page"))
    return (
        salted_join(pages_with_totals, last_pages, ["feed_id"], ["first_page"])
        .where("page_no <= last_page")
        .select(
            "feed_id",
            "page_no",
            "fetched_at",
            "tries",
            "last_status",
            "body",
            "total_pages",
        )
    )
