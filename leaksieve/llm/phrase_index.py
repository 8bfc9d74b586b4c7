"""A positional inverted index with exact phrase and proximity search, using only built-in Spark functions.

Words are sequences of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A term is
the 64-bit hash of a word, and positions are 0-based word offsets.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.llm.frames import Store, stored
from leaksieve.operators.skew import (
    salted_join,
    prefilter_by_keys,
    broadcast_or_salted_join,
)

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MATCH_COLUMNS = ["key", "phrase", "start"]


def terms(text: Column | str) -> Column:
    """Return the terms of ``text`` in order, or null if ``text`` is null."""
    return F.transform(_words(text), _hash_term)


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _hash_term(word: Column) -> Column:
    lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(
        F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
            lowercased
        )
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Materialized ``term, key, pos`` postings for every word in a corpus.

    The index is sharded by document: each file holds the postings for a subset of documents. Building it
    therefore needs no shuffle, and a very frequent term's posting list spans all files. A search reads
    the posting lists for all its terms in one scan and sorts only those, so postings are written unsorted.
    """

    postings: DataFrame

    @classmethod
    def build(cls, texts: DataFrame, store: Store = stored) -> PhraseIndex:
        """Index ``key, text`` rows, whose keys must be unique bigints. ``store`` writes the postings."""
        words = texts.select("key", F.posexplode(_words("text")).alias("pos", "word"))
        postings = words.select(_hash_term(F.col("word")).alias("term"), "key", "pos")
        return cls(store(postings))

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> PhraseIndex:
        """Load the postings in ``paths`` as a single index. Document keys must be unique across paths."""
        return cls(
            spark.read.schema("term bigint, key bigint, pos int").parquet(*paths)
        )

    def lengths(self) -> DataFrame:
        """Return ``key, n_words`` for each text with at least one word."""
        return self.postings.groupBy("key").agg(F.count("*").alias("n_words"))

    def search(
        self, phrases: DataFrame, slop: int = 0, store: Store = stored
    ) -> DataFrame:
        """Return ``key, phrase, start, stop`` for every match of the distinct ``phrase, terms`` rows.

        A phrase matches where its terms appear in order, with at most ``slop`` intervening words in
        total. ``stop`` is exclusive and is the earliest possible for its ``start``. The posting lists of
        a phrase's two rarest terms are intersected first; the longer lists of its frequent terms are only
        checked in the remaining documents. ``store`` materializes intermediate results.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        shifts = f"explode(sequence(0, {slop})) AS shift"
        query_terms = store(
            phrases.selectExpr(
                "phrase", "size(terms) length", "posexplode(terms) (offset, term)"
            )
        )
        rarest = store(self._rarest_terms(query_terms))
        anchors = broadcast_or_salted_join(
            prefilter_by_keys(self.postings, rarest, "term"),
            rarest,
            ["term"],
            ["key", "pos"],
        )
        starts = anchors.selectExpr("*", shifts).selectExpr(
            "key", "phrase", "pos - offset - shift AS start", "next_term", "next_offset"
        )
        probes = starts.selectExpr("*", shifts).selectExpr(
            *_MATCH_COLUMNS, "next_term AS term", "start + next_offset + shift AS pos"
        )
        next_postings = prefilter_by_keys(
            self.postings, rarest.selectExpr("next_term AS term"), "term"
        )
        candidates = store(
            self._present(probes, next_postings).select(*_MATCH_COLUMNS).distinct()
        )

        expected = broadcast_or_salted_join(
            candidates, query_terms, ["phrase"], ["key", "start"]
        ).selectExpr("*", shifts)
        candidate_postings = prefilter_by_keys(
            prefilter_by_keys(self.postings, candidates, "key"), query_terms, "term"
        )
        matched_terms = self._present(
            expected.selectExpr("*", "start + offset + shift AS pos"),
            candidate_postings,
        )
        # Greedily taking each term's earliest position after the previous term finds a match if one exists.
        greedy_match_expr = """aggregate(
            sort_array(collect_list(struct(offset, shift))),
            named_struct('offset', 0, 'shift', 0),
            (next, seen) -> if(
                seen.offset = next.offset AND seen.shift >= next.shift,
                named_struct('offset', seen.offset + 1, 'shift', seen.shift),
                next
            )
        ) AS reached"""
        return (
            matched_terms.where("offset > 0 OR shift = 0")
            .groupBy(*_MATCH_COLUMNS, "length")
            .agg(F.expr(greedy_match_expr))
            .where("reached.offset = length")
            .selectExpr(*_MATCH_COLUMNS, "start + length + reached.shift AS stop")
        )

    def _rarest_terms(self, query_terms: DataFrame) -> DataFrame:
        """Return each phrase's two rarest terms and their offsets, skipping phrases with an unindexed term."""
        term_counts = (
            prefilter_by_keys(self.postings, query_terms, "term")
            .groupBy("term")
            .count()
        )
        ranked_terms_expr = "sort_array(collect_list(struct(nvl(count, 0) AS count, offset, term))) AS ranked"
        return (
            salted_join(query_terms, term_counts, ["term"], ["phrase"], "left")
            .groupBy("phrase")
            .agg(F.expr(ranked_terms_expr))
            .selectExpr(
                "phrase",
                "ranked[0] AS rarest",
                "nvl(get(ranked, 1), ranked[0]) AS next",
            )
            .where("rarest.count > 0")
            .selectExpr(
                "phrase",
                "rarest.term",
                "rarest.offset",
                "next.term next_term",
                "next.offset next_offset",
            )
        )

    @staticmethod
    def _present(probes: DataFrame, postings: DataFrame) -> DataFrame:
        return probes.join(postings.hint("merge"), ["key", "pos", "term"], "left_semi")
