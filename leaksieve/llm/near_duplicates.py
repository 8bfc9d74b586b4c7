"""Grouping near-duplicate documents by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.bag_minhash import MultisetBatch, compute_band_keys
from leaksieve.llm.frames import (
    Store,
    pack_with_key,
    stored,
    unpack_rows,
    with_struct_fields,
    workspace,
)
from leaksieve.llm.words import make_text_udf
from leaksieve.operators.components import connected_components, find_component_roots
from leaksieve.operators.skew import (
    salted_join,
    prefilter_by_keys,
    broadcast_or_salted_join,
)
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

BLOCK_DOCUMENTS = 256

# Documents larger than this count as multiple documents when sizing blocks.
_DOCUMENT_BYTES = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 1 in 17,000 at the threshold and
    1 in 4 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.slots_per_band) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all counts at least 1"
            )

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the size, 128-bit digest and LSH band keys of each text's shingle multiset."""
        bags = MultisetBatch.of_shingles(texts, self.shingle_words)
        band_keys = compute_band_keys(
            bags.signatures(self.bands * self.slots_per_band), self.bands
        )
        digests = {"digest_a": bags.digests(1), "digest_b": bags.digests(2)}
        return {"shingles": bags.sizes(), "buckets": list(band_keys), **digests}

    def links(self, tile: pa.Table) -> pa.Table:
        """Return edges ``a, b`` that span the connected components of a tile's similarity graph."""
        bags = MultisetBatch.of_shingles(
            tile["text"].combine_chunks(), self.shingle_words
        )
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        overlaps, sizes = bags.overlaps(), bags.sizes()
        is_similar = (
            overlaps * denominator >= (sizes[:, None] + sizes - overlaps) * numerator
        )
        keys = tile["key"].to_numpy()
        roots = keys[find_component_roots(len(keys), *np.nonzero(is_similar))]
        return pa.table({"a": roots[roots != keys], "b": keys[roots != keys]})


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group near-duplicate documents, adding ``group_id, group_size, kept``.

    Each text is represented as a multiset (bag) of five-word shingles, with words lowercased and stripped
    of surrounding punctuation; a shorter text is a single shingle. Two texts are linked if their
    BagMinHash signatures share a band and their exact weighted Jaccard similarity is at least 0.8. Groups
    are the connected components. The member with the lowest ``doc_id`` (nulls last, ties broken by row
    hash) is the representative: it is marked ``kept`` and provides the group ID.

    Texts are never truncated. Null, empty or blank texts match nothing and form singleton groups.
    Duplicate rows that contain words form one group, in which exactly one row is kept.
    """
    similarity = similarity or SimilarityConfig()
    packed = pack_with_key(docs)
    texts = packed.selectExpr("key", "row.doc_id AS id", "row.text")
    digest_cols = ["digest_a", "digest_b"]
    sketch_schema = (
        "shingles bigint, digest_a bigint, digest_b bigint, buckets array<bigint>"
    )
    with_sketches = with_struct_fields(
        texts, make_text_udf(similarity.sketch, sketch_schema)("text")
    )
    with workspace(docs.sparkSession) as store:
        sketches = store(with_sketches.drop("text").where("shingles > 0"))
        by_digest = sketches.groupBy(*digest_cols).agg(
            F.expr("min(struct(key, id, buckets)) first"), F.count("*")
        )
        bags = store(
            by_digest.toDF(*digest_cols, "first", "copies").select(
                *digest_cols, "first.*", "copies"
            )
        )
        components = _BucketLinker(similarity, store, block_documents).components(
            bags, texts
        )
        duplicate_bags = store(
            bags.join(components, "key", "left")
            .where("copies > 1 OR component IS NOT NULL")
            .selectExpr(
                *digest_cols,
                "key",
                "id",
                "copies",
                "coalesce(component, key) AS component",
            )
        )
        groups = duplicate_bags.groupBy("component").agg(
            F.expr("min(key) AS leader"),
            F.expr("min_by(id, key) leader_id"),
            F.expr("sum(copies) size"),
        )
        bag_groups = salted_join(
            duplicate_bags.select(*digest_cols, "component"),
            groups,
            ["component"],
            digest_cols,
        )
        doc_digests = prefilter_by_keys(
            sketches.select("key", *digest_cols), duplicate_bags, "digest_a"
        )
        members = stored(
            salted_join(doc_digests, bag_groups, digest_cols, ["key"]).drop(
                *digest_cols, "component"
            )
        )
    return unpack_rows(
        packed.join(members, "key", "left"),
        group_id=F.expr("if(leader IS NULL, row.doc_id, leader_id)"),
        group_size=F.expr("coalesce(size, 1L)"),
        kept=F.expr("coalesce(leader = key, true)"),
    )


@dataclass(frozen=True)
class _BucketLinker:
    """Links similar documents that share an LSH bucket, without materializing all pairs.

    Documents are grouped into neighbourhoods by the minimum key across their buckets (``home``). Each
    neighbourhood is partitioned into blocks of bounded size. A task compares a tile of one or two blocks
    and returns only a spanning forest.
    """

    similarity: SimilarityConfig
    store: Store
    block_documents: int

    def components(self, bags: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``key, component`` for each of the distinct ``bags`` that is linked to another."""
        entries = self.store(
            self._shared_buckets(bags.selectExpr("key", "explode(buckets) AS bucket"))
        )
        neighbourhoods = entries.groupBy("key").agg(F.min("lowest").alias("home"))
        candidates = self.store(
            prefilter_by_keys(texts, entries, "key")
            .join(neighbourhoods, "key")
            .selectExpr("key", "home", "make_valid_utf8(text) AS text")
            .selectExpr("*", f"ceil(octet_length(text) / {_DOCUMENT_BYTES}) AS room")
        )
        block_counts = self._with_blocks(candidates.drop("text"), ["home"])
        # Partition large neighbourhoods twice, so blocks from one partitioning connect those of the other.
        replicated = block_counts.selectExpr(
            "*", "explode(if(blocks = 1, array(1), array(1, 2))) AS deal"
        )
        tiles = replicated.selectExpr(
            "key", "xxhash64(home, deal, pmod(xxhash64(key, deal), blocks)) AS tile"
        )
        components = self._connected(self._links(tiles, candidates))
        unresolved = self.store(self._undecided(entries, block_counts, components))
        if unresolved.isEmpty():
            return components
        edges = self.store(self._links(self._meeting_tiles(unresolved), candidates))
        return (
            components
            if edges.isEmpty()
            else self._connected(edges.union(components.select("key", "component")))
        )

    def _shared_buckets(self, entries: DataFrame) -> DataFrame:
        bucket_stats = entries.groupBy("bucket").agg(
            F.min("key").alias("lowest"), F.count("*").alias("n")
        )
        shared_buckets = self.store(bucket_stats.where("n > 1").drop("n"))
        return salted_join(
            prefilter_by_keys(entries, shared_buckets, "bucket"),
            shared_buckets,
            ["bucket"],
            ["key"],
        )

    def _with_blocks(self, docs: DataFrame, group_cols: list[str]) -> DataFrame:
        """Add ``blocks``, the number of blocks required for each document's group."""
        block_counts = docs.groupBy(*group_cols).agg(
            F.ceil(F.sum("room") / self.block_documents).alias("blocks")
        )
        return self.store(salted_join(docs, block_counts, group_cols, ["key"]))

    def _undecided(
        self, entries: DataFrame, block_counts: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the entries of buckets with documents that have not yet been connected or compared.

        A large group produces an oversized bucket in every band. These buckets are merged into one, which
        preserves all candidate pairs and lists each member once.
        """
        status_exprs = [
            "blocks = 1 AS met",
            "component IS NULL AS alone",
            "coalesce(component, key) AS component",
        ]
        joined = entries.join(block_counts, "key").join(components, "key", "left")
        members = self.store(
            joined.selectExpr("bucket", "key", "home", "room", *status_exprs)
        )
        bucket_status = members.groupBy("bucket").agg(
            F.expr(
                "min(component) < max(component) AND (min(home) < max(home) OR NOT every(met)) AS open"
            ),
            F.expr(
                f"if(count(*) > {self.block_documents}, min(home), bucket) AS merged"
            ),
        )
        unresolved = broadcast_or_salted_join(
            members, self.store(bucket_status.where("open")), ["bucket"], ["key"]
        )
        return unresolved.selectExpr(
            "merged AS bucket", "key", "home", "room", "alone", "component"
        ).distinct()

    def _meeting_tiles(self, members: DataFrame) -> DataFrame:
        """Return ``key, tile`` assignments covering every same-bucket pair from different components.

        Unlinked documents get separate blocks, so a large component is only compared against those blocks.
        """
        docs = self._with_blocks(
            members.select("key", "home", "alone", "room").distinct(), ["home", "alone"]
        )
        blocks = docs.selectExpr(
            "key", "xxhash64(home, alone, pmod(xxhash64(key), blocks)) AS block"
        )
        member_blocks = self.store(
            members.select("bucket", "key", "component").join(blocks, "key")
        )
        single_component_expr = "if(min(component) = max(component), min(component), NULL) AS only_component"
        target_blocks = member_blocks.groupBy(
            "bucket", F.col("block").alias("host")
        ).agg(F.expr(single_component_expr))
        return (
            salted_join(member_blocks, target_blocks, ["bucket"], ["block"])
            .where("component IS DISTINCT FROM only_component")
            .selectExpr(
                "key", "xxhash64(least(block, host), greatest(block, host)) AS tile"
            )
            .distinct()
        )

    def _links(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        similarity = self.similarity
        tile_texts = tiles.join(candidates.select("key", "text"), "key")
        return tile_texts.groupBy("tile").applyInArrow(
            lambda tile: similarity.links(tile), "a bigint, b bigint"
        )

    def _connected(self, edges: DataFrame) -> DataFrame:
        return self.store(connected_components(edges).withColumnRenamed("node", "key"))
