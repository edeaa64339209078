"""Exact Jaccard similarity self-join on word shingles, with near-duplicates clustered into connected components.

Identical sets are deduplicated into one node. Nodes that share a signature (see ``signatures``) form candidate pairs,
which are verified by counting the shingles in their intersection. Nothing is sampled or capped.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import with_passthrough_columns, restore
from tillbook.llm.shingles import BLOCK_BYTES, ranked_sets
from tillbook.llm.signatures import signatures
from tillbook.operators.cuts import KeySample
from tillbook.operators.graphs import connected_components, relabel
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize, materialize_observed

# Enumerate all remaining candidate pairs once there are at most this many per posting.
PAIRS_PER_POSTING = 8
SIGNATURE_BATCH_SIZE = 64
_ROW_KEY = ("doc_id", "text_hash")
_POSTING_COLUMNS = ("node", "component", "size", "reach")


class JaccardJoin:
    """An index for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. A text's set holds its distinct shingles of ``width``
    words, and a shorter text forms a single shingle. Null texts and texts without words have an empty set and never
    match. Texts are never truncated, and the threshold is inclusive. IDs may be null or duplicated, since each row is
    treated separately. Only ``doc_id`` and ``text`` are read, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        class_limits: Sequence[int] = (32, 4096),
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold is above 0 and at most 1, and a shingle has at least one word"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        shingle_sets = ranked_sets(docs, width, threshold, block_bytes)
        self._sets = materialize(
            shingle_sets.withColumn("row", F.monotonically_increasing_id())
        )
        linkable = self._sets.filter(F.col("digest").isNotNull())
        self._nodes = materialize(
            linkable.groupBy("digest").agg(
                F.min_by("row", F.struct(*_ROW_KEY)).alias("node")
            )
        )
        representatives = lookup(
            linkable,
            self._nodes.select(F.col("node").alias("row")),
            ["row"],
            "left_semi",
        )
        self._postings = _build_inverted_index(
            representatives, self._threshold, class_limits
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in its component)."""
        component_id = F.col("first.doc_id").alias("component_id")
        return self._with_first_of_component().select(
            "doc_id", "n_shingles", component_id
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest ID (nulls last) in each component unchanged."""
        is_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (
            F.col("first.text_hash") == F.col("text_hash")
        )
        key_counts = (
            self._with_first_of_component()
            .filter("n_shingles > 0")
            .groupBy(*_ROW_KEY, is_first.alias("stays"))
            .count()
        )
        duplicates, metrics = materialize_observed(
            key_counts.filter("NOT stays OR count > 1"), repeated=F.count_if("stays")
        )
        flagged = lookup(
            with_passthrough_columns(
                self._docs, "doc_id", text_hash=F.xxhash64("text")
            ),
            duplicates,
            _ROW_KEY,
            null_safe=True,
        )
        deduplicated = flagged.filter(F.col("stays").isNull())
        if metrics["repeated"]:
            deduplicated = deduplicated.unionByName(
                flagged.filter("stays").dropDuplicates(list(_ROW_KEY))
            )
        return restore(deduplicated, self._docs)

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and the ``representative`` ID used for its shingle set in ``links``."""
        members = self._members().select("doc_id", F.col("component").alias("row"))
        representative_ids = self._sets.select(
            "row", F.col("doc_id").alias("representative")
        )
        return lookup(members, representative_ids, ["row"]).drop("row")

    def links(self) -> DataFrame:
        """Return all linked pairs of representatives ``a`` and ``b``, smaller ID first, with their ``similarity``.

        A cluster of n distinct near-duplicates has up to n² / 2 links. ``components`` avoids enumerating them.
        """
        sorted_ids = F.sort_array(F.array("left_id", "right_id"))
        return self._links.select(
            sorted_ids[0].alias("a"), sorted_ids[1].alias("b"), "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it, including duplicates.

        This costs as much as ``links``. Rows with identical sets are counted in aggregate and never paired.
        """
        members = materialize(self._members())
        member_counts = materialize(members.groupBy("component").count())
        symmetric_links = (
            self._links.select("a", "b")
            .union(self._links.select("b", "a"))
            .toDF("component", "partner")
        )
        neighbor_counts = lookup(
            symmetric_links,
            member_counts.toDF("partner", "count"),
            ["partner"],
            "inner",
        ).drop("partner")
        totals = (
            neighbor_counts.unionByName(member_counts)
            .groupBy("component")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return lookup(members, materialize(totals), ["component"]).select(
            "doc_id", "n_links"
        )

    @cached_property
    def _links(self) -> DataFrame:
        pairs = self._remaining_pairs(
            self._postings.withColumn("is_major", F.lit(False))
        )
        return materialize(
            self._verify(pairs).select("a", "b", "left_id", "right_id", "similarity")
        )

    def _members(self) -> DataFrame:
        members = lookup(self._sets, self._nodes, ["digest"])
        return members.select(
            *_ROW_KEY, "n_shingles", F.coalesce("node", "row").alias("component")
        )

    def _with_first_of_component(self) -> DataFrame:
        members = self._members()
        for labels in self._merges():
            members = relabel(members, "component", labels)
        members = materialize(members)
        sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *_ROW_KEY)
        component_stats = members.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
        first_members = materialize(component_stats.filter("rows > 1").drop("rows"))
        return lookup(members, first_members, ["component"]).withColumn(
            "first", F.coalesce("first", sort_key)
        )

    def _merges(self) -> Iterator[DataFrame]:
        """Yield label mappings that, applied in order, assign each node to its connected component.

        Nodes that are already connected need not be compared. While many candidate pairs remain, each node is compared
        with only one pivot per signature, which connects most of a large cluster in linear work and lets the pivot's
        posting be dropped. The remaining cross-component pairs are then compared exhaustively.
        """
        postings = self._postings
        prev_pair_count = math.inf
        while True:
            shared_signatures, metrics = materialize_observed(
                self._contested(postings),
                pairs=F.sum("pairs"),
                postings=F.sum("postings"),
            )
            if not metrics["pairs"]:
                return
            postings = materialize(
                lookup(
                    postings,
                    shared_signatures.drop("pairs", "postings"),
                    ["signature"],
                    "inner",
                )
                .filter(
                    self._is_enough(F.col("reach"), F.col("size"), F.col("smallest"))
                )
                .withColumn("is_major", F.col("component") == F.col("major"))
            )
            is_last_iteration = (
                not PAIRS_PER_POSTING * metrics["postings"]
                < metrics["pairs"]
                < prev_pair_count / 2
            )
            pairs = (
                self._remaining_pairs(postings.drop("other"))
                if is_last_iteration
                else postings
            )
            labels = connected_components(self._verify(pairs).select("a", "b"))
            yield labels
            if is_last_iteration:
                return
            non_pivot_postings = postings.filter("node != other.node").select(
                "signature", *_POSTING_COLUMNS
            )
            postings = materialize(relabel(non_pivot_postings, "component", labels))
            prev_pair_count = metrics["pairs"]

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Return signatures spanning several components, with the largest one (``major``) and the pivot (``other``)."""
        # A set can only be the smaller of a pair if its overlap bound (reach) meets the threshold at its own size.
        size_if_smaller = F.when(
            self._is_enough(F.col("reach"), F.col("size"), F.col("size")), F.col("size")
        )
        pivot = F.min(
            F.struct(
                (F.col("size") / F.col("reach")).alias("oddness"), *_POSTING_COLUMNS
            )
        )
        by_component = postings.groupBy("signature", "component").agg(
            F.count("*").alias("nodes"),
            F.min(size_if_smaller).alias("smallest"),
            pivot.alias("other"),
        )
        num_nodes = F.sum("nodes")
        by_signature = by_component.groupBy("signature").agg(
            F.max_by("component", "nodes").alias("major"),
            F.min("smallest").alias("smallest"),
            F.min("other").alias("other"),
            num_nodes.alias("postings"),
            ((num_nodes - F.max("nodes")) * num_nodes.cast("double")).alias("pairs"),
        )
        return by_signature.filter("pairs > 0 AND smallest IS NOT NULL")

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each posting with every ``other`` posting of its signature, except within the major component."""
        minor_postings = postings.filter(~F.col("is_major")).select(
            "signature", F.struct(*_POSTING_COLUMNS).alias("other")
        )
        return lookup(postings, minor_postings, ["signature"], "inner").filter(
            "is_major OR node < other.node"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold and link two different components ``a`` and ``b``."""
        can_match = self._is_enough(
            F.least("reach", "other.reach"), F.col("size"), F.col("other.size")
        )
        candidates = pairs.filter(
            (F.col("component") != F.col("other.component")) & can_match
        ).select(
            F.col("node").alias("left"),
            F.col("other.node").alias("right"),
            F.col("component").alias("a"),
            F.col("other.component").alias("b"),
        )
        joined = candidates = materialize(candidates.distinct())
        key_sample = KeySample(candidates.select("left", "right"))
        for side in ("right", "left"):
            shingle_sets = self._sets.select("row", "doc_id", "n_shingles", "tokens")
            shingle_sets = shingle_sets.toDF(
                side, f"{side}_id", f"{side}_size", f"{side}_tokens"
            )
            candidate_sets = lookup(
                shingle_sets, candidates.select(side).distinct(), [side], "left_semi"
            )
            joined = lookup(joined, candidate_sets, [side], "inner", sample=key_sample)
        with_overlap = joined.withColumn(
            "shared",
            F.size(F.array_intersect("left_tokens", "right_tokens")).cast("bigint"),
        )
        overlap = F.col("shared")
        left_size = F.col("left_size")
        right_size = F.col("right_size")
        matches = with_overlap.filter(self._is_enough(overlap, left_size, right_size))
        return matches.withColumn(
            "similarity", overlap / (left_size + right_size - overlap)
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= (size + other_size - overlap) * self._threshold.numerator
        )


def _build_inverted_index(
    shingle_sets: DataFrame, threshold: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    """Return the postings for signatures shared by multiple sets. Each node starts in its own component."""
    generate_postings = partial(
        _generate_signature_postings, threshold=threshold, class_limits=class_limits
    )
    shingle_sets = shingle_sets.select("row", "n_shingles", "tokens", "frequencies")
    postings = materialize(
        shingle_sets.mapInArrow(
            generate_postings,
            "signature bigint, node bigint, size bigint, reach bigint",
        )
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter("count > 1").drop("count")
    )
    return materialize(
        lookup(postings, shared_signatures, ["signature"], "left_semi")
    ).withColumn("component", F.col("node"))


def _generate_signature_postings(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, class_limits: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def build_postings(
        node: pa.Scalar,
        size: pa.Scalar,
        tokens: pa.ListScalar,
        frequencies: pa.ListScalar,
    ) -> np.ndarray:
        arrays = (tokens.values.to_numpy(), frequencies.values.to_numpy())
        hashes, overlap_bounds = signatures(
            *arrays, size.as_py(), threshold, class_limits
        )
        return np.stack(
            np.broadcast_arrays(hashes, node.as_py(), size.as_py(), overlap_bounds)
        )

    for batch in batches:
        for offset in range(0, len(batch), SIGNATURE_BATCH_SIZE):
            postings = np.hstack(
                list(
                    map(
                        build_postings,
                        *batch.slice(offset, SIGNATURE_BATCH_SIZE).columns,
                    )
                )
            )
            yield pa.record_batch(
                list(postings), names=["signature", "node", "size", "reach"]
            )
