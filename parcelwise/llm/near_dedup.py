"""Group near-duplicate documents into classes using DartMinHash signatures and exact similarity checks.

1. Exact duplicates collapse into one node, and nodes with a matching signature band share an LSH bucket.
2. Each bucket member is compared with the bucket's hub, its most representative member. This is linear
   in the bucket size and resolves nearly all buckets.
3. If a bucket still spans multiple classes, edges between its members may be missing. Those members go
   through an exact prefix filter, which only pairs texts from different classes that could meet the
   threshold. As a result, no bucket is capped or expanded into all pairs.

Every edge is verified against the full texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.arrays import derive_hashes, lengths_to_offsets, parent_indices
from parcelwise.llm.blocks import (
    DocumentBlocks,
    Inbox,
    message_schema,
    pack_messages,
    assign_shards,
)
from parcelwise.llm.components import connected_components
from parcelwise.llm.dart_minhash import WeightedSets, signatures
from parcelwise.llm.frames import (
    broadcast_if_small,
    column,
    limit_arrow_batches,
    evaluate_once,
    rekey_for_skew_join,
    text_or_empty,
    temp_column_name,
    with_group_aggregates,
)
from parcelwise.llm.texts import bounded_batches, to_strings
from parcelwise.sources.scratch import materialize

_BATCH_BYTES = 2 << 20
_POSTINGS_PER_SALT = 1_000
# Prevents floating-point rounding from rejecting a pair that meets a bound exactly.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for Jaccard similarity over lower-cased word shingles, weighted by term frequency.

    A pair at the threshold shares no band with probability ``(1 - threshold ** band_size) ** n_bands``,
    a false negative rate of 5e-8 with the defaults.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    def shingles(self, texts: pa.Array) -> WeightedSets:
        lowered = pa.array(
            [text.lower() for text in to_strings(texts)], pa.large_string()
        )
        return WeightedSets.of_shingles(lowered, self.shingle_words)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id in its class) and ``class_size``.

    A class is a connected component of the similarity graph. A text shorter than one shingle only matches
    texts with the same words, and all texts with no words, including nulls, form one class. Rows with a
    duplicate or null id are still counted; ``class_id`` is null only if every id in the class is null.
    """
    members = _assign_classes(docs, similarity, id_col, text_col)
    classes = with_group_aggregates(
        members, "root", F.min("id").alias("class_id"), F.count("*").alias("class_size")
    )
    return classes.select(F.col("id").alias(id_col), "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each class of :func:`near_duplicate_classes`.

    Null ids sort last. If several rows tie on id, exactly one is kept.
    """
    key_col = temp_column_name()
    members = _assign_classes(docs, similarity, id_col, text_col)
    canonical_keys = members.groupBy("root").agg(
        F.min(_dedup_sort_key(F.col("id"), F.col("node"))).alias(key_col)
    )
    keyed_docs = docs.withColumn(
        key_col, _dedup_sort_key(column(id_col), _text_node_id(text_col))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _dedup_sort_key(doc_id: Column, node: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), node.alias("node")
    )


def _text_node_id(text_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(text_col), 256)), 1, 16)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _assign_classes(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id``, the ``node`` id of its text and the ``root`` of its class."""
    limit_arrow_batches(docs.sparkSession)
    rows = docs.select(
        column(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        evaluate_once(_text_node_id(text_col)).alias("node"),
    )
    doc_bands = materialize(
        rows.select("id", "node", _band_keys(similarity).alias("bands")), "signatures"
    )
    buckets = materialize(_shared_buckets(doc_bands), "buckets")
    candidates = broadcast_if_small(buckets.select("node").distinct())
    texts = materialize(
        rows.join(candidates, "node", "left_semi").drop("id").dropDuplicates(["node"]),
        "suspects",
    )

    hub_pairs = buckets.filter("node != hub").select(
        "node", F.col("hub").alias("other")
    )
    roots = connected_components(_filter_similar_pairs(hub_pairs, texts, similarity))
    unresolved = materialize(
        texts.join(_unresolved_nodes(buckets, roots), "node", "left_semi"), "unsettled"
    )
    postings = materialize(
        _with_roots(_prefix_postings(unresolved, similarity), roots), "prefixes"
    )
    new_edges = materialize(
        _filter_similar_pairs(
            _cross_class_candidates(postings), unresolved, similarity
        ),
        "links",
    )
    if not new_edges.isEmpty():
        roots = connected_components(roots.union(new_edges))
    return _with_roots(doc_bands.select("id", "node"), roots)


def _band_keys(similarity: SimilarityConfig) -> Column:
    n_hashes = similarity.n_bands * similarity.band_size

    @F.arrow_udf("array<long>")
    def compute_band_keys(texts: pa.Array) -> pa.Array:
        batches = bounded_batches(texts, _BATCH_BYTES)
        minhashes = np.concatenate(
            [signatures(similarity.shingles(texts[rows]), n_hashes) for rows in batches]
        )
        keys = (
            derive_hashes(minhashes.view(np.uint64), np.arange(n_hashes))
            .reshape(-1, similarity.band_size)
            .sum(axis=1)
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * similarity.n_bands
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64))

    return compute_band_keys("text")


def _shared_buckets(doc_bands: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` for buckets with at least two nodes.

    The hub is the member whose buckets have the largest total size: among edited copies, the least edited.
    """
    entries = doc_bands.dropDuplicates(["node"]).select(
        "node", F.explode("bands").alias("bucket")
    )
    with_sizes = with_group_aggregates(entries, "bucket", F.count("*").alias("size"))
    shared = materialize(with_sizes.filter("size > 1"), "buckets")
    with_hub_scores = with_group_aggregates(
        shared, "node", F.sum("size").alias("company")
    )
    hub = F.max(F.struct("company", "node"))["node"].alias("hub")
    return with_group_aggregates(with_hub_scores, "bucket", hub).select(
        "bucket", "node", "hub"
    )


def _unresolved_nodes(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    members = _with_roots(buckets.filter("node != hub"), roots)
    has_multiple_roots = (F.min("root") != F.max("root")).alias("mixed")
    return (
        with_group_aggregates(members, "bucket", has_multiple_roots)
        .filter("mixed")
        .select("node")
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs whose exact similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def meets_threshold(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        is_similar = []
        for rows in bounded_batches(left_texts, _BATCH_BYTES):
            for chunk in bounded_batches(right_texts[rows], _BATCH_BYTES):
                encoded = pa.concat_arrays(
                    [left_texts[rows][chunk], right_texts[rows][chunk]]
                ).dictionary_encode()
                sets, pair_indices = similarity.shingles(
                    encoded.dictionary
                ), encoded.indices.to_numpy().reshape(2, -1)
                is_similar += [
                    sets.jaccard(left, right) >= similarity.threshold
                    for left, right in pair_indices.T
                ]
        return pa.array(is_similar, pa.bool_())

    other_texts = texts.select(
        F.col("node").alias("other"), F.col("text").alias("other_text")
    )
    with_texts = pairs.distinct().join(texts, "node").join(other_texts, "other")
    return with_texts.filter(meets_threshold("text", "other_text")).select(
        "node", "other"
    )


def _prefix_postings(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting for each shingle that could be the rarest one a text shares with a similar text.

    The text's remaining weight from that shingle on limits the possible overlap. This gives an upper
    bound on the total weight of a matching text, stored as the posting's ``reach``.
    """
    blocks = DocumentBlocks.of(
        texts.select("text", "node"), "text", F.lit(0), node=F.col("node")
    )
    shingle_counts = blocks.send(
        partial(_count_shingles, similarity, blocks.count),
        message_schema("key", "count"),
    )
    frequencies = blocks.at_shards(
        shingle_counts, _sum_frequencies, message_schema("count")
    )
    schema = "node binary, shingle long, weight double, reach double"
    return blocks.receive(frequencies, partial(_extract_prefixes, similarity), schema)


def _count_shingles(
    similarity: SimilarityConfig, n_shards: int, block: int, docs: pa.Table
) -> pa.Table:
    keys, counts = np.unique(
        similarity.shingles(docs["text"]).elements, return_counts=True
    )
    return pack_messages(block, assign_shards(keys, n_shards), key=keys, count=counts)


def _sum_frequencies(inbox: Inbox) -> pa.Table:
    group_ids = np.unique(inbox.read("key", np.uint64), return_inverse=True)[1]
    return inbox.answer(
        count=np.bincount(group_ids, inbox.read("count")).astype(np.int64)[group_ids]
    )


def _extract_prefixes(
    similarity: SimilarityConfig, docs: pa.Table, inbox: Inbox
) -> pa.Table:
    sets = similarity.shingles(docs["text"])
    frequencies = inbox.read("count")[np.unique(sets.elements, return_inverse=True)[1]]
    doc_indices = parent_indices(np.diff(sets.offsets))
    rarest_first = np.lexsort((frequencies, doc_indices))
    cumulative_weights = lengths_to_offsets(sets.weights[rarest_first])
    total_weights = sets.totals[doc_indices]
    suffix_weights = (
        cumulative_weights[sets.offsets[doc_indices + 1]] - cumulative_weights[:-1]
    )
    max_match_weights = (
        suffix_weights * (1 + 1 / similarity.threshold)
        - total_weights
        + _FLOAT_TOLERANCE
    )
    is_candidate = (frequencies[rarest_first] > 1) & (
        max_match_weights >= similarity.threshold * total_weights
    )
    return pa.table(
        {
            "node": docs["node"].take(doc_indices[is_candidate]),
            "shingle": sets.elements[rarest_first][is_candidate].view(np.int64),
            "weight": total_weights[is_candidate],
            "reach": max_match_weights[is_candidate],
        }
    )


def _cross_class_candidates(postings: DataFrame) -> DataFrame:
    """Pair texts from different classes that share a prefix shingle and satisfy each other's weight bound.

    Only texts outside a shingle's largest class probe for matches, so a very large class of near-duplicates
    is never self-joined. Long posting lists are salted to reduce skew.
    """
    with_min_weight = with_group_aggregates(
        postings, "shingle", F.min("weight").alias("lightest")
    )
    eligible = with_min_weight.filter("reach >= lightest").drop("lightest")
    shingle_stats = (
        eligible.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.ceil(F.sum("count") / _POSTINGS_PER_SALT).alias("n_salts"),
            F.count("*").alias("n_classes"),
        )
        .filter("n_classes > 1")
    )
    cross_class = materialize(
        eligible.join(rekey_for_skew_join(shingle_stats, "shingle"), "shingle"),
        "prefixes",
    )
    probe_side = cross_class.filter("root != largest").withColumn(
        "salt", F.expr("explode(sequence(0, n_salts - 1))")
    )
    index_side = cross_class.selectExpr(
        "shingle",
        "pmod(xxhash64(node), n_salts) AS salt",
        "struct(node, root, weight, reach) AS partner",
    )
    joined = probe_side.join(index_side, ["shingle", "salt"])
    candidates = joined.filter(
        "root != partner.root AND weight <= partner.reach AND partner.weight <= reach"
    )
    return candidates.selectExpr(
        "least(node, partner.node) AS node", "greatest(node, partner.node) AS other"
    )
