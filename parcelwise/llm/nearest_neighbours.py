"""Approximate search for the largest inner products over balanced posting lists (Chen and others, 2021).

Only the centroids are fitted on a sample and held in memory. Every vector is posted to its nearest list,
and a vector near a boundary also to the lists beyond it. A query visits the lists whose centroids are
within a ratio of its nearest one's distance, and that ratio is calibrated against brute force.

One more coordinate lifts all vectors onto a sphere, where the nearest point has the largest product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
)
from parcelwise.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    distance_ratios,
    squared_distances,
)
from parcelwise.llm.frames import column, rekey_for_skew_join, with_group_aggregates
from parcelwise.sources.scratch import materialize

_BATCH_CELLS = 1 << 19
_CANDIDATES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexSettings:
    """How the index is built.

    The centroids are fitted on a sample of at most ``max_sample_rows`` vectors and ``max_sample_values``
    numbers. There are at most an eighth as many of them, and they are all that every task receives. Lists
    hold about ``list_size`` vectors until that bound is reached, and grow from there.
    """

    list_size: int = 128
    max_replicas: int = 4
    replica_ratio: float = 1.2
    max_sample_rows: int = 1 << 15
    max_sample_values: int = 1 << 23
    calibration_queries: int = 200
    target_recall: float = 0.97
    values_per_task: int = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """Posting lists laid end to end and cut into shards of equal size, so a huge list spans several."""

    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    radius: float
    list_offsets: np.ndarray
    home_sizes: np.ndarray
    settings: IndexSettings

    @property
    def dimension(self) -> int:
        return self.graph.centroids.shape[1] - 1

    @property
    def rows_per_task(self) -> int:
        return max(self.settings.values_per_task // self.dimension, 1)


def select_valid_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The integer ``id`` and the ``vector`` of the rows that can take part in a search.

    Left out are null ids and vectors that are null, empty or zero or hold a null or non-finite number. Of
    rows that share an id, the greatest vector stands. Shorter vectors count as padded with zeros.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        rows.select(
            column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
        )
        .filter(
            F.col("id").isNotNull()
            & finite
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.max(vector).alias("vector"))
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every row of :func:`usable_vectors` in the shared checkpoint folder."""
    vectors = materialize(vectors, "vectors")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, value: total + F.pow(value, 2)
    )
    count, dimension, radius = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    dimension, radius = dimension or 1, radius or 1.0
    sample_size = min(settings.max_sample_rows, settings.max_sample_values // dimension)
    sample = _augment_vectors(
        _sample_vectors(vectors, count, sample_size, dimension)[1], radius
    )
    n_lists = max(min(count // settings.list_size, len(sample) // 8), 1)
    centroids = (
        fit_balanced_centroids(sample, n_lists)
        if len(sample)
        else np.zeros((1, dimension + 1))
    )
    graph = CentroidGraph.of(centroids)

    def post_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, graph.batch_size):
            rows, lists = _assign_posting_lists(
                _vectors_to_matrix(batch["vector"], dimension), graph, radius, settings
            )
            posted = batch.take(rows).append_column("list", pa.array(lists))
            yield posted.append_column("home", pa.array(run_start_mask(rows)))

    schema = f"{vectors.schema.toDDL()}, list long, home boolean"
    postings = materialize(vectors.mapInArrow(post_vectors, schema), "postings")
    sizes = np.zeros((2, n_lists), np.int64)
    for number, size, home_size in (
        postings.groupBy("list").agg(F.count("*"), F.count_if("home")).collect()
    ):
        sizes[:, number] = size, home_size
    return VectorIndex(
        vectors,
        postings.drop("home"),
        graph,
        radius,
        lengths_to_offsets(sizes[0]),
        sizes[1],
        settings,
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float | None = None
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors found for each query.

    ``queries`` comes from :func:`usable_vectors`. A vector with the query's own id is never a result. Scores
    are exact inner products in double precision, and ties go to the smaller id. A query gets fewer than ``k``
    rows only if there are fewer other vectors. By default ``ratio`` is that of :func:`calibrate`.
    """
    ratio = calibrate_distance_ratio(index, queries, k) if ratio is None else ratio
    route = partial(
        _route_queries,
        index.graph,
        index.list_offsets,
        index.home_sizes,
        index.rows_per_task,
        k,
        ratio,
    )
    routed = queries.mapInArrow(
        route, f"{queries.schema.toDDL()}, shard long, lists array<long>"
    )
    visits = materialize(routed, "visits")

    n_groups = F.ceil(F.count("*") / index.rows_per_task).alias("n_groups")
    asking = with_group_aggregates(visits, "shard", n_groups).withColumn(
        "group", F.pmod(F.xxhash64("id"), "n_groups")
    )
    demand = rekey_for_skew_join(visits.groupBy("shard").agg(n_groups), "shard")
    stored = (
        _shard_postings(index)
        .join(demand, "shard")
        .withColumn("group", F.expr("explode(sequence(0, n_groups - 1))"))
    )
    dimension = index.dimension

    def scan(asked: pa.Table, posted: pa.Table) -> pa.Table:
        return pa.table(
            _pack_candidates(
                _merge_top_k(_scan_posting_lists(asked, posted, dimension, k), k)
            )
        )

    by_task = ("shard", "group")
    return _rank_candidates(
        asking.groupBy(*by_task)
        .cogroup(stored.groupBy(*by_task))
        .applyInArrow(scan, _CANDIDATES_SCHEMA),
        k,
    )


def calibrate_distance_ratio(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """The least distance ratio at which a sample of the queries reaches the target recall."""
    ids, asked, truth = _sample_ground_truth(index, queries, k, seed=1)
    found = index.vectors.join(
        F.broadcast(truth), F.col("id") == F.col("vec_id")
    ).toArrow()
    if not len(found):
        return 1.0
    graph = index.graph
    distances = squared_distances(_augment_queries(asked), graph.centroids)
    ratios = distance_ratios(distances, distances.min(axis=1, keepdims=True))
    pair, lists = _assign_posting_lists(
        _vectors_to_matrix(found["vector"], index.dimension),
        graph,
        index.radius,
        index.settings,
    )
    needed = np.full(len(found), np.inf)
    np.minimum.at(
        needed,
        pair,
        ratios[np.searchsorted(ids, found["query_id"].to_numpy())[pair], lists],
    )
    return float(np.quantile(needed, index.settings.target_recall, method="higher")) * (
        1 + 1e-4
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, found: DataFrame, k: int
) -> float:
    """The share of true neighbours that ``found`` holds, on a sample drawn apart from the calibration's."""
    truth = _sample_ground_truth(index, queries, k, seed=2)[2]
    marked = truth.join(
        found.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return marked.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _sample_vectors(
    vectors: DataFrame, count: int, size: int, dimension: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and vectors of at most ``size`` rows, the same however the table is partitioned."""
    lot = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(count, 1)))
    drawn = (
        vectors.filter(lot < 2 * size + 64)
        .orderBy(lot, "id")
        .limit(max(size, 1))
        .toArrow()
        .sort_by("id")
    )
    return drawn["id"].to_numpy(), _vectors_to_matrix(drawn["vector"], dimension)


def _sample_ground_truth(
    index: VectorIndex, queries: DataFrame, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Ids and vectors of a sample of the queries, and their true neighbours among all vectors."""
    dimension = index.dimension
    ids, asked = _sample_vectors(
        queries, queries.count(), index.settings.calibration_queries, dimension, seed
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (batch["id"].to_numpy(), _vectors_to_matrix(batch["vector"], dimension))
            for batch in batches
        )
        yield _pack_candidates(
            _merge_top_k(
                (
                    part
                    for block in blocks
                    for part in _score_candidates(ids, asked, *block, k)
                ),
                k,
            )
        )

    return (
        ids,
        asked,
        _rank_candidates(index.vectors.mapInArrow(scan, _CANDIDATES_SCHEMA), k),
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(first, size)
        for batch in batches
        for first in range(0, len(batch), size)
    )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    values, lengths = _flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]


def _augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


def _assign_posting_lists(
    vectors: np.ndarray, graph: CentroidGraph, radius: float, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector with its home list first, and then those of nearly as close centroids."""
    rows, lists, ratios = graph.search(_augment_vectors(vectors, radius), 1.0)
    posted = (concat_ranges(0, np.bincount(rows)) < settings.max_replicas) & (
        ratios <= settings.replica_ratio
    )
    return rows[posted], lists[posted]


def _shard_postings(index: VectorIndex) -> DataFrame:
    def of_list(values: np.ndarray) -> Column:
        return F.expr(f"array({', '.join(f'{value}L' for value in values)})[int(list)]")

    place = of_list(index.list_offsets[:-1]) + F.pmod(
        F.xxhash64("id"), of_list(np.diff(index.list_offsets))
    )
    return index.postings.withColumn("shard", F.floor(place / index.rows_per_task))


def _route_queries(
    graph: CentroidGraph,
    list_offsets: np.ndarray,
    home_sizes: np.ndarray,
    shard_size: int,
    k: int,
    ratio: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Each query once per shard that holds lists within the ratio, or needed to reach ``k`` vectors."""
    n_lists = len(home_sizes)
    dimension = graph.centroids.shape[1] - 1
    for batch in _split_batches(batches, graph.batch_size):
        rows, lists, ratios = graph.search(
            _augment_queries(_vectors_to_matrix(batch["vector"], dimension)), ratio
        )
        passed = lengths_to_offsets(home_sizes[lists])
        bounds = lengths_to_offsets(np.bincount(rows))
        visited = (ratios <= ratio) | (passed[:-1] - passed[bounds[rows]] <= k)
        starved = np.flatnonzero(np.diff(passed[bounds]) <= k)
        rows = np.append(rows[visited], np.repeat(starved, n_lists))
        lists = np.append(lists[visited], np.tile(np.arange(n_lists), len(starved)))

        first_shards = list_offsets[lists] // shard_size
        n_shards = np.maximum(
            (list_offsets[lists + 1] - 1) // shard_size - first_shards + 1, 0
        )
        rows = np.repeat(rows, n_shards)
        lists = np.repeat(lists, n_shards)
        shards = concat_ranges(first_shards, n_shards)
        order = np.lexsort((shards, rows))
        heads = np.flatnonzero(run_start_mask(rows[order], shards[order]))
        grouped = pa.ListArray.from_arrays(
            np.append(heads, len(order)).astype(np.int32), lists[order]
        )
        routed = batch.take(rows[order[heads]]).append_column(
            "shard", pa.array(shards[order[heads]])
        )
        yield routed.append_column("lists", grouped)


def _scan_posting_lists(
    asked: pa.Table, posted: pa.Table, dimension: int, k: int
) -> Iterator[Candidates]:
    query_ids = asked["id"].to_numpy()
    queries = _vectors_to_matrix(asked["vector"], dimension)
    visited, n_visited = _flatten_lists(asked["lists"])
    visitors = parent_indices(n_visited)
    floors = np.full(len(asked), -np.inf)
    posted = posted.sort_by("list")
    ids = posted["id"].to_numpy()
    vectors = _vectors_to_matrix(posted["vector"], dimension)
    lists, firsts = np.unique(posted["list"].to_numpy(), return_index=True)
    for number, first, last in zip(lists, firsts, [*firsts[1:], len(ids)]):
        chosen = visitors[visited == number]
        yield from _score_candidates(
            query_ids, queries, ids[first:last], vectors[first:last], k, chosen, floors
        )


def _score_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    chosen: np.ndarray | None = None,
    floors: np.ndarray | None = None,
) -> Iterator[Candidates]:
    """Query id, vector id and score of what may be among the ``k`` best of the ``chosen`` queries.

    ``floors`` remembers from call to call what each query has already reached. A matrix product rounds
    differently from place to place, so it only shortlists; scores are then summed in a fixed order, and
    copies of a vector tie exactly.
    """
    chosen = np.arange(len(queries)) if chosen is None else chosen
    floors = np.full(len(queries), -np.inf) if floors is None else floors
    step = max(_BATCH_CELLS // len(ids), 1)
    rounding = 1e-12 * np.abs(vectors).max()
    for first in range(0, len(chosen), step):
        some = chosen[first : first + step]
        rough = queries[some] @ vectors.T
        if len(ids) > k:
            floors[some] = np.maximum(
                floors[some], np.partition(rough, -k - 1, axis=1)[:, -k - 1]
            )
        rows, columns = np.nonzero(
            rough
            >= (floors[some] - rounding * np.abs(queries[some]).sum(axis=1))[:, None]
        )
        others = query_ids[some[rows]] != ids[columns]
        rows = some[rows[others]]
        columns = columns[others]
        scores = np.zeros(others.sum())
        for query_values, values in zip(queries.T, vectors.T):
            scores += query_values[rows] * values[columns]
        yield query_ids[rows], ids[columns], scores


def _merge_top_k(parts: Iterable[Candidates], k: int) -> Candidates:
    """Each query's ``k`` best distinct candidates, in order. Memory follows the result, not the input."""

    def thinned(held: list[Candidates]) -> Candidates:
        queries, ids, scores = map(np.concatenate, zip(*held))
        order = np.lexsort((ids, -scores, queries))
        order = order[run_start_mask(queries[order], ids[order])]
        order = order[positions_in_runs(run_start_mask(queries[order])) < k]
        return queries[order], ids[order], scores[order]

    held, n_new = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0
    for part in parts:
        held.append(part)
        n_new += len(part[0])
        if n_new > _BATCH_CELLS:
            held, n_new = [thinned(held)], 0
    return thinned(held)


def _pack_candidates(candidates: Candidates) -> pa.RecordBatch:
    queries, ids, scores = candidates
    heads = np.flatnonzero(run_start_mask(queries))
    offsets = np.append(heads, len(queries)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)]
    return pa.record_batch([queries[heads], *lists], ["query_id", "vec_ids", "scores"])


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(best: Candidates) -> pa.RecordBatch:
            ranks = (positions_in_runs(run_start_mask(best[0])) + 1).astype(np.int32)
            return pa.record_batch(
                [best[0], ranks, *best[1:]], ["query_id", "rank", "vec_id", "score"]
            )

        unfinished = _merge_top_k([], k)
        for batch in batches:
            (ids, lengths), scores = (
                _flatten_lists(batch["vec_ids"]),
                _flatten_lists(batch["scores"])[0],
            )
            best = _merge_top_k(
                [
                    unfinished,
                    (np.repeat(batch["query_id"].to_numpy(), lengths), ids, scores),
                ],
                k,
            )
            last = np.searchsorted(best[0], best[0][-1])
            yield finished(tuple(values[:last] for values in best))
            unfinished = tuple(values[last:] for values in best)
        yield finished(unfinished)

    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double"
    )
