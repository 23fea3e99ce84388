"""Exact top-k search by inner product, with the three-phase uniform threshold (TPUT) algorithm.

Vectors are split by dimension into m slices, and each task scores one slice of a query block
against a candidate block. A score is thus a sum over m distributed lists, and only their top
entries are shuffled (Cao and Wang, "Efficient top-k query calculation in distributed networks"):

1. Each list emits its top k entries. The k-th best of their full scores is a safe cutoff.
2. The cutoff is sent to all of the query's lists. A candidate that reaches it must score at least
   cutoff / m in some list, so each list emits its entries at or above that threshold.
3. The missing partial scores of those candidates are computed to get their exact scores.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import EMPTY_INT_ARRAY, ranges
from tillhouse.storage.scratch import checkpoint

_TILE_KEY = ["query_block", "block", "slice"]
_PAIR_KEY = ["query_id", "vec_id"]
_ENTRY_SCHEMA = "query_id long, vec_id long, slice long, score long"
_SCORE_BATCH_SIZE = 2**20
# By the Cauchy-Schwarz inequality, scores of vectors below this limit cannot overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or to null if it is null or not finite."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = vectors.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return valid.groupBy("id").agg(F.max("vector").alias("vector"))


class _VectorBlock(NamedTuple):
    """A tile's queries or candidates: ids in ascending order and a matrix of vector slices."""

    ids: np.ndarray
    matrix: np.ndarray


def _split_tile(tile: pa.Table) -> tuple[_VectorBlock, _VectorBlock]:
    tile = tile.sort_by("id")
    vectors = tile["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(tile), lengths.max(initial=0)), np.int64)
    matrix[np.repeat(np.arange(len(tile)), lengths), ranges(0, lengths)] = (
        vectors.flatten()
    )
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    return _VectorBlock(ids[is_query], matrix[is_query]), _VectorBlock(
        ids[~is_query], matrix[~is_query]
    )


def _compute_partial_scores(
    queries: _VectorBlock, candidates: _VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query ids with one row of partial scores per query."""
    if not len(candidates.ids):
        return
    left, right = queries.matrix, candidates.matrix.T
    if (
        int(np.abs(left).sum(axis=1).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left = left.astype(np.float64)
        right = right.astype(np.float64)
    batch_size = _SCORE_BATCH_SIZE // len(candidates.ids) + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        yield queries.ids[batch], (left[batch] @ right).astype(np.int64)


def _build_entries(
    tile: pa.Table, results: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> pa.Table:
    query_ids, vec_ids, scores = map(
        np.concatenate, zip((EMPTY_INT_ARRAY,) * 3, *results)
    )
    slice_ids = np.repeat(tile["slice"].to_numpy()[:1], len(vec_ids))
    return pa.table(
        [query_ids, vec_ids, slice_ids, scores], [*_PAIR_KEY, "slice", "score"]
    ).filter(query_ids != vec_ids)


def _local_top_k(k: int, tile: pa.Table) -> pa.Table:
    queries, candidates = _split_tile(tile)
    # Take k + 1 because the query may match itself.
    limit = min(k + 1, len(candidates.ids))
    results = []
    for query_ids, scores in _compute_partial_scores(queries, candidates):
        top_idx = np.argpartition(scores, -limit, axis=1)[:, -limit:]
        top_scores = np.take_along_axis(scores, top_idx, axis=1)
        results.append(
            (
                np.repeat(query_ids, limit),
                candidates.ids[top_idx.ravel()],
                top_scores.ravel(),
            )
        )
    return _build_entries(tile, results)


def _scores_above_threshold(slices: int, tile: pa.Table, cutoffs: pa.Table) -> pa.Table:
    queries, candidates = _split_tile(tile)
    cutoffs = cutoffs.sort_by("query_id")
    query_ids, cutoff_ids, cutoff = (
        cutoffs[name].to_numpy() for name in (*_PAIR_KEY, "score")
    )
    queries = _VectorBlock(
        query_ids, queries.matrix[np.searchsorted(queries.ids, query_ids)]
    )
    results = []
    for batch_ids, scores in _compute_partial_scores(queries, candidates):
        query_idx = np.searchsorted(query_ids, batch_ids)
        rows, columns = np.nonzero(scores >= -(-cutoff[query_idx, None] // slices))
        vec_ids = candidates.ids[columns]
        scores = scores[rows, columns]
        query_idx = query_idx[rows]
        # A candidate that would lose the tie-break on id must strictly exceed the cutoff.
        mask = (vec_ids <= cutoff_ids[query_idx]) | (
            scores > cutoff[query_idx] // slices
        )
        results.append((query_ids[query_idx][mask], vec_ids[mask], scores[mask]))
    return _build_entries(tile, results)


def _score_pairs(tile: pa.Table, pairs: pa.Table) -> pa.Table:
    queries, candidates = _split_tile(tile)
    results = []
    for batch in pairs.to_batches(
        _SCORE_BATCH_SIZE // (queries.matrix.shape[1] + 1) + 1
    ):
        query_ids, vec_ids = (batch[name].to_numpy() for name in _PAIR_KEY)
        left = queries.matrix[np.searchsorted(queries.ids, query_ids)]
        right = candidates.matrix[np.searchsorted(candidates.ids, vec_ids)]
        results.append((query_ids, vec_ids, np.einsum("ij,ij->i", left, right)))
    return _build_entries(tile, results)


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1))


def _hash_block(id_column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_blocks))


class _TileGrid:
    """The Cartesian product of query blocks, candidate blocks and dimension slices."""

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, slices: int, block_size: int
    ):
        self._slices = slices
        self._query_blocks = queries.count() // block_size + 1
        self._blocks = candidates.count() // block_size + 1
        query_rows = queries.withColumns(
            {
                "is_query": F.lit(True),
                "query_block": _hash_block("id", self._query_blocks),
            }
        ).withColumn("block", F.explode(_index_sequence(self._blocks)))
        candidate_rows = candidates.withColumns(
            {"is_query": F.lit(False), "block": _hash_block("id", self._blocks)}
        ).withColumn("query_block", F.explode(_index_sequence(self._query_blocks)))
        self._rows = (
            query_rows.unionByName(candidate_rows)
            .withColumn("slice", F.explode(_index_sequence(slices)))
            .withColumn(
                "vector", F.filter("vector", lambda _, i: i % slices == F.col("slice"))
            )
        )

    def _ask(self, requests: DataFrame, handler: Callable[..., pa.Table]) -> DataFrame:
        keyed = requests.withColumn(
            "query_block", _hash_block("query_id", self._query_blocks)
        )
        cogrouped = self._rows.groupBy(*_TILE_KEY).cogroup(keyed.groupBy(*_TILE_KEY))
        return cogrouped.applyInArrow(
            lambda tile, tile_requests: handler(tile, tile_requests), _ENTRY_SCHEMA
        )

    def heads(self, k: int) -> DataFrame:
        """Return each query's top partial scores in every tile."""
        return self._rows.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: _local_top_k(k, tile), _ENTRY_SCHEMA
        )

    def reaching(self, cutoffs: DataFrame) -> DataFrame:
        """Return the partial scores that meet their query's threshold of cutoff / slices."""
        replicated = cutoffs.withColumn(
            "block", F.explode(_index_sequence(self._blocks))
        ).withColumn("slice", F.explode(_index_sequence(self._slices)))
        return self._ask(replicated, partial(_scores_above_threshold, self._slices))

    def resolved(self, entries: DataFrame) -> DataFrame:
        """Compute the full score of each query-candidate pair in ``entries``."""
        missing = F.array_except(
            _index_sequence(self._slices), F.collect_list("slice")
        ).alias("missing")
        known = checkpoint(
            entries.groupBy(*_PAIR_KEY).agg(F.sum("score").alias("score"), missing)
        )
        requests = known.select(
            *_PAIR_KEY,
            _hash_block("vec_id", self._blocks).alias("block"),
            F.explode("missing").alias("slice"),
        )
        partial_scores = (
            self._ask(requests, _score_pairs)
            .drop("slice")
            .unionByName(known.drop("missing"))
        )
        return partial_scores.groupBy(*_PAIR_KEY).agg(F.sum("score").alias("score"))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    slices: int = 2,
    block_size: int = 2**13,
) -> DataFrame:
    """Find the top ``k`` candidates for each query by inner product of their integer vectors.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id,
    and a query never matches its own id. With fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id, the vector or any component is null, or if the vector's norm is
    2**31 or more, which could overflow a score. Rows are deduplicated by id, keeping the greatest
    vector. Vectors with fewer dimensions are zero-padded. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among identical vectors, only the k smallest ids can rank, or k + 1 if one is the query.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    ranked_candidates = _select_valid_vectors(
        candidates, id_column, vector_column
    ).withColumn("turn", duplicate_rank)
    tiles = _TileGrid(
        checkpoint(_select_valid_vectors(queries, id_column, vector_column)),
        checkpoint(ranked_candidates.filter(F.col("turn") <= k + 1).drop("turn")),
        slices,
        block_size,
    )
    provisional = _top_k_per_query(tiles.resolved(tiles.heads(k)), k).groupBy(
        "query_id"
    )
    cutoffs = provisional.agg(
        *(F.max_by(name, "rank").alias(name) for name in ("vec_id", "score"))
    )
    exact_scores = tiles.resolved(tiles.reaching(cutoffs))
    return _top_k_per_query(exact_scores, k).select(
        "query_id", "rank", "vec_id", "score"
    )
