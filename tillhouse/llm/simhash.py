"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

If two fingerprints have Hamming distance d, their popcounts differ by at most d. The same bound
holds for the sum of per-slice popcount differences, which prunes far more pairs. Distinct
fingerprints are therefore bucketed into cells by their slice popcounts, cells are split into tiles
of bounded size, and only tiles whose popcounts are within the radius are compared. Larger corpora
use more slices, so the cost per fingerprint grows only polylogarithmically with corpus size.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, product, repeat
from math import ceil, comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.columns import id_order, coalesce_empty, unwrap_columns, wrap_columns
from tillhouse.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    contract_edges,
)
from tillhouse.operators.lookup import lookup_join, broadcast_if_small
from tillhouse.storage.scratch import checkpoint

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**17
_MAX_SLICES = 16
# Shuffling a fingerprint to a neighbouring cell costs about as much as this many comparisons.
_SHUFFLE_COST = 256


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of the text: the bitwise majority of its shingle hashes, as a signed integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                compute_fingerprint(text.as_py(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.set_column(2, "fingerprint", pa.array(fingerprints, pa.int64()))

    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
        coalesce_empty(text_column).cast("binary").alias("text"),
    )
    return map_batches(
        texts_df, fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _slice_bounds(slices: int) -> Iterator[tuple[int, int]]:
    return pairwise(64 * i // slices for i in range(slices + 1))


def _cell_base(radius: int, slices: int) -> int:
    """Return the radix for encoding slice popcounts as a cell id, so neighbour offsets never carry."""
    return ceil(64 / slices) + 1 + radius


def choose_slice_count(num_fingerprints: int, radius: int) -> int:
    """Return the cheapest slice count by estimate; more slices mean smaller cells but more neighbours."""

    def estimate_cost(slices: int) -> float:
        num_neighbours = sum(
            2**n * comb(slices, n) * comb(radius, n) for n in range(slices + 1)
        )
        widths = [end - start for start, end in _slice_bounds(slices)]
        collision_probability = prod(
            comb(2 * width, width) / 4**width for width in widths
        )
        return num_neighbours * (
            _SHUFFLE_COST + num_fingerprints * collision_probability
        )

    slice_counts = range(1, _MAX_SLICES + 1)
    return min(
        (n for n in slice_counts if _cell_base(radius, n) ** n < 2**62),
        key=estimate_cost,
    )


def _neighbour_cell_offsets(radius: int, slices: int) -> list[int]:
    """Return the offsets from a cell id to itself and to each higher cell id within the radius."""
    offsets = {(0, 0)}
    for _ in range(slices):
        offsets = {
            (offset * _cell_base(radius, slices) + delta, distance + abs(delta))
            for (offset, distance), delta in product(
                offsets, range(-radius, radius + 1)
            )
            if distance + abs(delta) <= radius
        }
    return sorted({offset for offset, _ in offsets if offset >= 0})


def build_candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, slices: int, tile_size: int
) -> DataFrame:
    """Return the tile pairs (``left``, ``right``) that may contain fingerprints within the radius."""
    cell_id = F.lit(0).cast("long")
    for start, end in _slice_bounds(slices):
        slice_bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", start), 64 - end + start
        )
        cell_id = cell_id * _cell_base(radius, slices) + F.bit_count(slice_bits)
    bucketed_df = (
        fingerprints.select("fingerprint").distinct().withColumn("cell", cell_id)
    )
    cells_df = broadcast_if_small(
        bucketed_df.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiles_df = (
        lookup_join(bucketed_df, cells_df, ["cell"], "inner")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("right"))
    )
    cell_offsets = F.lit(_neighbour_cell_offsets(radius, slices)).cast("array<long>")
    neighbours_df = tiles_df.select(
        F.col("right").alias("left"),
        "cell",
        "tile",
        F.explode(cell_offsets).alias("step"),
    ).withColumn("cell", F.col("cell") + F.col("step"))
    first_right_tile = F.when(F.col("step") == 0, F.col("tile")).otherwise(0)
    candidates_df = lookup_join(neighbours_df, cells_df, ["cell"], "inner").select(
        "left",
        "cell",
        F.explode(F.sequence(first_right_tile, F.col("tiles") - 1)).alias("tile"),
    )
    return candidates_df.join(tiles_df, ["cell", "tile"]).select("left", "right")


def _find_pairs_within_radius(batches: Batches, radius: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for tile_pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            chunk_size = _PAIR_BATCH_SIZE // len(right) + 1
            for start in range(0, len(left), chunk_size):
                left_chunk = left[start : start + chunk_size]
                left_idx, right_idx = np.nonzero(
                    np.bitwise_count(left_chunk[:, None] ^ right) <= radius
                )
                if len(left_idx):
                    yield np.stack([left_chunk[left_idx], right[right_idx]]).view(
                        np.int64
                    )


def with_component_roots(
    fingerprints: DataFrame, radius: int, slices: int, tile_size: int
) -> DataFrame:
    """Add a ``root`` column with the smallest ``fingerprint`` in each row's connected component."""
    edges_df = build_candidate_tile_pairs(
        fingerprints, radius, slices, tile_size
    ).mapInArrow(
        lambda batches: contract_edges(
            _find_pairs_within_radius(batches, radius), EDGES_PER_TASK
        ),
        EDGE_SCHEMA,
    )
    roots_df = broadcast_if_small(
        connected_components(edges_df).toDF("fingerprint", "root")
    )
    joined_df = lookup_join(fingerprints, roots_df, ["fingerprint"])
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


class SimHash:
    """Clusters documents by transitively linking fingerprints within Hamming distance ``radius``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle of
    ``shingle_words`` words is hashed with XXH64; a shorter text forms a single shingle. Null or
    blank text has fingerprint zero and is linked like any other. Empty input gives empty output.

    ``slices`` and ``tile_size`` affect performance only, never the result. ``slices`` defaults to
    the cheapest value for the document count.
    """

    def __init__(
        self,
        radius: int = 2,
        shingle_words: int = 3,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        slices: int | None = None,
        tile_size: int = 2**14,
    ):
        self._id = id_column
        self._text = text_column
        self._shingle_words = shingle_words
        self._radius = radius
        self._slices = slices
        self._tile_size = tile_size

    def _rooted(self, docs: DataFrame) -> DataFrame:
        fingerprints_df = checkpoint(
            _compute_fingerprints(docs, self._id, self._text, self._shingle_words)
        )
        slices = self._slices or choose_slice_count(
            fingerprints_df.count(), self._radius
        )
        return with_component_roots(
            fingerprints_df, self._radius, slices, self._tile_size
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

        ``component_id`` is the smallest document id in the component, or null if all its ids are
        null. Duplicate rows are preserved, and other columns are ignored.
        """
        roots_df = self._rooted(docs)
        component_ids_df = roots_df.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return lookup_join(roots_df, component_ids_df, ["root"]).select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, preserving all input columns regardless of their names.

        The row with the smallest id is kept, with null ids sorted last. Ties are broken by text
        hash and then row hash. Only one row is kept even among exact duplicates.
        """
        join_keys = ["place", "text_hash"]
        min_key = F.min(F.struct(id_order("doc_id").alias("place"), "text_hash")).alias(
            "first"
        )
        min_keys_df = self._rooted(docs).groupBy("root").agg(min_key).select("first.*")
        wrapped_df = wrap_columns(
            docs, place=id_order(self._id), text_hash=F.xxhash64(self._text)
        )
        window = Window.partitionBy(*join_keys).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        ranked_df = wrapped_df.join(min_keys_df, join_keys, "left_semi").withColumn(
            "turn", F.row_number().over(window)
        )
        return unwrap_columns(ranked_df.filter(F.col("turn") == 1))
