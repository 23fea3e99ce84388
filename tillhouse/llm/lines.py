"""Line-level exact and fuzzy deduplication across a corpus, keeping the first occurrence.

Two lines within k edits become equal once at most k characters are deleted from each (Bocek, Hunt
and Stiller, "Fast similarity search in large dictionaries"). These deletion variants are hashed and
shuffled by hash to generate candidate pairs, which are then verified by edit distance.

A line has one variant per character, so two lossless prefilters skip most lines. Exact duplicates
emit their variants only once. Also, k edits leave at least one of a line's k + 1 segments
unchanged, so a line that shares no segment with another line cannot be a near duplicate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import splitmix64, find_runs
from tillhouse.llm.columns import WORD, id_order, let, unwrap_columns, wrap_columns
from tillhouse.llm.packets import GROUP_RECORDS, PACKET_SCHEMA, receive, send
from tillhouse.llm.steps import steps_of
from tillhouse.operators.lookup import lookup_join, broadcast_if_small
from tillhouse.storage.scratch import checkpoint

# A line's position in corpus order. The hash distinguishes texts that share an id.
_POSITION_COLUMNS = ["document", "number", "text_hash"]
_EARLIER_POSITION_COLUMNS = [f"earlier_{name}" for name in _POSITION_COLUMNS]
_CODE_POINT_BITS = 21


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _segment_hashes(line: Column, length: Column, edits: int) -> Column:
    """Return segment hashes such that any two lines within ``edits`` edits share at least one.

    For each possible length of the shorter line, hash that length's segments at every shift the
    edit limit allows (Li, Deng, Wang and Feng, "Pass-Join").
    """
    hashes = []
    for length_diff in range(edits + 1):
        shorter_length = length - length_diff
        bounds = [
            F.floor(shorter_length / (edits + 1) * i).cast("int")
            for i in range(edits + 1)
        ]
        for i, (start, end) in enumerate(zip(bounds, [*bounds[1:], shorter_length])):
            for shift in range(
                max(-i, length_diff - edits + i), min(i, length_diff + edits - i) + 1
            ):
                segment = F.substring(
                    line, F.greatest(start + shift, F.lit(0)) + 1, end - start
                )
                hashes.append(F.xxhash64(shorter_length, F.lit(i), segment))
    return F.array_distinct(F.array(*hashes))


def _deletion_variants(
    code_points: np.ndarray, edits: int, deletions: tuple[int, ...] = ()
) -> Iterator[np.ndarray]:
    """Yield matrices with one column per deletion variant.

    Each column holds the variant's hash, then its 1-based deletion positions, padded with 0. The
    hash is a sum of one term per (character, position) pair, so prefix and suffix sums give the
    hashes of all single deletions at once.
    """
    indexed_chars = np.arange(1, len(code_points) + 1) << _CODE_POINT_BITS | code_points
    terms = splitmix64(indexed_chars)
    shifted_terms = splitmix64(indexed_chars - (1 << _CODE_POINT_BITS))
    if not deletions:
        yield np.array([[terms.sum().astype(np.int64)]] + [[0]] * edits)
    hashes = np.cumsum(terms - shifted_terms) - terms + shifted_terms.sum()
    positions = np.arange(deletions[-1] - 1 if deletions else 0, len(code_points))
    variants = np.zeros((1 + edits, len(positions)), np.int64)
    for row, values in enumerate(
        [hashes[positions].astype(np.int64), *deletions, positions + 1]
    ):
        variants[row] = values
    yield variants
    for position in positions.tolist() if len(deletions) + 1 < edits else ():
        yield from _deletion_variants(
            np.delete(code_points, position), edits, (*deletions, position + 1)
        )


def _send_variants(
    edits: int, owners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_packets(buffer: list[np.ndarray]) -> pa.RecordBatch:
        records = np.hstack(buffer)
        return send(0, records[0] % owners, records)

    buffer, count = [], 0
    for batch in batches:
        for *position, line in zip(
            *(batch[name] for name in (*_POSITION_COLUMNS, "line"))
        ):
            code_points = np.frombuffer(line.as_py().encode("utf-32-le"), "<u4").astype(
                np.int64
            )
            for variants in _deletion_variants(code_points, edits):
                positions = np.repeat(
                    [[value.as_py()] for value in position], variants.shape[1], axis=1
                )
                buffer.append(np.vstack([variants[:1], positions, variants[1:]]))
                count += variants.shape[1]
                if count >= GROUP_RECORDS:
                    yield build_packets(buffer)
                    buffer, count = [], 0
    if buffer:
        yield build_packets(buffer)


def _find_earliest_matches(
    edits: int, records: Iterator[list[int]]
) -> Iterator[tuple[int, ...]]:
    """Pair each line with its earliest candidate match, given one variant's records in order.

    A deletion position shared by two lines counts as one substitution and any other as one
    insertion, so the lines are within the edit limit if they share enough deletions. Indexing by
    shared deletions avoids pairwise comparison.
    """
    earliest: dict[tuple[int, tuple[int, ...]], tuple[int, ...]] = {}
    for _, *record in records:
        position, deletions = tuple(record[: len(_POSITION_COLUMNS)]), [
            pos for pos in record[len(_POSITION_COLUMNS) :] if pos
        ]
        match_position = min(
            earliest.get((other_count, shared), position)
            for other_count in range(edits + 1)
            for shared in combinations(
                deletions, max(len(deletions) + other_count - edits, 0)
            )
        )
        if match_position < position:
            yield *position, *match_position
        for size in range(len(deletions) + 1):
            for shared in combinations(deletions, size):
                earliest.setdefault((len(deletions), shared), position)


def _join_variants(edits: int, packets: pa.Table) -> pa.Table:
    _, records = receive(packets, 1 + len(_POSITION_COLUMNS) + edits)
    order = np.argsort(records[0])
    _, counts = find_runs(records[0][order])
    matched_indices = order[np.repeat(counts > 1, counts)]
    matched = np.stack([column[matched_indices] for column in records])
    sorted_records = (
        record.tolist() for record in matched.T[np.lexsort(matched[::-1])]
    )
    pairs = {
        pair
        for _, group in groupby(sorted_records, key=lambda record: record[0])
        for pair in _find_earliest_matches(edits, group)
    }
    columns = np.array(list(pairs), np.int64).reshape(-1, 2 * len(_POSITION_COLUMNS)).T
    return pa.table(list(columns), [*_POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS])


def within_edit_distance(left: str, right: str, edits: int) -> bool:
    """Return whether the edit distance is at most ``edits``, in time linear in the line length."""
    if abs(len(left) - len(right)) > edits:
        return False
    prefix_length = len(commonprefix([left, right]))
    return prefix_length == min(len(left), len(right)) or any(
        within_edit_distance(
            left[prefix_length + left_skip :],
            right[prefix_length + right_skip :],
            edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def _verify_candidates(
    edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["line"].to_pylist(), batch["earlier_line"].to_pylist())
        is_match = pa.array(
            [within_edit_distance(*pair, edits) for pair in pairs], pa.bool_()
        )
        yield batch.select(_POSITION_COLUMNS).filter(is_match)


def _find_near_duplicates(candidates: DataFrame, edits: int) -> DataFrame:
    """Return the positions of distinct lines within ``edits`` edits of an earlier line."""
    estimated_variants = F.sum(
        F.pow(F.length("line") + edits, edits) / F.factorial(F.lit(edits))
    )
    num_groups = (
        int(candidates.agg(estimated_variants).first()[0] or 0) // GROUP_RECORDS + 1
    )
    grouped = candidates.mapInArrow(
        partial(_send_variants, edits, num_groups), PACKET_SCHEMA
    ).groupBy("target")
    pairs = grouped.applyInArrow(
        lambda packets: _join_variants(edits, packets),
        _long_columns_ddl(*_POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS),
    )
    earlier_lines = candidates.select(*_POSITION_COLUMNS, "line").toDF(
        *_EARLIER_POSITION_COLUMNS, "earlier_line"
    )
    line_pairs = lookup_join(
        pairs.distinct().join(candidates, _POSITION_COLUMNS),
        earlier_lines,
        _EARLIER_POSITION_COLUMNS,
        "inner",
    )
    return line_pairs.mapInArrow(
        partial(_verify_candidates, edits), _long_columns_ddl(*_POSITION_COLUMNS)
    )


def _drop_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    return F.when(removed_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_fuzzy_chars: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that is within ``max_edits`` edits of an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by document id, then line number. An edit inserts,
    deletes or substitutes one character. Matching runs against the input, so a removed line can
    still cause later lines to be removed. Lines shorter than ``min_fuzzy_chars`` require an exact
    match, since a single edit can change their meaning. Blank lines are always kept.

    All rows and columns are preserved, regardless of column names. Null and empty texts are
    unchanged, and a text with all its lines removed becomes empty. Duplicate rows count as one
    document and get the same text. Ties between different texts with the same id are broken by
    hash, and null ids sort last. Empty input yields empty output. The cost per line grows with its
    length to the power ``max_edits``.
    """
    rows = wrap_columns(
        docs, document=id_order(id_column), text_hash=F.xxhash64(text_column)
    )
    text = F.col("row")[text_column]
    lines = (
        rows.select(
            "document",
            "text_hash",
            F.posexplode(F.split(F.make_valid_utf8(text), "\n")),
        )
        .select("document", F.col("pos").cast("long"), "text_hash", "col")
        .toDF(*_POSITION_COLUMNS, "line")
        .filter(F.col("line").rlike(WORD))
    )
    length = F.col("length")
    use_fuzzy_match = (length >= min_fuzzy_chars) & F.lit(max_edits > 0)
    with steps_of(docs.sparkSession) as steps:
        hashed_lines = steps.save(
            lines.withColumn("length", F.length("line")).select(
                F.struct(*_POSITION_COLUMNS).alias("place"),
                F.unhex(F.md5("line")).alias("digest"),
                F.when(
                    use_fuzzy_match, _segment_hashes(F.col("line"), length, max_edits)
                ).alias("segments"),
            )
        )
        distinct_lines = steps.save(
            hashed_lines.groupBy("digest").agg(
                F.min("place").alias("first"),
                F.count("*").alias("copies"),
                F.first("segments").alias("segments"),
            )
        )
        duplicate_digests = broadcast_if_small(
            distinct_lines.filter(F.col("copies") > 1).select("digest", "first.*")
        )
        occurrences = lookup_join(hashed_lines, duplicate_digests, ["digest"], "inner")
        exact_duplicates = occurrences.filter(
            F.col("place") > F.struct(*_POSITION_COLUMNS)
        ).select("place.*")

        segments = distinct_lines.select(
            "first.*", F.explode("segments").alias("segment")
        )
        shared_segments = steps.save(
            segments.groupBy("segment").count().filter("count > 1").drop("count")
        )
        segment_matches = lookup_join(
            segments, broadcast_if_small(shared_segments), ["segment"], "left_semi"
        )
        candidate_positions = broadcast_if_small(
            segment_matches.select(*_POSITION_COLUMNS).distinct()
        )
        candidates = steps.save(
            lookup_join(
                lines, candidate_positions, _POSITION_COLUMNS, "left_semi"
            ).distinct()
        )

        duplicates = exact_duplicates.union(
            _find_near_duplicates(candidates, max_edits)
        )
        line_numbers = F.collect_set(F.col("number").cast("int")).alias("removed")
        removals_by_doc = checkpoint(
            steps.save(duplicates.groupBy("document", "text_hash").agg(line_numbers))
        )
    # Use a sort-merge join: line number arrays compress too well for their stored size to be a
    # safe basis for broadcasting.
    joined = rows.join(removals_by_doc.hint("merge"), ["document", "text_hash"], "left")
    return unwrap_columns(joined, {text_column: _drop_lines(text, F.col("removed"))})
