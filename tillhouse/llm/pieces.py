"""SentencePiece encoding with reproducible sampled segmentations, and lossless decoding.

Only the model's pieces and scores are used. Texts are not normalised, and out-of-vocabulary
characters use byte fallback, so every text round-trips exactly, including whitespace.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import offsets, split_batch
from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.columns import unwrap_columns, wrap_columns
from tillhouse.llm.lattice import (
    Sampler,
    Vocabulary,
    build_vocabulary,
    unflatten_texts,
    flatten_texts,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_MAX_BATCH_BYTES = 2**19
_MAX_BATCH_IDS = 2**18


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary of a byte-fallback model, by default the one in ``$TOKENIZER_DIR``.

    A unigram model's scores are log probabilities. A BPE model's scores are merge ranks, which are
    converted to probabilities using Zipf's law.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    pieces = [
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
        for piece_id in ids
    ]
    for piece_id in ids:
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            pieces[piece_id] = b""
    for byte, piece_id in enumerate(byte_ids):
        pieces[piece_id] = bytes([byte])
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        is_special = [
            not pieces[piece_id] or model.is_byte(piece_id) for piece_id in ids
        ]
        ranks = np.argsort(np.lexsort((-scores, is_special))) + 1
        scores = -np.log(ranks * np.sum(1 / ranks))
    return build_vocabulary(pieces, scores, byte_ids)


def _result_schema(rows: DataFrame, result_type: DataType) -> StructType:
    return StructType([rows.schema["row"]]).add("result", result_type)


def encode_sampled(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    *,
    key_column: str = "doc_id",
    text_column: str = "text",
    output_column: str = "piece_ids",
) -> DataFrame:
    """Add the piece ids of one sampled segmentation of each full text, without a shuffle.

    Segmentations are sampled in proportion to their probability raised to ``alpha``: 0 samples
    uniformly, and large values select only the best. Sampling is seeded only by ``seed`` and the
    row's key, so reruns and duplicate rows match regardless of partitioning; use a different seed
    for each epoch. As in SentencePiece, a space is prepended before encoding.

    A null text yields null ids and an empty text yields an empty array. Null keys are treated like
    any other key, and invalid UTF-8 bytes become replacement characters. Input columns are
    preserved, except that an existing ``output_column`` is replaced. Empty input yields empty output.
    """

    def encode_batches(batches: Batches) -> Batches:
        sampler = Sampler(vocabulary, alpha)
        for batch in batches:
            for chunk in split_batch(
                batch, pc.binary_length(batch["text"]), _MAX_BATCH_BYTES
            ):
                ids, id_offsets = sampler.sample(
                    *flatten_texts(chunk["text"]), chunk["seed"].to_numpy()
                )
                id_lists = pa.ListArray.from_arrays(
                    id_offsets, ids, mask=chunk["text"].is_null()
                )
                yield pa.record_batch([chunk["row"], id_lists], ["row", "result"])

    text = F.make_valid_utf8(text_column)
    rows = wrap_columns(
        docs,
        seed=F.xxhash64(F.lit(seed), key_column),
        text=F.when(text != "", F.concat(F.lit(" "), text))
        .otherwise(text)
        .cast("binary"),
    )
    encoded = map_batches(
        rows, encode_batches, _result_schema(rows, ArrayType(IntegerType()))
    )
    return unwrap_columns(encoded, {output_column: F.col("result")})


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "piece_ids",
    output_column: str = "text",
) -> DataFrame:
    """Add the text decoded from each array of piece ids, stripping one leading space.

    A null array yields a null text. Control symbols, null elements and out-of-vocabulary ids are
    skipped. Input columns are preserved, except that an existing ``output_column`` is replaced.
    """

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(vocabulary.lengths))
        id_offsets = offsets(in_vocabulary)[
            offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[in_vocabulary].astype(np.int64)
        texts = unflatten_texts(
            vocabulary.spelled(ids), offsets(vocabulary.lengths[ids])[id_offsets]
        )
        return pc.if_else(id_lists.is_null(), None, texts.cast(pa.binary()))

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_batch(
                batch, batch["ids"].value_lengths(), _MAX_BATCH_IDS
            ):
                yield pa.record_batch(
                    [chunk["row"], decode_ids(chunk["ids"])], ["row", "result"]
                )

    rows = wrap_columns(encoded, ids=F.col(ids_column))
    decoded_bytes = F.col("result")
    text = F.substr(
        decoded_bytes, F.when(F.startswith(decoded_bytes, F.lit(b" ")), 2).otherwise(1)
    )
    decoded = map_batches(rows, decode_batches, _result_schema(rows, BinaryType()))
    return unwrap_columns(
        decoded, {output_column: F.make_valid_utf8(text.cast("string"))}
    )
