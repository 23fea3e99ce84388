"""Tests for sampled SentencePiece encoding and decoding."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    random_text,
)
from tests.support.building import make_df
from tillhouse.llm.lattice import Sampler
from tillhouse.llm.pieces import DEFAULT_MODEL, decode, encode_sampled, load_vocabulary

DOCS = [
    (1, "  two  spaces ,\ta tab and 𝔘nknown letters\u0301 "),
    (2, "<s> <unk> <0x41>"),
    (3, random_text(1, 250_000)),
    (4, "=" * 3000 + " " * 100),
    *make_edge_case_docs(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_encode_decode_round_trip_is_lossless(spark, vocabulary, model):
    encoded_df = encode_sampled(make_documents(spark, DOCS), vocabulary)
    rows = collect_dicts(decode(encoded_df, vocabulary, output_column="decoded"))
    assert [(row["doc_id"], row["decoded"]) for row in rows] == DOCS
    assert all(
        model.decode(row["piece_ids"]) == row["text"] for row in rows if row["text"]
    )
    assert [row["piece_ids"] for row in rows if row["doc_id"] in (900, 901)] == [
        None,
        [],
    ]
    assert_conflicting_columns_preserved(rows)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs_df = make_documents(
        spark, [(doc_id, random_text(0, 40)) for doc_id in range(20)]
    )

    def sample_piece_ids(df, seed):
        return {
            row["doc_id"]: row["piece_ids"]
            for row in collect_dicts(encode_sampled(df, vocabulary, 0.5, seed))
        }

    baseline = sample_piece_ids(docs_df.coalesce(1), 0)
    reseeded = sample_piece_ids(docs_df, 1)
    assert baseline == sample_piece_ids(docs_df.repartition(5), 0)
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 40


@pytest.mark.parametrize(
    ("word", "alpha"), [("▁there", 0.5), ("▁été", 0.2), ("▁in▁it", 0)]
)
def test_segmentation_frequencies_match_probabilities(vocabulary, model, word, alpha):
    def enumerate_segmentations(suffix):
        splits = [
            (model.piece_to_id(suffix[:i]), suffix[i:])
            for i in range(1, len(suffix) + 1)
        ]
        segmentations = [
            (piece_id, *tail_ids)
            for piece_id, tail in splits
            if piece_id
            for tail_ids in enumerate_segmentations(tail)
        ]
        return segmentations if suffix else [()]

    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(word)
    }
    text = word.replace("▁", " ").encode()
    num_samples = 40_000
    ids, offsets = Sampler(vocabulary, alpha).sample(
        np.frombuffer(text * num_samples, np.uint8),
        np.arange(num_samples + 1) * len(text),
        np.arange(num_samples),
    )
    observed_counts = Counter(
        tuple(segmentation.tolist()) for segmentation in np.split(ids, offsets[1:-1])
    )
    assert set(observed_counts) <= set(weights)
    for segmentation, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert (
            abs(observed_counts[segmentation] - expected) < 5 * math.sqrt(expected) + 2
        )


def test_decode_skips_control_and_invalid_ids(spark, vocabulary, model):
    rows = [
        ([1, *model.encode("so it goes"), None, -5, 10**6, 2],),
        ([2],),
        ([],),
        (None,),
    ]
    decoded = collect_dicts(
        decode(make_df(spark, "piece_ids array<int>", rows), vocabulary)
    )
    assert [row["text"] for row in decoded] == ["so it goes", "", "", None]


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "")]])
def test_round_trip_handles_empty_and_null_input(spark, vocabulary, docs):
    rows = collect_dicts(
        decode(encode_sampled(make_documents(spark, docs), vocabulary), vocabulary)
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == docs
