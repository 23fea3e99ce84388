"""Sample subword segmentations from a piece lattice, vectorised over a batch of texts.

Forward filtering computes the total weight of all paths to each byte. Backward sampling then starts
from the end and selects each piece in proportion to the weight of the paths through it, which
samples a full segmentation in proportion to its weight (Kudo, "Subword regularization").

Texts are split at boundaries that no piece can span. The resulting words are independent, so the
forward pass runs once per distinct word, and each numpy step advances all words together.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import GOLDEN_RATIO, splitmix64, offsets, ranges

_NONE = -1


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of the text boundaries."""
    _, bounds, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def unflatten_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_texts``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class Vocabulary(NamedTuple):
    """Subword pieces stored as arrays in id order, together with their trie."""

    spellings: np.ndarray
    lengths: np.ndarray
    log_probabilities: np.ndarray
    # Byte-fallback piece id for each byte value.
    byte_ids: np.ndarray
    # Suffix links: the id of the longest piece that is a proper suffix of each piece.
    shorter: np.ndarray
    is_character: np.ndarray
    # Indexed by byte pair (as a 16-bit integer): whether a piece or character can span the pair.
    spanned: np.ndarray
    # Incoming edge of each non-root trie node, encoded as 256 * parent + byte.
    trie_edges: np.ndarray
    trie_pieces: np.ndarray

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """Decode piece ids into their concatenated bytes."""
        return self.spellings[ranges(offsets(self.lengths)[ids], self.lengths[ids])]


def build_vocabulary(
    pieces: list[bytes], log_probabilities: np.ndarray, byte_ids: list[int]
) -> Vocabulary:
    """Index pieces given in id order. Empty pieces are control symbols and never encode text."""
    fallback_ids = set(byte_ids)
    piece_to_id = {
        piece: i for i, piece in enumerate(pieces) if piece and i not in fallback_ids
    }
    nodes = {b"": 0}
    suffix_links = np.full(len(pieces), _NONE)
    is_character = np.zeros(len(pieces), bool)
    can_span = np.zeros((256, 256), bool)
    can_span[:, 0x80:0xC0] = True
    for piece, piece_id in piece_to_id.items():
        for end in range(1, len(piece) + 1):
            nodes.setdefault(piece[:end], len(nodes))
        suffixes = (piece_to_id.get(piece[start:]) for start in range(1, len(piece)))
        suffix_links[piece_id] = next(
            (suffix for suffix in suffixes if suffix is not None), _NONE
        )
        is_character[piece_id] = len(piece.decode()) == 1
        can_span[list(piece[:-1]), list(piece[1:])] = True
    return Vocabulary(
        np.frombuffer(b"".join(pieces), np.uint8),
        np.array([len(piece) for piece in pieces]),
        np.asarray(log_probabilities, np.float64),
        np.array(byte_ids),
        suffix_links,
        is_character,
        can_span.ravel(),
        np.array(
            [nodes[path[:-1]] << 8 | path[-1] for path in nodes if path], np.int64
        ),
        np.array([piece_to_id.get(path, _NONE) for path in nodes]),
    )


class Sampler:
    """Samples segmentations with piece probabilities raised to the power ``alpha``."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self._pieces = vocabulary
        self._weights = alpha * vocabulary.log_probabilities
        num_nodes = len(vocabulary.trie_pieces)
        self._trie = np.zeros(num_nodes << 8, np.min_scalar_type(num_nodes))
        self._trie[vocabulary.trie_edges] = np.arange(1, num_nodes)

    def _lattice(self, data: np.ndarray, in_word: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position; other pieces there are its suffixes.

        Positions where ``in_word`` is false are word separators, which no piece can cross.
        """
        longest = np.full(len(data), _NONE)
        has_piece = np.zeros(len(data), bool)
        ends = np.flatnonzero(in_word)
        nodes, length = np.zeros_like(ends), 0
        while len(ends):
            nodes = self._trie[nodes << 8 | data[ends]].astype(np.int64)
            ends, length = ends + 1, length + 1
            pieces = self._pieces.trie_pieces[nodes]
            matched = np.flatnonzero(pieces != _NONE)
            longest[ends[matched]] = pieces[matched]
            has_piece[
                ends[matched[self._pieces.is_character[pieces[matched]]]] - length
            ] = True
            active = np.flatnonzero((nodes > 0) & in_word[ends])
            nodes, ends = nodes[active], ends[active]
        char_starts = np.flatnonzero((data & 0xC0 != 0x80) | ~np.roll(in_word, 1))
        in_vocab = np.repeat(
            has_piece[char_starts], np.diff(char_starts, append=len(data))
        )
        # Out-of-vocabulary characters use byte fallback; no other piece may end at those bytes.
        oov_positions = np.flatnonzero(in_word & ~in_vocab)
        longest[oov_positions + 1] = self._pieces.byte_ids[data[oov_positions]]
        return longest

    def _filter(
        self, longest: np.ndarray, starts: np.ndarray, in_word: np.ndarray
    ) -> np.ndarray:
        """Return forward scores: the log total path weight from a word's start to each position."""
        forward = np.full(len(longest), -np.inf)
        forward[starts] = 0
        frontier = starts
        while len(frontier := frontier[in_word[frontier]] + 1):
            positions, pieces = frontier, longest[frontier]
            while len(edges := np.flatnonzero(pieces != _NONE)):
                positions = positions[edges]
                pieces = pieces[edges]
                scores = (
                    forward[positions - self._pieces.lengths[pieces]]
                    + self._weights[pieces]
                )
                forward[positions] = np.logaddexp(forward[positions], scores)
                pieces = self._pieces.shorter[pieces]
        return forward

    def _pick(
        self,
        longest: np.ndarray,
        forward: np.ndarray,
        ends: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Sample the last piece of a path to each end position, given a uniform draw for each."""
        sampled = longest[ends]
        pieces, pending = sampled, np.arange(len(ends))
        while len(pending):
            scores = (
                forward[ends - self._pieces.lengths[pieces]] + self._weights[pieces]
            )
            draws = draws - np.exp(scores - forward[ends])
            pieces = self._pieces.shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != _NONE))
            pending, ends, pieces, draws = (
                v[active] for v in (pending, ends, pieces, draws)
            )
            sampled[pending] = pieces
        return sampled

    def sample(
        self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment UTF-8 texts, returning the concatenated piece ids and per-text boundary offsets.

        Each random draw is a hash of the text's seed and the byte offset within that text, so a
        text's segmentation is independent of the rest of the batch.
        """
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = ~self._pieces.spanned[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        splits[bounds] = True
        splits = np.flatnonzero(splits)
        words = unflatten_texts(data, splits).dictionary_encode()

        distinct_data, distinct_bounds = flatten_texts(words.dictionary)
        padded_bounds = distinct_bounds + np.arange(len(distinct_bounds))
        in_word = np.ones(padded_bounds[-1], bool)
        in_word[padded_bounds[1:] - 1] = False
        padded_data = np.zeros(len(in_word), np.uint8)
        padded_data[in_word] = distinct_data
        longest = self._lattice(padded_data, in_word)
        forward = self._filter(longest, padded_bounds[:-1], in_word)

        rng_streams = splitmix64(seeds) - bounds[:-1].astype(np.uint64) * GOLDEN_RATIO
        rng_streams = np.repeat(rng_streams, np.diff(np.searchsorted(splits, bounds)))
        ends = splits[1:]
        positions = padded_bounds[1:][words.indices.to_numpy()] - 1
        piece_by_start = np.full(len(data), _NONE, np.int32)
        while len(ends):
            draws = (
                splitmix64(rng_streams + ends.view(np.uint64) * GOLDEN_RATIO) >> 11
            ) * 2.0**-53
            pieces = self._pick(longest, forward, positions, draws)
            lengths = self._pieces.lengths[pieces]
            ends = ends - lengths
            positions = positions - lengths
            piece_by_start[ends] = pieces
            active = np.flatnonzero(in_word[positions - 1])
            ends = ends[active]
            positions = positions[active]
            rng_streams = rng_streams[active]
        starts = np.flatnonzero(piece_by_start != _NONE)
        return piece_by_start[starts], np.searchsorted(starts, bounds)
