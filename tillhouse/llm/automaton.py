"""A generalised suffix automaton that accepts every contiguous word sequence in a set of texts."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Word-level automaton built in linear time (Blumer et al., "Complete inverted files")."""

    def __init__(self, texts: Sequence[Sequence[bytes]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [ROOT]
        self._lengths = [0]
        prefixes = []
        for text_id, words in enumerate(texts):
            state = ROOT
            for end, word in enumerate(words, start=1):
                state = self._extend(state, word)
                prefixes.append((state, text_id, end))
        # The endpos set of each state: the (text id, position) pairs where its substrings end.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, text_id, end in prefixes:
            while state != ROOT:
                self._ends[state].append((text_id, end))
                state = self._links[state]

    def _add(self, transitions: dict[bytes, int], suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _exact_move(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_move(state, word)
        new_state = self._add({}, ROOT, self._lengths[state] + 1)
        while word not in self._moves[state]:
            self._moves[state][word] = new_state
            if state == ROOT:
                return new_state
            state = self._links[state]
        self._links[new_state] = self._exact_move(state, word)
        return new_state

    def matching_statistics(
        self, words: Iterable[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each word.

        ``end`` is the number of words read so far. Matches shorter than ``min_length`` are skipped.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        vocab = self._moves[0]
        state = length = 0
        for end, word in enumerate(words, start=1):
            if word not in vocab:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each ``(text_id, end)`` to the length of its longest common suffix with a match.

        Only suffixes of at least ``min_length`` words are included.
        """
        match_lengths: dict[tuple[int, int], int] = {}
        while state != ROOT and length >= min_length:
            for position in self._ends[state]:
                match_lengths.setdefault(position, length)
            state = self._links[state]
            length = self._lengths[state]
        return match_lengths
