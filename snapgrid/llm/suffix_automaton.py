"""A generalised suffix automaton: the minimal automaton matching substrings of several sequences.

Each state represents the substrings that share a set of end positions. Its suffix link points to
their longest suffix with a larger set of end positions. See Blumer et al., "The smallest automaton
recognizing the subwords of a text" (1985).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A substring index over token sequences, with at most two states per token."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        self._ends: dict[int, list[tuple[int, int]]] = {}
        for index, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                self._ends.setdefault(state, []).append((index, end))
        self._longer: dict[int, list[int]] = {}
        self._completed: dict[int, list[tuple[int, int]]] = {}
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            link = self._links[state]
            self._longer.setdefault(link, []).append(state)
            full_matches = [
                (n, end)
                for n, end in self._ends.get(state, ())
                if end == len(sequences[n])
            ]
            if full_matches or link in self._completed:
                self._completed[state] = full_matches + self._completed.get(link, [])

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def completed(self, state: int, length: int) -> list[int]:
        """Return the indices of the sequences that are suffixes of a matched substring."""
        return [
            index for index, size in self._completed.get(state, ()) if size <= length
        ]

    def occurrences(self, state: int) -> Iterator[tuple[int, int]]:
        """Yield the sequence index and end position of each occurrence of a state's substrings."""
        stack = [state]
        while stack:
            state = stack.pop()
            yield from self._ends.get(state, ())
            stack += self._longer.get(state, ())

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, ROOT, self._lengths[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor one token longer than ``state``, cloning the target if too long."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._links) - 1
