"""A generalized suffix automaton over sequences of token IDs (Blumer et al., 1985).

It accepts every substring of its input sequences, using at most twice as many states as there are
input tokens. Scanning a text produces its *matching statistics*: for each position, the length of
the longest substring that ends there and occurs in an input sequence.
"""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents substrings with the same end positions; ``links`` are suffix links."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` of length ``lengths[state] + 1``, cloning if needed."""
        successor = self.moves[state][token]
        if self.lengths[successor] == self.lengths[state] + 1:
            return successor
        clone = self._add_state(
            self.lengths[state] + 1, self.links[successor], dict(self.moves[successor])
        )
        self.links[successor] = clone
        while state >= ROOT and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self.lengths[state] + 1, ROOT, {})
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and its suffix link ancestors, excluding the root."""
        while state != ROOT:
            yield state
            state = self.links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions, state, length = self.moves, ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length
