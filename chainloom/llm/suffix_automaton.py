"""A word-level suffix automaton for computing matching statistics between passages.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985). A word's
matching statistic is the length of the longest word sequence that ends at that word and occurs in
the reference. Construction and matching are linear in the number of words.
"""

from collections.abc import Sequence

ROOT, NO_STATE = 0, -1


class SuffixAutomaton:
    """Recognizes every word-level substring of the added passages. Duplicates add no states."""

    def __init__(self) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [NO_STATE]
        self._lengths = [0]

    def match(self, words: Sequence[bytes]) -> list[int]:
        """Return the matching statistic of each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state, length, match_lengths = ROOT, 0, []
        for word in words:
            while (target := transitions[state].get(word)) is None and state != ROOT:
                state = links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths

    def add(self, words: Sequence[bytes]) -> list[int]:
        """Add a passage and return its matching statistics against all earlier words.

        Earlier words include those in the passage itself.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        last, match_lengths = ROOT, []
        for word in words:
            state, new_state = last, None
            if word not in transitions[state]:
                new_state = len(transitions)
                transitions.append({})
                links.append(ROOT)
                lengths.append(lengths[last] + 1)
                while state != NO_STATE and word not in transitions[state]:
                    transitions[state][word] = new_state
                    state = links[state]
            # State of the longest previously seen suffix ending at this word.
            match_state = ROOT if state == NO_STATE else transitions[state][word]
            if match_state != ROOT and lengths[match_state] != lengths[state] + 1:
                match_state = self._split(state, word)
            match_lengths.append(lengths[match_state])
            if new_state is None:
                last = match_state
            else:
                links[new_state], last = match_state, new_state
        return match_lengths

    def _split(self, state: int, word: bytes) -> int:
        """Clone the state reached from `state` on `word`, splitting off its shorter substrings."""
        transitions, links = self._moves, self._links
        target = transitions[state][word]
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        self._lengths.append(self._lengths[state] + 1)
        links[target] = clone
        while state != NO_STATE and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
