"""Suffix automata for greedy longest-match parsing of text into phrases.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

import numpy as np

# Pads lanes to the same length. This byte never occurs in valid UTF-8.
PADDING = 0xFF


class SuffixAutomaton:
    """Accepts exactly the substrings of ``exemplar``. Transitions are stored in sparse form."""

    def __init__(self, exemplar: bytes):
        transitions = _build_transitions(exemplar)
        alphabet = sorted(transitions[0])
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(2, len(alphabet) + 2)
        self._symbols[PADDING] = 1
        self._width = len(alphabet) + 2
        self._states = len(transitions)
        edges = [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ]
        sources, byte_values, self._targets = (
            np.array(edges, np.int32).reshape(-1, 3).T.copy()
        )
        self._cells = sources * self._width + self._symbols[byte_values]

    def count_phrases(self, steps: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each lane. ``steps[i]`` holds every lane's i-th byte.

        A byte that does not occur in the exemplar counts as a separate phrase.
        """
        table, root_offset = self._table(), self._width**2
        states = np.zeros(steps.shape[1], np.int32)
        phrase_counts = np.zeros(steps.shape[1], np.int32)
        for byte_values in steps:
            states = table.take(states + self._symbols.take(byte_values))
            phrase_counts += states < root_offset
        return phrase_counts

    def _table(self) -> np.ndarray:
        """Build a dense transition table of row offsets. Missing transitions start a new phrase.

        In the first ``width`` rows, row ``s`` means "a phrase has just started with symbol ``s``".
        The remaining rows are the automaton's states, and padding transitions to its root.
        """
        width = self._width
        table = np.empty((width + self._states, width), np.int32)
        table[:] = np.arange(width) * width
        table[:, 1] = width * width
        table[width:].flat[self._cells] = (self._targets + width) * width
        table[2:width] = table[table[width, 2:] // width]
        return table.ravel()


def _build_transitions(exemplar: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction with suffix links."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in exemplar:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = links[state]
    return transitions
