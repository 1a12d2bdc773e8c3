"""Templates with optional and replaceable regions, compiled into a single word-level automaton.

The markup follows the SPDX licence templates:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region, which may be nested.
- ``<<var;name="holder">>`` matches up to ``REPLACEABLE_WORDS`` words, or up to n with ``max="n"``.
- ``<<var;name="noun";match="software|source code">>`` matches one of the listed alternatives.

All other words are required. Matching ignores ASCII case, punctuation and whitespace.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from reviewlake.llm import arrays
from reviewlake.llm.words import Words

REPLACEABLE_WORDS = 20

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_START, _ANY_WORD, _NO_TEMPLATE = 0, -1, -1


class TokenAutomaton:
    """A nondeterministic automaton with one state per template word and no epsilon transitions."""

    def __init__(self, templates: Sequence[str]):
        builder = _Builder()
        accepting_states = [builder.add_template(template) for template in templates]
        self._accepts = np.full(builder.states, _NO_TEMPLATE)
        for template_id, states in enumerate(accepting_states):
            self._accepts[states] = template_id
        self._vocabulary = pa.array(builder.word_ids, pa.large_binary())
        sources, word_ids, targets = (
            np.array(sorted(builder.moves), np.int64).reshape(-1, 3).T
        )
        self._moves = _transition_keys(sources, word_ids)
        self._targets = targets
        self._opens = np.zeros(len(self._vocabulary) + 1, bool)
        self._opens[word_ids[sources == _START]] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and template id of each match, sorted by start.

        Candidates begin at every word that can start a template and advance together one word at
        a time. For nested matches of the same template, only the longest is returned.
        """
        word_ids = words.ids_in(self._vocabulary)
        starts = np.flatnonzero(self._opens[word_ids])
        states, length = np.full(len(starts), _START), 0
        matches = [np.empty((3, 0), np.int64)]
        while len(starts):
            starts, states = self._advance(starts, states, word_ids[starts + length])
            length += 1
            candidates = np.stack([starts, starts + length, self._accepts[states]])
            matches.append(candidates[:, candidates[2] != _NO_TEMPLATE])
            has_next = (
                starts + length
                < words.bounds[arrays.find_row_indices(words.bounds, starts) + 1]
            )
            starts = starts[has_next]
            states = states[has_next]
        return _outermost_matches(np.concatenate(matches, axis=1))

    def _advance(
        self, starts: np.ndarray, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple:
        keys = np.append(
            _transition_keys(states, word_ids), _transition_keys(states, _ANY_WORD)
        )
        key_idx, transition_idx = arrays.find_matching_indices(keys, self._moves)
        packed = np.unique(
            starts[key_idx % len(starts)] << 32 | self._targets[transition_idx]
        )
        return np.divmod(packed, 1 << 32)


class _Builder:
    """Builds the automaton. The *frontier* is the states where the template so far can end."""

    def __init__(self):
        self.states = _START + 1
        self.moves = set()
        self.word_ids = {}

    def add_template(self, template: str) -> list[int]:
        frontier, open_regions = [_START], []
        for i, part in enumerate(_MARKUP.split(template)):
            tag = part.partition(";")[0] if i % 2 else None
            if tag is None:
                frontier = self._wording(part, frontier)
            elif tag == "var":
                frontier = self._replaceable(dict(_ATTRIBUTE.findall(part)), frontier)
            elif tag == "beginOptional":
                open_regions.append(frontier)
            elif tag == "endOptional" and open_regions:
                frontier = frontier + open_regions.pop()
            else:
                raise ValueError(f"Unexpected <<{part}>>")
        if open_regions or _START in frontier:
            raise ValueError(
                "A template must close its regions and have mandatory wording"
            )
        return frontier

    def _wording(self, text: str, frontier: list[int]) -> list[int]:
        for word in _WORD.findall(text.encode().lower()):
            frontier = self._state(
                self.word_ids.setdefault(word, len(self.word_ids)), frontier
            )
        return frontier

    def _replaceable(
        self, attributes: dict[str, str], frontier: list[int]
    ) -> list[int]:
        if "match" in attributes:
            choices = attributes["match"].split("|")
            return [
                state for choice in choices for state in self._wording(choice, frontier)
            ]
        # A match can start anywhere, so wildcards before the first literal word need no states.
        current_states = [state for state in frontier if state != _START]
        for _ in range(int(attributes.get("max", REPLACEABLE_WORDS))):
            current_states = self._state(_ANY_WORD, current_states)
            frontier = frontier + current_states
        return frontier

    def _state(self, word_id: int, frontier: list[int]) -> list[int]:
        self.moves.update((source, word_id, self.states) for source in frontier)
        self.states += 1
        return [self.states - 1]


def _transition_keys(states: np.ndarray, word_ids: np.ndarray | int) -> np.ndarray:
    return (states << 32) + word_ids


def _outermost_matches(
    matches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, templates = matches[
        :, np.lexsort((-matches[1], matches[0], matches[2]))
    ]
    outermost = np.flatnonzero(
        arrays.run_start_mask(np.maximum.accumulate(templates << 40 | ends))
    )
    order = outermost[np.argsort(starts[outermost], kind="stable")]
    return starts[order], ends[order], templates[order]
