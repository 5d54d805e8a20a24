"""A generalised suffix automaton over word IDs (Blumer et al., 1985).

It recognises every contiguous word sequence in any of its items. Each state represents the
sequences with the same set of end positions. These are suffixes of one another, and the state's
suffix link points to the state for the next shorter suffixes.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT = 0


class SuffixAutomaton:
    """An index for matching *windows*: the n-grams of ``widths[i]`` words in each ``items[i]``."""

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        transitions, self._links, self._lengths = _build_automaton(items)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        sorted_transitions = [
            transition for state in transitions for transition in sorted(state.items())
        ]
        self._words = array("i", (word for word, _ in sorted_transitions))
        self._targets = array("i", (target for _, target in sorted_transitions))

        items_by_window = defaultdict(set)
        for item_index, (item, width) in enumerate(zip(items, widths, strict=True)):
            state = _ROOT
            for prefix_length, word in enumerate(item, 1):
                state = transitions[state][word]
                while self._lengths[self._links[state]] >= width:
                    state = self._links[state]
                if prefix_length >= width:
                    items_by_window[state, width].add(item_index)
        windows = sorted(items_by_window)
        self._window_states = array("i", (state for state, _ in windows))
        self._window_widths = array("i", (width for _, width in windows))
        self._first_holder = array(
            "i", accumulate((len(items_by_window[w]) for w in windows), initial=0)
        )
        self._holders = array(
            "i",
            (
                item_index
                for window in windows
                for item_index in items_by_window[window]
            ),
        )

        # For each state, the nearest suffix-link ancestor (including itself) that has a window.
        self._nearest = array("i", bytes(4 * len(transitions)))
        window_states = set(self._window_states)
        for state in sorted(range(1, len(transitions)), key=self._lengths.__getitem__):
            self._nearest[state] = (
                state if state in window_states else self._nearest[self._links[state]]
            )

    def matching_lengths(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while True:
                end = self._first_move[state + 1]
                transition = bisect_left(
                    self._words, word, self._first_move[state], end
                )
                if transition < end and self._words[transition] == word:
                    state = self._targets[transition]
                    length = length + 1
                    break
                if state == _ROOT:
                    break
                state = self._links[state]
                length = self._lengths[state]
            yield state, length

    def windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, window ID, longest match length at end) per window in ``words``."""
        for end, (state, length) in enumerate(self.matching_lengths(words), 1):
            while state := self._nearest[state]:
                first = bisect_left(self._window_states, state)
                for window_id in range(
                    first, bisect_left(self._window_states, state + 1, first)
                ):
                    if self._window_widths[window_id] <= length:
                        yield end - self._window_widths[
                            window_id
                        ], end, window_id, length
                state = self._links[state]

    def items_with(self, window_id: int) -> Sequence[int]:
        return self._holders[
            self._first_holder[window_id] : self._first_holder[window_id + 1]
        ]


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], array, array]:
    """Return the transitions, suffix link and maximum match length of every state."""
    transitions = [{}]
    suffix_links = array("i", [-1])
    lengths = array("i", [0])

    def add_state(
        length: int, suffix_link: int, state_transitions: dict[int, int]
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the transition's target state, cloning it if it also holds longer sequences."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = add_state(
            lengths[state] + 1, suffix_links[target], dict(transitions[target])
        )
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    for item in items:
        last = _ROOT
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state(lengths[last] + 1, _ROOT, {})
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = get_or_clone_target(state, word)
    return transitions, suffix_links, lengths
