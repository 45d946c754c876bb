"""A generalised suffix automaton over the words of benchmark items."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram of any item, using fewer than two states per item word.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Each
    window maps to one state, and each state has at most one window.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int
    ):
        self._window = window
        self._moves: list[dict[bytes, int]] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        items_by_state: dict[int, list[str | None]] = {}
        for item_id, words in items:
            for state in self._window_states(words):
                items_by_state.setdefault(state, []).append(item_id)
        # Most windows of an item map to the same item IDs, so intern the sets.
        intern_set = cache(frozenset)
        self._items = {
            state: intern_set(tuple(item_ids))
            for state, item_ids in items_by_state.items()
        }

        # Output links: the nearest state with a window along each suffix link chain, inclusive.
        self._nearest = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            inherited = self._nearest[self._suffix[state]]
            self._nearest[state] = state if state in self._items else inherited

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._moves.append(transitions)
        self._suffix.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        state = self._new_state(self._longest[last] + 1, _ROOT, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._suffix[last]
        if last >= 0:
            self._suffix[state] = self._exact_target(last, word)
        return state

    def _exact_target(self, source: int, word: bytes) -> int:
        """Return the state whose longest n-gram is ``source``'s plus ``word``, cloning if needed."""
        target = self._moves[source][word]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._new_state(length, self._suffix[target], dict(self._moves[target]))
        self._suffix[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._suffix[source]
        return clone

    def _window_states(self, words: Sequence[bytes]) -> Iterator[int]:
        state = _ROOT
        length = min(self._window, len(words))
        for words_read, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._suffix[state]] >= length:
                state = self._suffix[state]
            if words_read >= length:
                yield state

    def occurrences(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Scan ``words`` and yield each matching window's start and end, the length of the longest
        match with any item ending there, and the IDs of the items that contain the window.
        """
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        output_links = self._nearest
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(word, _ROOT)
            match_length = match_length + 1 if state != _ROOT else 0
            output_state = output_links[state]
            while output_state != _ROOT:
                length = min(self._window, max_lengths[output_state])
                if length <= match_length:
                    yield end - length, end, match_length, self._items[output_state]
                output_state = output_links[suffix_links[output_state]]
