"""An Aho-Corasick automaton that exposes its output links to callers."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

NO_PATTERN = -1


class AhoCorasickAutomaton:
    """An automaton over non-empty patterns, each mapped to a small non-negative id.

    State 0 is the root. ``longest[state]`` is the id of the longest pattern ending at that state,
    and ``output_link[pattern_id]`` is the next shorter pattern ending at the same position.
    """

    def __init__(self, patterns: Mapping[str, int]):
        self.children: list[dict[str, int]] = [{}]
        pattern_by_state = {
            self._insert(text): pattern_id for text, pattern_id in patterns.items()
        }
        self.failure = [0] * len(self.children)
        self.longest = [NO_PATTERN] * len(self.children)
        self.output_link = [NO_PATTERN] * (max(patterns.values(), default=0) + 1)

        queue = deque(self.children[0].values())
        while queue:
            state = queue.popleft()
            suffix_match = self.longest[self.failure[state]]
            self.longest[state] = pattern_by_state.get(state, suffix_match)
            if state in pattern_by_state:
                self.output_link[pattern_by_state[state]] = suffix_match
            for character, child in self.children[state].items():
                self.failure[child] = self.step(self.failure[state], character)
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming ``character``."""
        while state and character not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(character, 0)

    def _insert(self, text: str) -> int:
        state = 0
        for character in text:
            state = self.children[state].setdefault(character, len(self.children))
            if state == len(self.children):
                self.children.append({})
        return state
