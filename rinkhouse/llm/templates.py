"""Compile templates with optional and variable sections into a single word-level automaton."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from rinkhouse.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

_TAG = re.compile(r'<<(beginOptional|endOptional|var)((?:;\w+="[^"]*")*)>>')
_MATCH = re.compile(r';match="([^"]*)"')
_ANY_WORDS = re.compile(r"\.(?:[*+]|\{\d*,(\d+)\})")
_ANY = None
_FILTER_MASK = (1 << 16) - 1


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that matches a template's required words exactly and in order.

    Matching ignores case, punctuation and whitespace. A match starts with a literal word, never with a wildcard.
    Unbounded wildcards match any number of words but are non-greedy, so repeated occurrences match separately.
    """

    def __init__(self, templates: Sequence[str]):
        self._edges: list[dict[int | None, list[int]]] = [defaultdict(list)]
        self._accepts: dict[int, int] = {}
        # Each template's non-accepting self-loop states, and all of its states from the first such loop onward.
        self._loops: list[list[int]] = []
        self._unbounded: set[int] = set()
        for idx, template in enumerate(templates):
            first_state = len(self._edges)
            self._accepts |= dict.fromkeys(self._compile(template), idx)
            non_final = (
                state
                for state in range(first_state, len(self._edges))
                if state not in self._accepts
            )
            self._loops.append(
                loops := [
                    state
                    for state in non_final
                    if state in self._edges[state].get(_ANY, ())
                ]
            )
            if loops:
                self._unbounded.update(range(loops[0], len(self._edges)))

        # Vectorised prefilter for candidate start positions, keyed on the low bits of two consecutive word hashes.
        self._opens, self._follows = np.zeros((2, _FILTER_MASK + 1), np.uint64)
        for idx, (word_hash, states) in enumerate(self._edges[0].items()):
            bit = np.uint64(1 << idx % 64)
            self._opens[word_hash & _FILTER_MASK] |= bit
            for state in states:
                unconstrained = state in self._accepts or _ANY in self._edges[state]
                self._follows[
                    (
                        slice(None)
                        if unconstrained
                        else [key & _FILTER_MASK for key in self._edges[state]]
                    )
                ] |= bit

    def find(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, template index, start, end) for the longest match at each start position.

        `start` and `end` are word offsets within the text.
        """
        low_bits = (words.hashes & np.uint64(_FILTER_MASK)).view(np.int64)
        starts = np.flatnonzero(
            self._opens[low_bits] & self._follows[np.roll(low_bits, -1)]
        )
        position = 0
        for start, text_idx in zip(starts.tolist(), words.owners(starts).tolist()):
            if start >= position:
                base, end = words.first[text_idx : text_idx + 2].tolist()
                matches, position = self._run(words.hashes, start, end)
                yield from (
                    (text_idx, template, lo - base, hi - base)
                    for (lo, template), hi in sorted(matches.items())
                )

    def _run(
        self, hashes: np.ndarray, start: int, end: int
    ) -> tuple[dict[tuple[int, int], int], int]:
        """Simulate the NFA until no state is active, advancing all states together so each word is read once."""
        active, matches = {}, {}
        for position in range(start, end):
            word_hash, next_active = int(hashes[position]), {}
            # Partial matches are ordered by start position, so the earliest wins when several reach the same state.
            # From an unbounded wildcard onward the latest wins, or a truncated occurrence would consume the next one.
            for state, match_start in (active | {0: position}).items():
                for target in (
                    *self._edges[state].get(word_hash, ()),
                    *self._edges[state].get(_ANY, ()),
                ):
                    if target in self._unbounded:
                        next_active.pop(target, None)
                    next_active.setdefault(target, match_start)
            active = next_active
            if not active:
                return matches, position + 1
            for state in active.keys() & self._accepts.keys():
                match_start = active[state]
                template_idx = self._accepts[state]
                matches[match_start, template_idx] = position + 1
                for loop in self._loops[template_idx]:
                    if active.get(loop, end) <= match_start:
                        del active[loop]
        return matches, end

    def _compile(self, template: str) -> set[int]:
        """Add a template's states, tracking the possible end states of each prefix; return the accepting states."""
        parts = _TAG.split(template)
        frontier = self._phrase({0}, parts[0])
        optional_stack = []
        for tag, attributes, literal in zip(parts[1::3], parts[2::3], parts[3::3]):
            if tag == "beginOptional":
                optional_stack.append(frontier)
            elif tag == "var":
                frontier = self._replaceable(
                    frontier, match[1] if (match := _MATCH.search(attributes)) else ".*"
                )
            elif optional_stack:
                frontier = frontier | optional_stack.pop()
            else:
                raise ValueError("an optional region ends that never began")
            frontier = self._phrase(frontier, literal)
        if optional_stack or 0 in frontier:
            raise ValueError(
                "a template must close its optional regions and have some mandatory wording"
            )
        return frontier

    def _replaceable(self, frontier: set[int], pattern: str) -> set[int]:
        if not (wildcard := _ANY_WORDS.fullmatch(pattern)):
            return set().union(
                *(self._phrase(frontier, phrase) for phrase in pattern.split("|"))
            )
        current = frontier - {0}
        if wildcard[1] is None:
            (loop,) = self._step(current, _ANY)
            self._edges[loop][_ANY].append(loop)
            return {loop} | (frontier if pattern == ".*" else frontier - current)
        for _ in range(int(wildcard[1])):
            current = self._step(current, _ANY)
            frontier = frontier | current
        return frontier

    def _phrase(self, frontier: set[int], literal: str) -> set[int]:
        for word_hash in TokenizedTexts(
            [literal.encode()], ALPHANUMERIC_TABLE
        ).hashes.tolist():
            frontier = self._step(frontier, word_hash)
        return frontier

    def _step(self, sources: set[int], word_hash: int | None) -> set[int]:
        for source in sources:
            self._edges[source][word_hash].append(len(self._edges))
        self._edges.append(defaultdict(list))
        return {len(self._edges) - 1}
