"""Batched fuzzy matching of words against a lexicon by edit distance.

A Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes reachable from the
input so far, each with its minimum edit count. DFA states are built lazily and cached, so once the cache is warm,
matching costs one table lookup per character regardless of lexicon size.
"""

import sys
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched, chain

import numpy as np

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Symbols that mask a letter. They count as part of a word only when between two letters.
_MASK_CHARS = "*!"
_SPACE, _MASK = ord(" "), ord("*")
_MAX_LETTER_CODE_POINT = 0x3FFFF

_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_TABLE_CELLS = 1 << 22

# (trie node, edit count, symbol required next to complete a transposition or 0 if none is pending).
_Position = tuple[int, int, int]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms must match exactly to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its normalized lowercase character, a mask or a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    letters = [
        point
        for point in range(_MAX_LETTER_CODE_POINT)
        if unicodedata.category(chr(point))[0] in "LMN"
    ]
    table[letters] = [ord(chr(point).lower()[0]) for point in letters]
    table[list(map(ord, _LEETSPEAK_MAP))] = list(map(ord, _LEETSPEAK_MAP.values()))
    table[list(map(ord, _MASK_CHARS))] = _MASK
    return table


class NormalizedTexts:
    """A batch of newline-joined texts in original (`written`) and normalized (`folded`) form.

    The normalized form holds space-separated lowercase words at the same character offsets as the original.
    Text `i` covers the word indices from `first[i]` up to `first[i + 1]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        self.written = "\n".join(["", *decoded, ""])
        self.points = _build_normalization_table().take(
            np.frombuffer(self.written.encode("utf-32-le"), "<u4")
        )
        masks = np.flatnonzero(self.points == _MASK)
        self.points[
            masks[np.minimum(self.points[masks - 1], self.points[masks + 1]) <= _MASK]
        ] = _SPACE
        self.folded = str(self.points.data, "utf-32-le")
        in_word = self.points != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in decoded)])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def words(self, start: int, end: int) -> list[str]:
        """Return the normalized words in the index range [`start`, `end`)."""
        return (
            self.folded[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )


class Lexicon:
    """Fuzzy matcher for normalized terms. An edit is an insertion, deletion, substitution or adjacent transposition."""

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted(set("".join(terms)))
        self._width = len(alphabet) + 1
        self._letters = np.zeros(sys.maxunicode + 1, np.int32)
        self._letters[list(map(ord, alphabet))] = np.arange(1, self._width)
        self._children = [{}]
        self._budget = [max(map(allowed_edits, terms), default=0)]
        self._endings = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def find(self, texts: NormalizedTexts) -> list[tuple[int, int, int]]:
        """Return sorted (word index, closest term index, edit distance) matches. Ties go to the earliest term."""
        if len(self._states) * self._width > _MAX_TABLE_CELLS:
            self._forget_states()
        word_ids, offsets, matches = np.arange(len(texts.starts)), texts.starts, []
        states = np.full(len(word_ids), _START)
        while len(word_ids):
            states = self._advance(
                states * self._width + self._letters[texts.points[offsets]]
            )
            offsets = offsets + 1
            at_word_end = texts.points[offsets] == _SPACE
            hits = np.flatnonzero(at_word_end & self._accepting[states])
            matches += [
                (word_id, *self._matches[state])
                for word_id, state in zip(
                    word_ids[hits].tolist(), states[hits].tolist()
                )
            ]
            active = np.flatnonzero(~at_word_end & (states != _DEAD))
            word_ids, offsets, states = (
                word_ids[active],
                offsets[active],
                states[active],
            )
        return sorted(matches)

    def _insert(self, term_id: int, term: str) -> None:
        node = 0
        for symbol in self._letters[list(map(ord, term))].tolist():
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._budget.append(0)
            node = self._children[node][symbol]
            self._budget[node] = max(self._budget[node], allowed_edits(term))
        self._endings.setdefault(node, (term_id, allowed_edits(term)))

    def _forget_states(self) -> None:
        self._states, self._numbers, self._matches = [], {}, {}
        self._table, self._accepting = np.full(
            self._width, _UNKNOWN, np.int32
        ), np.zeros(1, bool)
        self._state_of([])
        self._state_of([(0, 0, 0)])

    def _advance(self, cells: np.ndarray) -> np.ndarray:
        states = self._table[cells]
        if states.min() > _UNKNOWN:
            return states
        for cell in np.unique(cells[states == _UNKNOWN]).tolist():
            state, symbol = divmod(cell, self._width)
            next_state = self._state_of(
                list(self._moves(batched(array("i", self._states[state]), 3), symbol))
            )
            self._table[cell] = next_state
        return self._table[cells]

    def _moves(
        self, positions: Iterator[_Position], symbol: int
    ) -> Iterator[_Position]:
        for node, edits, pending in positions:
            children = self._children[node]
            if pending:
                if pending == symbol:
                    yield node, edits, 0
            elif edits < self._budget[node]:
                yield node, edits + 1, 0
                for expected, child in children.items():
                    yield child, edits + (expected != symbol), 0
                    if symbol in self._children[child]:
                        yield self._children[child][symbol], edits + 1, expected
            elif symbol in children:
                yield children[symbol], edits, 0

    def _state_of(self, stack: list[_Position]) -> int:
        """Get or create the DFA state id for the epsilon closure (skipped term characters) of these positions."""
        min_edits = {}
        while stack:
            node, edits, pending = stack.pop()
            if edits < min_edits.get((node, pending), self._budget[node] + 1):
                min_edits[node, pending] = edits
                if not pending and edits < self._budget[node]:
                    stack += [
                        (child, edits + 1, 0) for child in self._children[node].values()
                    ]
        positions = sorted(
            (node, edits, pending) for (node, pending), edits in min_edits.items()
        )
        state_key = array("i", chain.from_iterable(positions)).tobytes()
        if state_key not in self._numbers:
            self._add_state(state_key, positions)
        return self._numbers[state_key]

    def _add_state(self, state_key: bytes, positions: list[_Position]) -> None:
        state = self._numbers[state_key] = len(self._states)
        self._states.append(state_key)
        if state == len(self._accepting):
            self._table = np.concatenate(
                [self._table, np.full_like(self._table, _UNKNOWN)]
            )
            self._accepting = np.concatenate(
                [self._accepting, np.zeros_like(self._accepting)]
            )
        terminals = [
            (edits, *self._endings[node])
            for node, edits, pending in positions
            if not pending and node in self._endings
        ]
        if matches := [
            (edits, term_id)
            for edits, term_id, max_edits in terminals
            if edits <= max_edits
        ]:
            self._accepting[state], self._matches[state] = True, min(matches)[::-1]
