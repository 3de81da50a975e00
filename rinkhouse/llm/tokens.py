"""Encode batches of texts as token ids, with a cache so each distinct word is tokenized only once."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_STEP = 10_000

# Most words consist of Latin letters, optionally followed by a punctuation mark.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]?)")


class Encoder:
    """A tokenizer loaded from a `tokenizers` file, with a cache of token ids for recently seen words."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._mark_ids = {mark: self._ids_of(mark) for mark in ("", *_MARKS)}
        self._spelling = self._spelling_for_model()
        id_type = pa.from_numpy_dtype(
            np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(id_type))
        self._met_again = np.zeros(0, bool)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        return [
            np.array(self._ids_of(text.decode(errors="replace")), np.uint32)
            for text in texts
        ]

    def encode_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        """Like `encode`, but cached and much faster. The tokenizer must split on whitespace and discard it."""
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.flatten().dictionary_encode()
        cache_indices = self._places_of(dict_encoded.dictionary)
        token_ids = self._ids.take(cache_indices[dict_encoded.indices])
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            reused_indices = np.flatnonzero(self._met_again)
            self._words, self._ids = self._words.take(reused_indices), self._ids.take(
                reused_indices
            )
            self._met_again = np.zeros(len(reused_indices), bool)
        return np.split(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:-1]],
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses. `words` must be distinct."""
        # Probe the batch with the larger cache, rather than the reverse, to keep the hash table small.
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._encode_words(misses[i : i + _WORDS_PER_STEP])
            for i in range(0, len(misses), _WORDS_PER_STEP)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, misses])
        self._met_again = np.concatenate(
            [self._met_again | (matches >= 0), np.zeros(len(misses), bool)]
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded = (
            word.decode(errors="replace")
            for word in words.view(pa.binary()).to_pylist()
        )
        return pa.array(
            [self._ids_of(word, self._spelling) for word in decoded], self._ids.type
        )

    def _ids_of(self, text: str, char_map: list[str] | None = None) -> list[int]:
        """Encode `text`. With a `char_map`, plain words bypass the much slower normalizer and pre-tokenizer."""
        if char_map and (match := _PLAIN_WORD.fullmatch(text)):
            return [
                token.id for token in self._model.tokenize(match[1].translate(char_map))
            ] + self._mark_ids[match[2]]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelling_for_model(self) -> list[str] | None:
        """Build the fast path's character map, or return None if it can't reproduce the tokenizer on sample words."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None
        normalized = (
            normalizer.normalize_str(chr(code_point))
            for code_point in range(ord(_LETTERS[-1]) + 1)
        )
        char_map = [
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            for letter in normalized
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        samples = [
            word + mark
            for word in (_LETTERS, _LETTERS[::-1], "Word", *added_tokens)
            for mark in self._mark_ids
        ]
        return (
            char_map
            if all(
                self._ids_of(word, char_map) == self._ids_of(word) for word in samples
            )
            else None
        )
