"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from snapgrid.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, concat_ranges, mix64
from snapgrid.llm.words import WHITE_SPACE, WordBatch

_CASE_PRESERVING_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b'!"#$%&*,.:;?' for byte in range(256))
_LATIN_LETTERS = [
    chr(codepoint) for codepoint in range(0x250) if chr(codepoint).isalpha()
]
_MAX_KEY_BYTES = 23
_SLOT_BITS = 23
_CACHED_WORDS = 1 << 21
_CACHED_IDS = 5 * _CACHED_WORDS


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped to executors, and its end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace, splits on whitespace and on punctuation after
    a letter, and never splits a run of Latin letters during pre-tokenization. Each distinct word is
    then encoded once and cached, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        text = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
        config = json.loads(text) | {"truncation": None, "padding": None}
        return cls(json.dumps(config, separators=(",", ":")), end_id, by_word)


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return a per-process encoder so that its word cache is reused across tasks."""
    return Encoder(vocabulary)


class Encoder:
    """Batch text encoder. ``bit_count`` is the bit width of the largest token id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._end_id = vocabulary.end_id
        max_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self._id_type = np.min_scalar_type(max_id)
        self.bit_count = max(max_id.bit_length(), 1)
        self._cache = _WordCache(self._id_type) if vocabulary.by_word else None
        if self._cache:
            self._spelling = _build_normalization_table(self._tokenizer)
            self._plain_word = re.compile(f"[{''.join(map(chr, self._spelling))}]+")

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text token counts, appending the end token to each text."""
        ids, bounds = self._by_word(texts) if self._cache else self._whole(texts)
        return np.insert(ids, bounds[1:], self._end_id), np.diff(bounds) + 1

    def _whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return self._flattened([encoding.ids for encoding in encodings])

    def _words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_whole`, with a fast path that calls the model directly on Latin words."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        id_lists = []
        for word in (word.decode(errors="replace") for word in words):
            if self._plain_word.fullmatch(word):
                id_lists.append(
                    [token.id for token in tokenize(word.translate(self._spelling))]
                )
            else:
                id_lists.append(encode(word, add_special_tokens=False).ids)
        return self._flattened(id_lists)

    def _flattened(
        self, id_lists: Sequence[list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
        return ids, lengths_to_bounds(list(map(len, id_lists)))

    def _by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        cache = self._cache
        words = _split_at_punctuation(WordBatch.split(texts, _CASE_PRESERVING_TABLE))
        cache.forget_if_full()
        keys = cache.keys_of(words)
        starts, counts, is_hit = cache.find(keys)
        misses = np.flatnonzero(~is_hit | (words.lengths > _MAX_KEY_BYTES))
        word_index: dict[bytes, int] = {}
        indices = [
            word_index.setdefault(word, len(word_index)) for word in words.spell(misses)
        ]
        unique_misses = misses[np.unique(indices, return_index=True)[1]]
        bounds = cache.add(keys[:, unique_misses], *self._words(list(word_index)))
        starts[misses], counts[misses] = bounds[indices], np.diff(bounds)[indices]
        return (
            cache.ids.take(concat_ranges(starts, counts)),
            lengths_to_bounds(counts)[words.bounds],
        )


class _WordCache:
    """Token id cache with vectorized lookups, holding about two million words in 120 MB.

    Keys combine a word's length and first 23 bytes, so they are unique for words up to that size.
    """

    def __init__(self, id_type: np.dtype) -> None:
        self.ids = np.zeros(_CACHED_IDS, id_type)
        self._entry_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        # Entry layout: three key lanes, then the offset and count of the token ids (32 bits each).
        self._entries = np.zeros((_CACHED_WORDS, 4), np.uint64)
        self._entry_count, self._id_count = 1, 0

    @staticmethod
    def keys_of(words: WordBatch) -> np.ndarray:
        """Return cache keys as three 64-bit lanes, each with one value per word."""
        # Clamp the length to one byte so that a long word cannot wrap around and match a short one.
        lengths = np.minimum(words.lengths, 255).view(np.uint64)
        last_lane = words.first_bytes(7, skip=16) | lengths << np.uint64(56)
        return np.stack([words.first_bytes(8), words.first_bytes(8, skip=8), last_lane])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's offset into ``self.ids``, token count and cache-hit flag."""
        entries = self._entries.take(
            self._entry_of_slot.take(self._slots(keys)), axis=0
        ).T
        is_hit = (
            (entries[0] == keys[0]) & (entries[1] == keys[1]) & (entries[2] == keys[2])
        )
        spans = entries[3].astype(np.int64)
        return spans >> 32, spans & 0xFFFFFFFF, is_hit

    def add(self, keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Cache the token ids of new words and return their bounds in ``self.ids``."""
        cache_bounds = self._id_count + bounds
        spans = (cache_bounds[:-1] << 32 | np.diff(bounds)).view(np.uint64)
        self.ids = _write_to_buffer(self.ids, self._id_count, ids)
        self._entries = _write_to_buffer(
            self._entries, self._entry_count, np.vstack([keys, spans]).T
        )
        self._entry_of_slot[self._slots(keys)] = self._entry_count + np.arange(
            len(spans)
        )
        self._entry_count += len(spans)
        self._id_count += len(ids)
        return cache_bounds

    def forget_if_full(self) -> None:
        """Clear the cache when it is nearly full; frequent words are quickly cached again."""
        if max(self._entry_count / _CACHED_WORDS, self._id_count / _CACHED_IDS) > 0.95:
            self._entry_of_slot[:] = 0
            self._entry_count, self._id_count = 1, 0

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = mix64((keys[2] * GOLDEN_GAMMA + keys[1]) * GOLDEN_GAMMA + keys[0])
        return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that normalizes to a single pre-token to that pre-token."""
    table = {}
    for letter in _LATIN_LETTERS:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        if len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(normalized)) == 1:
            table[ord(letter)] = pre_tokens[0][0]
    return table


def _split_at_punctuation(words: WordBatch) -> WordBatch:
    """Split words where punctuation follows a letter, to reduce the number of distinct words."""
    is_letter = np.frombuffer(words.folded.translate(_IS_LETTER), bool)
    is_punctuation = np.frombuffer(words.folded.translate(_IS_PUNCTUATION), bool)
    split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    word_indices = np.searchsorted(words.starts, split_points) - 1
    starts = np.insert(words.starts, word_indices + 1, split_points)
    ends = np.insert(words.starts + words.lengths, word_indices, split_points)
    bounds = words.bounds + np.searchsorted(word_indices, words.bounds)
    return WordBatch(words.folded, starts, ends - starts, bounds)


def _write_to_buffer(store: np.ndarray, start: int, rows: np.ndarray) -> np.ndarray:
    """Write ``rows`` into ``store`` at ``start``, returning a larger copy if they do not fit."""
    if start + len(rows) > len(store):
        return np.concatenate([store[:start], rows])
    store[start : start + len(rows)] = rows
    return store
