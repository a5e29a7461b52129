"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.arrays import expand_ranges, segment_sums
from airtally.llm.texts import Texts, Words

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 200
_WORD_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer's JSON definition, which is sent to the executors, and its end-of-document token id.

    Set ``wordwise`` only if the tokenizer drops whitespace, never merges across it, and never merges a letter with a
    comma or full stop. A text's token ids are then the concatenation of its words' ids, so each distinct word is
    encoded only once, which is several times faster.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        wordwise: bool = False,
        directory: str | None = None,
    ) -> Self:
        """Load a tokenizer file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
            wordwise,
        )

    def id_bits(self) -> int:
        """Return the bit width of the largest token id."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        ).bit_length()


def _pre_tokenize(texts: Texts) -> Words:
    """Split into words, separating a trailing comma or full stop after an ASCII letter to reduce distinct words."""
    words = texts.words()
    last = texts.byte_values[words.ends - 1]
    prev = texts.byte_values[words.ends - 2] | 0x20
    to_split = np.flatnonzero(
        ((last == ord(",")) | (last == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    split_points = words.ends[to_split] - 1
    starts = np.insert(words.starts, to_split + 1, split_points)
    ends = np.insert(words.ends, to_split, split_points)
    return Words(
        words.data,
        starts,
        ends,
        words.offsets + np.searchsorted(to_split, words.offsets),
    )


class CachingEncoder:
    """A per-task tokenizer that caches the token ids of previously seen words."""

    def __init__(self, vocabulary: TokenizerConfig) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        separator_ids = self._tokenizer.encode(
            _WORD_SEPARATOR, add_special_tokens=False
        ).ids
        self._mark_id = separator_ids[0] if len(separator_ids) == 1 else -1
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts and concatenated ids, with ``end_id`` after each text. A null text has only ``end_id``."""
        lengths, ids = (
            self._by_word(texts) if self._vocabulary.wordwise else self._by_text(texts)
        )
        return lengths + 1, np.insert(ids, np.cumsum(lengths), self._vocabulary.end_id)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return np.array([len(encoding) for encoding in encodings], np.int64), ids

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        words = _pre_tokenize(Texts.of(texts))
        word_ids, distinct_words = words.numbered()
        entries = self._entries(distinct_words)
        starts = self._offsets[entries]
        sizes = self._offsets[entries + 1] - self._offsets[entries]
        sizes = sizes[word_ids]
        return (
            segment_sums(sizes, words.offsets),
            self._ids[expand_ranges(starts[word_ids], sizes)],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        entries = np.full(len(distinct_words), -1)
        cache_hits = np.flatnonzero(input_indices >= 0)
        entries[input_indices[cache_hits]] = cache_hits
        misses = distinct_words.filter(entries < 0)
        entries[entries < 0] = len(self._words) + np.arange(len(misses))

        words = misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoded = map(
            self._encode_words,
            (
                words[i : i + _WORDS_PER_CALL]
                for i in range(0, len(misses), _WORDS_PER_CALL)
            ),
        )
        sizes, ids = zip((self._offsets[:0], self._ids), *encoded)
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(np.concatenate(sizes))
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), np.concatenate(ids)
        return entries

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word token counts and concatenated ids. Encoding one separator-delimited string is fastest."""
        (joined,) = self._tokenizer.encode_batch_fast(
            [_WORD_SEPARATOR.join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(joined.ids, np.uint32)
        separator_positions = np.flatnonzero(ids == self._mark_id)
        if len(separator_positions) == len(words):
            return np.diff(separator_positions, prepend=-1) - 1, np.delete(
                ids, separator_positions
            )
        # Fall back if a word contains the separator, or the separator does not encode to a single token.
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        ), np.array(encoded.ids, np.uint32)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)
