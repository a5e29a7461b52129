"""Represent a batch of texts as one contiguous byte buffer, with words as offsets into it."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import (
    sliding_uint64_view,
    expand_ranges,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

# Lookup tables marking which byte values are part of a word. Bytes of non-ASCII characters always are.
NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NON_NEWLINE_TABLE = bytes(byte not in b"\n" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_strings(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array with no nulls. Inverse of ``binary_array``."""
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def copy_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges into a binary array. The ranges may overlap."""
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.large_binary(),
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def list_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


class Spans(NamedTuple):
    """Sorted half-open spans within texts. Spans in the same text are neither overlapping nor adjacent."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merging(
        cls, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Self:
        """Merge overlapping or adjacent spans. Positions are relative to the start of each span's text."""
        base_offsets = text_ids.astype(np.int64) << 32
        starts, ends = merge_spans(base_offsets + starts, base_offsets + ends)
        return cls(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build merged spans from a column of type ``SPANS_TYPE``."""
        starts, ends = (field.to_numpy() for field in column.flatten().flatten())
        return cls.merging(lengths_to_segment_ids(list_lengths(column)), starts, ends)

    def covered(self, text_count: int) -> np.ndarray:
        """Return the total length of each text's spans."""
        return np.bincount(self.texts, self.ends - self.starts, text_count).astype(
            np.int64
        )

    def column(self, text_count: int) -> pa.Array:
        """Convert the spans to a column of type ``SPANS_TYPE``."""
        span_structs = pa.StructArray.from_arrays(
            [self.starts, self.ends], ["start", "end"]
        )
        return to_list_array(
            span_structs, np.bincount(self.texts, minlength=text_count)
        )


class Words(NamedTuple):
    """Words as byte ranges of ``data``. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return binary_array(self.data, boundaries).take(
            np.arange(1, len(boundaries), 2)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's full contents, deterministic across processes."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_chunk_counts)
        chunk_offsets = 8 * expand_ranges(1, tail_chunk_counts)
        tail_chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_word_indices] += np.add.reduceat(
            mix64(tail_chunks ^ mix64(chunk_offsets)),
            lengths_to_offsets(tail_chunk_counts)[:-1],
        )
        return mix64(hashes)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, each terminated by a newline so that no word crosses a text boundary."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from a string or binary column, treating nulls as empty texts."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        texts = column.cast(pa.large_binary()).fill_null(empty)
        data, offsets = flatten_strings(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        return cls(data, offsets[:-1], offsets[1:] - 1)

    @property
    def byte_values(self) -> np.ndarray:
        """A ``uint8`` view of ``data``."""
        return np.frombuffer(self.data, np.uint8)

    def ascii_lower(self) -> Self:
        """Lowercase ASCII letters only, which preserves byte offsets."""
        return self._replace(data=self.data.lower())

    def words(self, alphabet: bytes = NON_SPACE_TABLE) -> Words:
        """Split the texts into words: maximal runs of the bytes marked in the ``alphabet`` lookup table."""
        is_word_byte = np.frombuffer(b"\0" + self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(
            self.data,
            starts,
            ends,
            np.append(np.searchsorted(starts, self.starts), len(starts)),
        )

    def without(self, spans: Spans) -> pa.Array:
        """Return each text with the given byte spans removed."""
        base_offsets = self.starts[spans.texts]
        kept_starts = np.sort(np.concatenate([self.starts, base_offsets + spans.ends]))
        kept_ends = np.sort(np.concatenate([base_offsets + spans.starts, self.ends]))
        data, _ = flatten_strings(copy_byte_ranges(self.data, kept_starts, kept_ends))
        return binary_array(
            data,
            lengths_to_offsets(
                self.ends - self.starts - spans.covered(len(self.starts))
            ),
        )
