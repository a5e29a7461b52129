"""Token file format: blocks of token ids, transposed into bit or byte planes that are compressed independently.

The high bits of token ids vary far less than the low bits, so they compress better separately. The file layout is
as follows, with all values little-endian:

    chunks          per block of ``block_ids`` ids (the last may be shorter), one zstandard frame per plane
    chunk index     per chunk, its byte offset, the CRC-32 of its ids, and the size of each plane
    document index  one zstandard frame with each document's id and token count
    trailer         the layout, the total token count, the offsets of the two indexes, and the magic bytes

Blocks have a fixed size, so the chunk holding any token is located by integer division and can be read on its own.
"""

import struct
import zlib
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from airtally.llm.arrays import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAGIC_BYTES = b"PLANES01"
_TRAILER_FORMAT = "<3I3Q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")]
)


@dataclass(frozen=True)
class PlaneLayout:
    """Encoding parameters of a token file: bits per id, bits per plane (1 or 8), and ids per block."""

    id_bits: int
    plane_bits: int = 8
    block_ids: int = 2**17

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(f"no token file can have {self}")

    @property
    def shifts(self) -> range:
        """The bit offset of each plane."""
        return range(0, self.id_bits, self.plane_bits)

    @property
    def chunk_entry(self) -> np.dtype:
        """The dtype of a chunk index entry."""
        return np.dtype(
            [
                ("offset", "<u8"),
                ("crc32", "<u4"),
                ("plane_sizes", "<u4", (len(self.shifts),)),
            ]
        )

    def split(self, token_ids: np.ndarray) -> list[np.ndarray]:
        """Split a block of token ids into planes, least significant first."""
        planes = [(token_ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reassemble a block of ``count`` token ids from its planes."""
        ids = np.zeros(count, TOKEN_ID_DTYPE)
        for shift, plane in zip(self.shifts, planes, strict=True):
            values = np.frombuffer(plane, np.uint8)
            ids |= (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            ).astype(TOKEN_ID_DTYPE) << shift
        return ids


class PlaneWriter:
    """Streaming writer for one token file. Buffers less than one block of token ids between appends."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout) -> None:
        self._stream, self._layout = stream, layout
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._chunks: list[tuple] = []
        self._documents: list[bytes] = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents whose tokens are concatenated in ``token_ids``."""
        if int(token_ids.max(initial=0)) >> self._layout.id_bits:
            raise ValueError(f"an id needs more than {self._layout.id_bits} bits")
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_null()),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes())
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate(
            [self._pending, token_ids.astype(TOKEN_ID_DTYPE, copy=False)]
        )
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the trailer."""
        if len(self._pending):
            self._write_block()
        chunk_index_offset = self._stream.tell()
        self._stream.write(np.array(self._chunks, self._layout.chunk_entry).tobytes())
        doc_index_offset = self._stream.tell()
        self._stream.write(self._compress(b"".join(self._documents)))
        trailer = (
            *astuple(self._layout),
            self.n_tokens,
            chunk_index_offset,
            doc_index_offset,
            _MAGIC_BYTES,
        )
        self._stream.write(struct.pack(_TRAILER_FORMAT, *trailer))

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        frames = [self._compress(plane) for plane in self._layout.split(block)]
        self._chunks.append(
            (self._stream.tell(), zlib.crc32(block), [len(frame) for frame in frames])
        )
        self._stream.write(b"".join(frames))


class PlaneReader:
    """Random-access reader for one token file. Document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = max(file.size() - _TRAILER_BYTES, 0)
        trailer = file.read_at(_TRAILER_BYTES, trailer_offset)
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token file")
        *layout, self.n_tokens, chunk_index_offset, doc_index_offset, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._expand = zstandard.ZstdDecompressor().decompress
        chunk_index = file.read_at(
            doc_index_offset - chunk_index_offset, chunk_index_offset
        )
        self._chunks = np.frombuffer(chunk_index, self._layout.chunk_entry)
        doc_index = np.frombuffer(
            self._expand(
                file.read_at(trailer_offset - doc_index_offset, doc_index_offset)
            ),
            _DOCUMENT_DTYPE,
        )
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["id_is_null"].copy()
        )
        self.offsets = lengths_to_offsets(doc_index["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the required chunks and verifying their CRCs."""
        block_size = self._layout.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            start % block_size :
        ][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        entry = self._chunks[block_index]
        block_size = self._layout.block_ids
        plane_offsets = lengths_to_offsets(entry["plane_sizes"])
        data = self._file.read_at(plane_offsets[-1], entry["offset"])
        planes = [
            self._expand(data[start:end])
            for start, end in zip(plane_offsets, plane_offsets[1:])
        ]
        token_ids = self._layout.join(
            planes, min(block_size, self.n_tokens - block_index * block_size)
        )
        if zlib.crc32(token_ids) != entry["crc32"]:
            raise ValueError(f"chunk {block_index} of a token file is damaged")
        return token_ids
