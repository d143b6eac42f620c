"""A seekable file format for token ids, compressed by byte or bit plane. Reading does not require a Spark session.

The ids are split into fixed-size blocks. Each block is transposed so that the same byte, or the same bit, of all its
ids is contiguous, least significant first. High planes are nearly constant and compress far better separately than
interleaved with low ones.

All numbers are little-endian. A file contains, in order:

- a zstandard frame for each plane of each block;
- the chunk index: the offset of every frame followed by that of the index itself, as unsigned 64-bit integers;
- a `DOCUMENT_DTYPE` record for each document;
- the `TRAILER`.
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from panelmill.llm.tokens import ID_TYPE

MAGIC = b"IDPLANE1"
# Bytes per id, bits per plane, ids per block, id count, document count, and `MAGIC`.
TRAILER = struct.Struct("<BBIQQ8s")
# ``end`` is the document's exclusive end offset in the file, measured in token ids.
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
OFFSET_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class Layout:
    """How a file's ids are split into blocks, and the blocks into byte or bit planes."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    def __post_init__(self):
        if (
            not 1 <= self.id_bytes <= ID_TYPE.itemsize
            or self.plane_bits not in (1, 8)
            or self.block_ids < 1
        ):
            raise ValueError(f"no file can have the layout {self}")

    @property
    def planes(self) -> int:
        """The number of planes in a block."""
        return 8 * self.id_bytes // self.plane_bits

    def shuffle(self, ids: np.ndarray) -> list[bytes]:
        """Transpose a block of ids into planes."""
        if int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(f"the id {ids.max()} doesn't fit {self.id_bytes} bytes")
        planes = (
            ids.astype(ID_TYPE).view(np.uint8).reshape(len(ids), -1).T[: self.id_bytes]
        )
        if self.plane_bits == 1:
            planes = [
                np.packbits(plane & (1 << bit), bitorder="little")
                for plane in planes
                for bit in range(8)
            ]
        return [plane.tobytes() for plane in planes]

    def unshuffle(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` ids from its planes."""
        ids = np.zeros(count, ID_TYPE)
        for index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count, bitorder="little")
            ids |= values.astype(ID_TYPE) << index * self.plane_bits
        return ids


class PlaneWriter:
    """Streams documents to a file, buffering less than one block of ids. Call `finish` to complete the file."""

    def __init__(self, stream: BinaryIO, layout: Layout):
        self.n_ids = self.n_docs = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._offsets, self._documents = [0], []

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.shuffle(ids):
            self._offsets.append(
                self._offsets[-1] + self._stream.write(self._compressor.compress(plane))
            )

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the offsets that delimit them."""
        fields = (
            doc_ids.fill_null(0),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            self.n_ids + offsets[1:],
        )
        self._documents.append(np.rec.fromarrays(fields, DOCUMENT_DTYPE).tobytes())
        self.n_ids, self.n_docs = self.n_ids + len(ids), self.n_docs + len(doc_ids)
        ids = np.append(self._waiting, ids)
        block_size = self._layout.block_ids
        *blocks, self._waiting = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        """Flush the final partial block, then write the indexes and the trailer."""
        if len(self._waiting):
            self._write_block(self._waiting)
        trailer = TRAILER.pack(*astuple(self._layout), self.n_ids, self.n_docs, MAGIC)
        self._stream.write(
            b"".join(
                [
                    np.array(self._offsets, OFFSET_DTYPE).tobytes(),
                    *self._documents,
                    trailer,
                ]
            )
        )


class PlaneReader:
    """Random-access file reader. Document ``doc_ids[i]`` spans the token offsets ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = stream.seek(0, 2) - TRAILER.size
        trailer = (
            self._bytes(trailer_offset, TRAILER.size) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("this is not a whole file of token ids")
        *layout, self.n_ids, n_docs, _ = TRAILER.unpack(trailer)
        self.layout = Layout(*layout)

        offset_count = -(-self.n_ids // self.layout.block_ids) * self.layout.planes + 1
        index_size = (
            offset_count * OFFSET_DTYPE.itemsize + n_docs * DOCUMENT_DTYPE.itemsize
        )
        indexes = self._bytes(trailer_offset - index_size, index_size)
        self._offsets = np.frombuffer(indexes, OFFSET_DTYPE, offset_count).tolist()
        documents = np.frombuffer(
            indexes[offset_count * OFFSET_DTYPE.itemsize :], DOCUMENT_DTYPE
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.append(0, documents["end"])

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def _block(self, index: int) -> np.ndarray:
        layout = self.layout
        first, *_, last = offsets = self._offsets[
            index * layout.planes : (index + 1) * layout.planes + 1
        ]
        frames = self._bytes(first, last - first)
        planes = [
            self._decompressor.decompress(frames[start - first : end - first])
            for start, end in pairwise(offsets)
        ]
        return layout.unshuffle(
            planes, min(layout.block_ids, self.n_ids - index * layout.block_ids)
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids at offsets ``[start, end)``, fetching only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"the file has {self.n_ids} ids, not those from {start} to {end}"
            )
        first_block, offset = divmod(start, self.layout.block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-end // self.layout.block_ids))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            offset : offset + end - start
        ]
