"""Compact shuffle serialization for runs of windows; see `panelmill.llm.minimisers`.

A parcel holds one task's runs for one bucket as two zstandard frames: the fixed-size headers, transposed into byte
planes, and the texts. The more buckets a corpus needs, the fewer runs each parcel holds. The format therefore has no
other overhead, and texts are compressed with a dictionary shared by all tasks, which is effective even for a single run.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, shiftright, substring

from panelmill.llm.arrays import sizes_to_offsets, run_start_mask, hash_integers
from panelmill.llm.tasks import Batches, Columns
from panelmill.llm.texts import flatten, unflatten

# ``text_hash`` distinguishes documents that share an id, and ``start`` and ``length`` are measured in document units.
# ``recurs`` is true if the minimiser occurs more than once in the run; only then can the run contain internal
# duplicates. A run already known to be entirely a duplicate is shuffled without its text.
RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "family": pa.int64(),
        "recurs": pa.bool_(),
        "text": pa.binary(),
    }
)
PACKED_RUNS_SCHEMA = "bucket int, headers binary, texts binary"

# Size of the compression dictionary, and limits on its training sample.
DICTIONARY_BYTES = 2**17
EXCERPT_BYTES = 2**10
MAX_EXCERPTS = 2**12
NO_DICTIONARY = b""

# The high 32 bits of the family hash select the bucket; the low 32 are enough to distinguish families within it.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("family", "<u4"),
        ("recurs", "?"),
        ("has_id", "?"),
        ("text_bytes", "<i4"),
    ]
)


def train_dictionary(sample: DataFrame) -> bytes:
    """Train a compression dictionary on an excerpt of each ``text``. Return `NO_DICTIONARY` given too little data.

    The choice of dictionary affects only the compressed size, not the unpacked runs.
    """
    text = col("text").cast("binary")
    middle = substring(
        text,
        greatest(shiftright(length(text) - EXCERPT_BYTES, 1), lit(1)),
        EXCERPT_BYTES,
    )
    excerpts = [
        bytes(excerpt)
        for (excerpt,) in sample.where(length(text) > 0)
        .select(middle)
        .take(MAX_EXCERPTS)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, excerpts, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return NO_DICTIONARY


def _compress_frames(
    payloads: Iterable[bytes], dictionary: bytes = NO_DICTIONARY
) -> pa.Array:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    return pa.array(map(compressor.compress, payloads), pa.binary())


def pack(runs: pa.RecordBatch, bucket_count: int, dictionary: bytes) -> Columns:
    """Serialize runs into one parcel per non-empty bucket. Runs without text need no co-location, so they are salted."""
    families = runs["family"].to_numpy()
    salts = runs["doc_id"].fill_null(0).to_numpy() ^ runs["text_hash"].to_numpy()
    partition_keys = np.where(
        runs["text"].is_valid(),
        families,
        hash_integers(salts ^ families).view(np.int64),
    )
    buckets = (partition_keys >> 32) % bucket_count
    order = np.argsort(buckets, kind="stable")
    runs, buckets = runs.take(order), buckets[order]

    data, text_offsets = flatten(runs["text"])
    fields = (
        runs["doc_id"].fill_null(0),
        *runs.columns[1:-1],
        runs["doc_id"].is_valid(),
        np.diff(text_offsets),
    )
    headers = (
        np.asarray(np.rec.fromarrays(fields, _HEADER_DTYPE))
        .view(np.uint8)
        .reshape(-1, _HEADER_DTYPE.itemsize)
    )
    bucket_offsets = np.flatnonzero(np.append(run_start_mask(buckets), True))
    return {
        "bucket": buckets[bucket_offsets[:-1]],
        "headers": _compress_frames(
            headers[start:end].T.tobytes()
            for start, end in pairwise(bucket_offsets.tolist())
        ),
        "texts": _compress_frames(
            (
                data[start:end]
                for start, end in pairwise(text_offsets[bucket_offsets].tolist())
            ),
            dictionary,
        ),
    }


def _decode_runs(header_bytes: bytearray, data: bytearray) -> pa.RecordBatch:
    headers = np.frombuffer(header_bytes, _HEADER_DTYPE)
    columns = {
        name: np.ascontiguousarray(headers[name]) for name in RUN_SCHEMA.names[:-1]
    }
    texts = unflatten(
        np.frombuffer(data, np.uint8), sizes_to_offsets(headers["text_bytes"])
    )
    columns["doc_id"] = pa.array(columns["doc_id"], mask=~headers["has_id"])
    return pa.record_batch(
        columns | {"text": pc.if_else(headers["text_bytes"] > 0, texts, None)}
    ).cast(RUN_SCHEMA)


def unpack(
    parcels: Iterable[tuple[bytes, bytes]], limit: int, dictionary: bytes
) -> Batches:
    """Deserialize (headers, texts) frame pairs into batches of runs of roughly ``limit`` bytes."""
    decompress_headers = zstandard.ZstdDecompressor().decompress
    decompress_texts = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    header_bytes, data = bytearray(), bytearray()
    for headers, texts in parcels:
        header_bytes += (
            np.frombuffer(decompress_headers(headers), np.uint8)
            .reshape(_HEADER_DTYPE.itemsize, -1)
            .T.tobytes()
        )
        data += decompress_texts(texts)
        if len(header_bytes) + len(data) >= limit:
            yield _decode_runs(header_bytes, data)
            header_bytes, data = bytearray(), bytearray()
    if header_bytes:
        yield _decode_runs(header_bytes, data)


def group_by_bucket(batches: Batches) -> Iterator[Iterator[tuple[bytes, bytes]]]:
    """Yield an iterator of parcels for each bucket. The input rows must be sorted by bucket."""
    rows = (row for batch in batches for row in zip(*map(np.asarray, batch.columns)))
    return ((row[1:] for row in bucket) for _, bucket in groupby(rows, itemgetter(0)))
