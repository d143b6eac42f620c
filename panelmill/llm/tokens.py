"""Encode text to token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. If the tokenizer never looks across a word boundary, texts are split at those
boundaries and only segments missing from the worker's cache are encoded. The ids match those from encoding whole texts.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelmill.llm.arrays import slices_by_size
from panelmill.llm.texts import flatten, unflatten

# Tables store the token ids of a document or sequence as a single binary value with this dtype.
ID_TYPE = np.dtype("<u4")
# Size limits for the text per encoding batch, the text per tokenizer call, and the per-worker cache.
ENCODING_BYTES = 4 * 2**20
CALL_BYTES = 2**17
MEMO_BYTES = 64 * 2**20

# Split pattern for word-level vocabularies: contractions, letters, single digits and other non-whitespace runs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that split at every `word_end_mask` boundary, and steps that never operate across one.
SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_MEMO_SCHEMA = pa.schema(
    {"piece": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
)


def word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word boundaries in UTF-8 bytes.

    A boundary is a space or newline after a visible character, or a comma or period after an ASCII letter.
    """
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = data[:-1] > 0x20
    # All non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    after_visible[2:] &= data[:-2] != 0xC2
    after_visible[3:] &= data[:-3] - 0xE1 > 2
    is_word_end = after_visible & ((data == ord(" ")) | (data == ord("\n")))
    is_word_end[1:] |= ((data[:-1] | 0x20) - ord("a") < 26) & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_word_end


def _get_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _matches_any(step: dict, patterns: list[dict]) -> bool:
    return any(
        all(step.get(key) == value for key, value in pattern.items())
        for pattern in patterns
    )


def _supports_wordwise_encoding(definition: dict) -> bool:
    pre_tokenizers = _get_steps(definition["pre_tokenizer"], "pretokenizers")
    other_steps = (
        _get_steps(definition["normalizer"], "normalizers") + pre_tokenizers[1:]
    )
    cross_boundary_tokens = [
        token
        for token in definition["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n,.")
    ]
    splits_first = bool(pre_tokenizers) and _matches_any(
        pre_tokenizers[0], SPLITTING_STEPS
    )
    return (
        splits_first
        and all(_matches_any(step, LOCAL_STEPS) for step in other_steps)
        and not cross_boundary_tokens
    )


class Encoder:
    """Encodes documents without special tokens, truncation or padding, and appends ``end_id`` to each.

    The vocabulary file is read only on construction. Broadcast the encoder so that each Python worker reuses one
    instance for the whole job. Invalid UTF-8 bytes are decoded as replacement characters.
    """

    def __init__(self, vocabulary_file: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(vocabulary_file).read_text("utf-8")
        self._by_word = _supports_wordwise_encoding(json.loads(self._definition))
        self._memo = _MEMO_SCHEMA.empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core; Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_bytes(self) -> int:
        """The number of bytes needed to store the largest token id."""
        return (
            max(1, self.end_id, *self._tokenizer.get_vocab().values()).bit_length() + 7
        ) // 8

    def _encode_anew(self, segments: pa.Array) -> pa.Table:
        tables = [_MEMO_SCHEMA.empty_table()]
        for rows in slices_by_size(pc.binary_length(segments).to_numpy(), CALL_BYTES):
            strings = [
                segment.decode(errors="replace")
                for segment in np.asarray(segments[rows])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            tables.append(
                pa.table(
                    [segments[rows], [encoding.ids for encoding in encodings]],
                    schema=_MEMO_SCHEMA,
                )
            )
        return pa.concat_tables(tables).combine_chunks()

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = _MEMO_SCHEMA.empty_table()
        positions = pc.index_in(self._memo["piece"], unique_segments)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_segments)), hit_indices)
        new_entries = self._encode_anew(unique_segments.take(miss_indices))
        ids = pa.concat_tables([self._memo.filter(positions.is_valid()), new_entries])[
            "ids"
        ].combine_chunks()
        self._memo = pa.concat_tables([self._memo, new_entries])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null or empty text yields only ``end_id``."""
        data, text_offsets = flatten(texts)
        is_boundary = np.append(word_end_mask(data) & self._by_word, True)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = unflatten(data, segment_offsets).dictionary_encode()
        encoded = self._ids_of(segments.dictionary).take(segments.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], self.end_id)
        return ids.astype(ID_TYPE, copy=False), token_offsets + np.arange(
            len(token_offsets)
        )
