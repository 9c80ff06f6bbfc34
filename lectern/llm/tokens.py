"""Tokenize documents and split the token ids into pieces that fit a training context window."""

import json
import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lectern.llm.arrays import get_bytes_and_offsets, positions_in_sequences
from lectern.llm.runtime import Batches, map_arrow_batches
from lectern.llm.text import text_or_empty

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 48 * 1024 * 1024
ENCODE_BATCH_SIZE = 2000


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_plain_byte_level_tokenizer(definition: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is the standard byte-level regex split."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" \n.,")
            for t in definition["added_tokens"]
        )
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at which the byte-level regex is guaranteed to split.

    Besides text boundaries, these fall between a printable character and a space or newline, and between
    a letter and `.` or `,`.
    """
    is_printable = (data > 0x20) & (data < 0x7F)
    is_printable[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_printable[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word in each process, without changing the output."""

    def __init__(self, definition: str):
        # Spark runs one task per core, so extra threads within a task would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_tokenizer(json.loads(definition))
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def _ask(self, texts: pa.Array) -> pa.Array:
        ids, sizes = [np.empty(0, ID_TYPE)], [0]
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = (
                texts.slice(start, ENCODE_BATCH_SIZE)
                .cast(pa.large_string())
                .to_pylist()
            )
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(pa.array(encoded, pa.list_(pa.uint32())).flatten().to_numpy())
            sizes += map(len, encoded)
        return _to_binary_array(
            np.cumsum(sizes) * ID_TYPE.itemsize, np.concatenate(ids).astype(ID_TYPE)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newer half.
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        encoded = pc.dictionary_encode(words)
        indices = pc.index_in(self._known["word"], encoded.dictionary)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        new_rows = pa.table(
            {
                "word": (uncached := encoded.dictionary.take(misses)),
                "ids": self._ask(uncached),
            }
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(indices.is_valid()).chunks,
                *new_rows["ids"].chunks,
            ]
        )
        self._known = pa.concat_tables([self._known, new_rows])
        return ids.take(np.argsort(np.concatenate((hits, misses)))).take(
            encoded.indices
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            data, text_offsets = get_bytes_and_offsets(texts)
            word_offsets = _word_bounds(data, text_offsets)
            ids, offsets = get_bytes_and_offsets(
                self._recall(_to_binary_array(word_offsets, data))
            )
            offsets = offsets[np.searchsorted(word_offsets, text_offsets)]
        else:
            ids, offsets = get_bytes_and_offsets(self._ask(texts))
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _tokenize_batches(
    batches: Batches, definition: str, window: int, end_id: int
) -> Batches:
    for batch in filter(len, batches):
        ids, offsets = _get_encoder(definition).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // window)
        row = np.repeat(np.arange(len(batch)), n_pieces)
        start = positions_in_sequences(n_pieces) * window
        length = np.minimum(doc_tokens[row] - start, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": start,
                "length": length,
                "ids": _to_binary_array(
                    np.append(0, np.cumsum(length)) * ID_TYPE.itemsize, ids
                ).cast(pa.binary()),
                "doc_tokens": doc_tokens[row],
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into full windows plus any remainder.

    Returns one row per piece: `doc_id`, its `start` and `length` in tokens, its `ids` as little-endian
    uint32 values, and the document's token count, `doc_tokens`. `tokenizer_file` is a `tokenizers`
    definition that must be readable on the driver; its contents are shipped with the tasks.

    Null or empty text yields only `end_id`. Rows are processed independently, regardless of `doc_id`.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return map_arrow_batches(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        partial(_tokenize_batches, definition=definition, window=window, end_id=end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )
