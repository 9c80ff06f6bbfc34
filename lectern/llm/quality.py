"""Document quality scoring with a conditional random field (CRF) over the lines of each text.

Labels are document-level, so each line inherits its document's label. During training, every third sample
is appended to the previous one so that the CRF sees transitions between high- and low-quality text.
"""

import operator
import string
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, pmod, xxhash64

from lectern.llm.arrays import positions_in_sequences
from lectern.llm.crf import LinearChainCRF, fit_crf
from lectern.llm.runtime import Batches, map_arrow_batches, apply_arrow_udf
from lectern.llm.text import iter_word_chunks, encode_utf8

TRAINING_DOCUMENTS, STRETCH_LINES = 5000, 32
L2_PENALTY = 1.0

# Byte classes whose fraction of a line is used as a feature. Non-ASCII letters count as lowercase.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|/\\<>[]{}=_",
    "#$%&*+@^~`",
    " \t",
)
_BYTE_CLASS_TABLE = bytes(
    sum(n for n, byte_class in enumerate(BYTE_CLASSES, 1) if chr(code) in byte_class)
    for code in range(256)
)


def _count_line_stats(line: bytes) -> list[int]:
    n_words = n_distinct = n_adjacent_repeats = 0
    for words in iter_word_chunks(line):
        n_words += len(words)
        n_distinct += len(set(words))
        n_adjacent_repeats += sum(map(operator.eq, words, words[1:]))
    class_counts = map(
        line.translate(_BYTE_CLASS_TABLE).count, range(1, len(BYTE_CLASSES) + 1)
    )
    return [
        len(line),
        n_words,
        n_distinct,
        n_adjacent_repeats,
        line[:1].islower(),
        line.endswith(b"."),
        *class_counts,
    ]


def _build_line_counts(data: bytes) -> np.ndarray:
    """Return one row per line with its frequency in the text and its byte, word and byte class counts."""
    lines = [line.strip() for line in data.split(b"\n")]
    line_freqs = Counter(lines)
    rows = ([line_freqs[line], *_count_line_stats(line)] for line in lines)
    return np.fromiter(rows, np.dtype((np.int32, len(BYTE_CLASSES) + 7)), len(lines))


def _compute_line_features(counts: np.ndarray) -> np.ndarray:
    """Compute per-line features, scaled to roughly [0, 1]."""
    (
        line_freqs,
        n_bytes,
        n_words,
        n_distinct,
        n_adjacent_repeats,
        starts_lower,
        ends_sentence,
        *class_counts,
    ) = counts.T
    per_byte = 1 / np.maximum(n_bytes, 1)
    per_word = 1 / np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.log1p(n_bytes) / 6,
            n_bytes == 0,
            np.log1p(n_bytes * per_word) / 3,
            (n_words - n_distinct) * per_word,
            n_adjacent_repeats * per_word,
            n_distinct * per_word * np.log1p(n_words) / 4,
            (1 - 1 / line_freqs) * (n_bytes > 0),
            starts_lower,
            ends_sentence,
            *(np.sqrt(class_count * per_byte) for class_count in class_counts),
        ]
    )


def _features(
    counts: np.ndarray, is_first: np.ndarray, line_idx: np.ndarray
) -> np.ndarray:
    """Build features for `line_idx`: bias, boundary flags, line features, length interactions and neighbours."""
    next_idx = (line_idx + 1) % max(len(counts), 1)
    features = _compute_line_features(counts[line_idx])
    prev_features = np.where(
        is_first[line_idx, None], features, _compute_line_features(counts[line_idx - 1])
    )
    next_features = np.where(
        is_first[next_idx, None], features, _compute_line_features(counts[next_idx])
    )
    return np.column_stack(
        [
            np.ones(len(line_idx)),
            is_first[line_idx],
            is_first[next_idx],
            features,
            features * features[:, :1],
            prev_features,
            next_features,
        ]
    )


def _build_training_chunks(data: bytes) -> list[bytes]:
    counts = _build_line_counts(data)
    return [
        counts[start : start + STRETCH_LINES].tobytes()
        for start in range(0, len(counts), STRETCH_LINES)
    ]


def fit_quality_model(
    examples: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> LinearChainCRF:
    """Fit the CRF on rows of `text` and `label`, where true marks a high-quality document.

    Training uses a hash-based sample of about `max_documents` distinct texts, split into chunks of
    `STRETCH_LINES` lines. At most `2 * max_documents` chunks are collected to the driver, as count arrays.
    With no examples, the model assigns every line a probability of 0.5.
    """
    labelled = examples.select(encode_utf8(col("text")).alias("data"), "label").filter(
        isnotnull("label")
    )
    sampled_docs = labelled.filter(
        pmod(xxhash64("data"), lit(max(labelled.count(), 1))) < max_documents
    )
    chunks = explode(
        apply_arrow_udf(_build_training_chunks, "array<binary>", col("data"))
    ).alias("counts")
    distinct_chunks = sampled_docs.select(chunks, "label").distinct()
    sample = (
        distinct_chunks.orderBy(xxhash64("counts"), "label")
        .limit(2 * max_documents)
        .collect()
    )

    row_bytes = _build_line_counts(b"").nbytes
    counts = np.frombuffer(b"".join(row.counts for row in sample), np.int32).reshape(
        -1, row_bytes // 4
    )
    sizes = np.array([len(row.counts) // row_bytes for row in sample], int)
    labels = np.repeat([float(row.label) for row in sample], sizes)
    chain_sizes = np.bincount(np.repeat(np.arange(len(sample)) * 2 // 3, sizes))
    features = _features(
        counts, positions_in_sequences(chain_sizes) == 0, np.arange(len(counts))
    )
    return fit_crf(features, labels, chain_sizes, L2_PENALTY)


def _score_batches(batches: Batches, field: LinearChainCRF) -> Batches:
    for batch in filter(len, batches):
        counts_per_doc = list(map(_build_line_counts, batch["data"].to_pylist()))
        sizes, counts = np.array(list(map(len, counts_per_doc))), np.concatenate(
            counts_per_doc
        )
        is_first = positions_in_sequences(sizes) == 0
        index_chunks = np.array_split(np.arange(len(counts)), len(counts) // 20_000 + 1)
        emissions = np.concatenate(
            [
                _features(counts, is_first, line_idx) @ field.weights
                for line_idx in index_chunks
            ]
        )
        probs = field.marginals(emissions, sizes)
        starts = np.flatnonzero(is_first)
        n_bytes = counts[:, 1]
        scores = np.add.reduceat(probs * n_bytes, starts) / np.maximum(
            np.add.reduceat(n_bytes, starts), 1
        )
        line_scores = pa.ListArray.from_arrays(
            np.append(starts, len(probs)), probs.astype(np.float32)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores.clip(0, 1),
                "line_scores": line_scores,
            }
        )


def score_quality(docs: DataFrame, field: LinearChainCRF) -> DataFrame:
    """Return each row's `doc_id`, per-line quality probabilities as `line_scores`, and their mean as `score`.

    The mean is weighted by line length, so null, empty or blank text scores 0. Each row is scored
    independently on its text, regardless of its id. Empty input produces no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"), encode_utf8(col("text")).alias("data")
    )
    return map_arrow_batches(
        texts,
        partial(_score_batches, field=field),
        "doc_id long, score double, line_scores array<float>",
    )
