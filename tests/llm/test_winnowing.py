"""Verify winnowing against a brute-force reference and check its match guarantee."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lectern.llm.rolling import POSITION_MASK, hash_kgrams, window_minima
from lectern.llm.winnowing import (
    GRAM,
    WINDOW,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
    winnow,
)
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.rows import assert_same_rows, create_df


def brute_force_winnowing(
    data: bytes, k: int, window: int
) -> tuple[list[int], list[int]]:
    if not data:
        return [], []
    hashes = hash_kgrams(np.frombuffer(data, np.uint8), min(k, len(data)))
    ranks = (hashes | POSITION_MASK).tolist()
    windows = (
        range(len(ranks))[start : start + window]
        for start in range(max(len(ranks) - window + 1, 1))
    )
    positions = sorted(
        {min(reversed(indices), key=ranks.__getitem__) for indices in windows}
    )
    return hashes.view(np.int64)[positions].tolist(), positions


@given(st.binary(min_size=20, max_size=60), st.integers(1, 20))
def test_kgram_hash_depends_only_on_its_bytes(data, k):
    kgrams = [data[start : start + k] for start in range(len(data) - k + 1)]
    expected = [
        hash_kgrams(np.frombuffer(kgram, np.uint8), k).item() for kgram in kgrams
    ]
    assert hash_kgrams(np.frombuffer(data, np.uint8), k).tolist() == expected and len(
        set(expected)
    ) == len(set(kgrams))


@given(st.text("ab", min_size=15, max_size=80), st.integers(1, 5), st.integers(1, 10))
def test_selects_rightmost_minimum_hash_per_window(text, k, window):
    hashes, positions, _ = window_minima(text.encode(), k, window)
    assert (hashes.tolist(), positions.tolist()) == brute_force_winnowing(
        text.encode(), k, window
    )


def test_edge_case_documents_match_brute_force(spark):
    rows = make_edge_case_documents() + [
        (1, "short"),
        (2, "between a gram and a window"),
    ]
    expected = [
        (doc_id, *brute_force_winnowing((text or "").encode(), GRAM, WINDOW))
        for doc_id, text in rows
    ]
    assert_same_rows(fingerprint_documents(documents(spark, rows)), expected)


def test_locates_shared_passage_at_guarantee_threshold(spark):
    passages = [
        generate_text(n, 30).encode("ascii", "ignore").decode()[: GRAM + WINDOW - 1]
        for n in range(200)
    ]
    pairs = [
        (n, "<" * n + passage + ">" * 50, f"[{passage}]")
        for n, passage in enumerate(passages)
    ]
    positions_col = shared_positions(winnow(col("a")), winnow(col("b")))
    matches_df = create_df(spark, "start int, a string, b string", pairs).select(
        "start", positions_col
    )
    for start, positions in matches_df.collect():
        assert positions and all(
            start <= position < start + WINDOW for position in positions
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 1000) for seed in range(3))
    pairs_df = create_df(
        spark,
        "a string, b string",
        [(a, a), (a + b, a + c), (a, b), (None, ""), (a, None)],
    )
    similarities = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(winnow(col("a")), winnow(col("b")))
        ).collect()
    ]
    assert similarities == pytest.approx([1, 1 / 3, 0, 1, 0], abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark)).isEmpty()
