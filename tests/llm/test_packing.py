"""Test that sequence packing includes every token exactly once and limits padding."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lectern.llm import queries, tokens
from lectern.llm.packing import assemble_sequences, pack_pieces
from lectern.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_packs,
    plan_packs_with_splits,
)
from lectern.llm.tokens import tokenize_into_pieces
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.rows import assert_same_rows

FRAGMENTS = [
    *" \n\t\r.,'sa1é\u00a0\u0085\u2003😀<",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(tokenizer_file, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    tokenizer_json = tokenizer_file.with_name(name).read_text()
    encoder = tokens._CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


def test_integer_partitions_respects_max_parts():
    assert sorted(integer_partitions(5, 3)) == [
        (2, 2, 1),
        (3, 1, 1),
        (3, 2),
        (4, 1),
        (5,),
    ]


@pytest.mark.parametrize("shape", [(12, 5), (6, 30)])
@pytest.mark.parametrize("seed", range(5))
def test_nnls_satisfies_kkt_conditions(shape, seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random(shape)
    target = rng.normal(1, 1, shape[0])
    solution = non_negative_least_squares(matrix, target)
    gradient = (matrix @ solution - target) @ matrix
    assert (
        solution.min() >= 0
        and gradient.min() > -1e-7
        and np.abs(gradient[solution > 0]).max(initial=0) < 1e-7
    )


def test_solver_finds_exact_packing_where_greedy_fails():
    packs = plan_packs({10: 10**9, 7: 2 * 10**9}, window=24)
    assert packs == [((10, 7, 7), 10**9)]


@settings(deadline=None)
@given(
    st.integers(1, 90).flatmap(
        lambda n: st.tuples(
            st.just(n), st.dictionaries(st.integers(1, n), st.integers(0, 10**6))
        )
    )
)
def test_plan_preserves_histogram_counts(case):
    window, histogram = case
    planned = Counter()
    for lengths, count in plan_packs(histogram, window, n_classes=16):
        assert count > 0 and 0 < sum(lengths) <= window
        planned.update({length: n * count for length, n in Counter(lengths).items()})
    assert planned == +Counter(histogram)


@settings(deadline=None)
@given(
    st.integers(1, 60).flatmap(
        lambda n: st.tuples(
            st.just(n), st.dictionaries(st.integers(1, n), st.integers(0, 10**6))
        )
    ),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_splitting_bounds_padding_for_any_histogram(case, max_padding):
    window, histogram = case
    splits, packs = plan_packs_with_splits(histogram, window, max_padding=max_padding)
    unassigned = Counter()
    for length, count in histogram.items():
        parts = splits.get(length, [length])
        assert sum(parts) == length and min(parts) > 0
        for part in parts:
            unassigned[part] += count
    for lengths, count in packs:
        for length in lengths:
            unassigned[length] -= count
    assert not any(unassigned.values())
    n_tokens = sum(length * count for length, count in histogram.items())
    assert (sum(pack.count for pack in packs) - 1) * window * (
        1 - max_padding
    ) <= n_tokens


def test_splits_only_lengths_that_pack_inefficiently():
    splits, _ = plan_packs_with_splits(
        {2048: 500, 1100: 10**6, 1536: 100, 512: 100}, 2048
    )
    assert splits == {1100: [1024, 76]}


def test_splits_duplicates_just_over_half_window_without_token_loss(
    spark, tokenizer_file, ids_of
):
    duplicate_text = generate_text(1, 390)
    assert 1024 < len(ids_of(duplicate_text)) < 1400
    rows = [(n, duplicate_text) for n in range(100)] + [
        (n, generate_text(n, n % 40)) for n in range(100, 300)
    ]
    docs = documents(spark, rows)
    pieces = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, 2048, 1), 2048
    ).collect()
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * (len(lengths) - 1)

    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(reassembled[piece.doc_id]),
            len(piece.ids),
        )
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {doc_id: ids_of(text).tobytes() for doc_id, text in rows}
    assert_same_rows(
        queries.build_packing_manifest(docs).drop("sequence_id", "offset"),
        [
            (p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens)
            for p in pieces
        ],
    )


def test_edge_case_documents_round_trip(spark, tokenizer_file, ids_of):
    window = 128
    rows = make_edge_case_documents() + [
        (n, generate_text(n, n % 70)) for n in range(200)
    ]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer_file, window, 1), window
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, window, 7).collect()
    }
    assert max(sequence_lengths(pieces)) <= window

    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length],
        )
        for p in pieces
    ]
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for doc_id, ids in encoded
            for start in range(0, len(ids), window)
        ],
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (window - row.n_tokens)
        )


def test_report_covers_corpus_with_low_padding(spark, corpus, corpus_texts, ids_of):
    pieces = queries.packed_pieces(spark, corpus.folder).collect()
    expected = [
        (
            doc_id,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(piece.tobytes()),
            len(ids),
        )
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in corpus_texts)
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_manifest(documents(spark)).isEmpty()
