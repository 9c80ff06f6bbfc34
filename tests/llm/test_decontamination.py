"""Test benchmark n-gram contamination detection against a brute-force reference."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from lectern.llm import queries
from lectern.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import assert_same_rows, create_df

ITEM_SCHEMA = "item_id long, text string"


def build_ngram_index(items, ngram_size):
    index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            index[tuple(words[start : start + ngram_size])].add(item_id)
    return index


def brute_force_contamination(rows, items):
    index = build_ngram_index(items, 10)
    lengths = set(map(len, index))
    for doc_id, text in rows:
        words = split_words(text)
        positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in index:
                    positions.update(range(start, start + length))
                    matched_ids |= index[ngram] - {None}
        yield doc_id, len(words), sorted(positions), sorted(matched_ids)


def test_edge_case_documents_and_items_match_brute_force(spark, no_broadcasts):
    long_item_words = split_words(generate_text(1, 40))
    ten_words = split_words(generate_text(2, 10))
    items = [
        (1, generate_text(1, 40)),
        (10, generate_text(2, 10)),
        (2, generate_text(2, 10)),
        (3, "Two words"),
        (4, "solo"),
        (5, None),
        (6, "?!"),
    ]
    items += [
        (None, "no id at all in here"),
        (7, "la " * 12),
        (7, "seven words make up this short item"),
        (8, generate_text(906, 60)),
    ]
    rows = make_edge_case_documents() + [
        (1, " ".join(long_item_words[:9] + ["break"] + long_item_words[9:25])),
        (2, "--".join(ten_words).replace("a", "A")),
        (3, " ".join(ten_words[1:])),
        (4, "two WORDS; solo. Two, solos, words"),
        (5, "la " * 9),
        (6, "la " * 500 + "no id at all in here"),
        (7, "x seven words make up this short item"),
        (8, "seven words make up this short"),
        (9, "É".join(ten_words)),
    ]
    actual = find_contamination(
        documents(spark, rows),
        with_conflicting_columns(create_df(spark, ITEM_SCHEMA, items)),
    )
    assert_same_rows(actual, brute_force_contamination(rows, items))


def test_skewed_passage_shared_by_multiple_items_matches_brute_force(
    spark, no_broadcasts, fixed_plans
):
    passage = generate_text(1, 12)
    items = [
        (1, passage),
        (2, f"{generate_text(2, 5)} {passage}"),
        (3, generate_text(3, 12)),
    ]
    rows = [
        (n, f"{generate_text(100 + n, n % 9)} {passage * (n % 3 == 0)}")
        for n in range(300)
    ]
    actual = find_contamination(
        documents(spark, rows), create_df(spark, ITEM_SCHEMA, items)
    )
    assert_same_rows(actual, brute_force_contamination(rows, items))


@pytest.mark.parametrize("min_containment", [0.6, 1.0])
def test_prefix_filter_preserves_partial_matches(spark, min_containment):
    rng = random.Random(0)
    items, rows = (
        [(n, " ".join(rng.choices("abc", k=rng.randint(5, size)))) for n in range(15)]
        for size in (9, 60)
    )
    expected = []
    for doc_id, text in rows:
        words, positions, matched_ids = tuple(split_words(text)), set(), set()
        for window, item_ids in build_ngram_index(items, 7).items():
            for start in range(len(words) - len(window) + 1):
                bigram_matches = [
                    window[n : n + 2] == words[start + n : start + n + 2]
                    for n in range(len(window) - 1)
                ]
                if sum(bigram_matches) >= math.ceil(
                    round(min_containment * len(bigram_matches), 9)
                ):
                    positions.update(range(start, start + len(window)))
                    matched_ids |= item_ids
        expected.append((doc_id, len(words), sorted(positions), sorted(matched_ids)))
    assert_same_rows(
        find_contamination(
            documents(spark, rows),
            create_df(spark, ITEM_SCHEMA, items),
            7,
            2,
            min_containment,
        ),
        expected,
    )


def test_report_matches_brute_force_on_corpus(spark, corpus, corpus_texts):
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force_contamination(
            corpus_texts, corpus.benchmark.collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.contamination_report(spark, corpus.folder), expected)


def test_only_contaminated_rows_are_dropped(spark):
    clean = [
        (1, "nothing here"),
        (2, None),
        (None, "clean"),
        (3, "twice"),
        (3, "twice"),
    ]
    docs = documents(spark, clean + [(1, "the Secret answer"), (None, "secret answer")])
    actual = drop_contaminated(
        docs, create_df(spark, ITEM_SCHEMA, [(1, "secret answer")])
    )
    assert_same_rows(actual, [(*row, *CONFLICTING_COLUMNS) for row in clean])


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark), create_df(spark, ITEM_SCHEMA, [(1, "a b")])
    ).isEmpty()
    assert_same_rows(
        find_contamination(
            documents(spark, [(1, "a b")]), create_df(spark, ITEM_SCHEMA)
        ),
        [(1, 2, [], [])],
    )
