"""Test obfuscated term matching and lexicon training. All insults are synthetic test data."""

import pytest
from pyspark.sql.functions import avg, expr

from lectern.llm import queries
from lectern.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    fold,
    score_toxicity,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import assert_same_rows, create_df

EXAMPLE_SCHEMA = "text string, label boolean"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, m0r0n and $tup!d l05er", ["idiot", "moron", "stupid", "loser"]),
        (
            "\u0456d\u0456\u043et ｍｏｒｏｎ sc\u200bum “trash”",
            ["idiot", "moron", "scum", "trash"],
        ),
        ("idiot$$$ | moron### c1own", ["idiot", "moron", "ciown"]),
        ("oxymoron, closer, Scunthorpe, 10101", []),
        ("Put it in the trash-can, you trash.", ["trash"]),
        ("piece of\nshit", ["piece of shit"]),
        ("idiot idiot", ["idiot", "idiot"]),
    ],
)
def test_matches_whole_normalized_words_and_skips_exceptions(text, terms):
    assert [term for term, _ in Lexicon().find(fold(text))] == terms


def test_same_insults_score_lower_in_longer_text(spark):
    rows = [(n, f"{generate_text(n, n)} idiot moron") for n in (10, 300, 5000)]
    scores = [
        row.score
        for row in score_toxicity(documents(spark, rows), Lexicon())
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        1 > scores[0] > scores[1] > scores[2] > 0
        and scores[0] > TOXICITY_THRESHOLD > scores[2]
    )


def test_learns_new_terms_without_overfitting_to_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 40)} grobnik {generate_text(-n, 40)} zlurp"
        for n in range(1000, 1040)
    ]
    duplicates = [f"a harmless bystander {toxic_texts[0]}"] * 50
    examples = [(text, True) for text in toxic_texts + duplicates] + [
        (generate_text(n, 80), False) for n in range(400)
    ]
    lexicon = fit_lexicon(
        create_df(
            spark,
            EXAMPLE_SCHEMA,
            examples + [(None, True), (None, False), ("grobnik", None)],
        )
    )
    assert {word for word, weight in lexicon.learned.items() if weight > 0.9} == {
        "grobnik",
        "zlurp",
    }

    rows = [
        (1, f"Gr0bnik {generate_text(7000, 60)} ZLURP!"),
        (2, f"A harmless bystander. {generate_text(7001, 60)}"),
    ]
    assert [
        row.doc_id for row in drop_toxic(documents(spark, rows), lexicon).collect()
    ] == [2]


def test_learns_stem_from_word_forms_seen_once(spark):
    toxic_examples = [
        (f"{generate_text(n, 40)} grobnik{letter}x {generate_text(-n, 9)}", True)
        for n, letter in enumerate("abcdefghijk", 1000)
    ]
    lexicon = fit_lexicon(
        create_df(
            spark,
            EXAMPLE_SCHEMA,
            toxic_examples + [(generate_text(n, 80), False) for n in range(100)],
        )
    )
    assert dict(lexicon.find(fold("Grobnikova, agrobnik"))) == {
        "grobnik*": pytest.approx(1, abs=0.1)
    }


def test_drop_toxic_preserves_edge_case_documents_and_columns(spark):
    rows = make_edge_case_documents(long_words=200_000) + [
        (1, "1" * 200_000),
        (2, "$" * 200_000),
    ]
    filtered_df = drop_toxic(
        documents(
            spark, rows + [(906, "stupid, stupid idiot"), (None, "worthless scum")]
        ),
        Lexicon(),
    )
    assert_same_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in rows])


def test_held_out_recall_meets_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = dict(
        predictions_df.groupBy("toxic")
        .agg(avg(expr("int(predicted = toxic)")))
        .collect()
    )
    assert recalls[0] >= 0.99 and recalls[1] >= 0.9


def test_empty_tables(spark):
    assert fit_lexicon(create_df(spark, EXAMPLE_SCHEMA)) == Lexicon()
    assert fit_lexicon(create_df(spark, EXAMPLE_SCHEMA, [("fine", False)])) == Lexicon()
    assert score_toxicity(documents(spark), Lexicon()).isEmpty()
