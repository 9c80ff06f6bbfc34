"""Test exact CRF inference and text quality classification. The low-quality text is synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from lectern.llm import queries
from lectern.llm.crf import LinearChainCRF, negative_log_likelihood
from lectern.llm.fitting import join_labels
from lectern.llm.quality import fit_quality_model, score_quality
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.rows import assert_same_rows, to_multiset, create_df

EXAMPLE_SCHEMA = "text string, label boolean"


def generate_low_quality_text(seed: int) -> str:
    return generate_text(seed, 200).upper().replace(" ", "!! " if seed % 2 else " | ")


@pytest.fixture(scope="module")
def field(spark):
    examples = [(generate_text(n, 200), True) for n in range(60)] + [
        (generate_low_quality_text(n), False) for n in range(30)
    ]
    return fit_quality_model(
        create_df(
            spark, EXAMPLE_SCHEMA, examples + [(None, False), ("unlabelled", None)]
        )
    )


def test_marginals_and_loss_match_brute_force():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 1, 5, 2])
    coupling = 0.8
    features = rng.normal(size=(11, 2))
    weights = np.array([1.5, -0.7])
    labels = rng.integers(2, size=11)
    marginals, expected_loss = [], 0
    for emissions, true_labels in zip(
        *(
            np.split(values, np.cumsum(sizes)[:-1])
            for values in (features @ weights, labels)
        )
    ):
        paths = np.array(list(product([0, 1], repeat=len(emissions))))
        potentials = np.exp(
            paths @ emissions + coupling * (paths[:, 1:] == paths[:, :-1]).sum(axis=1)
        )
        marginals.extend(potentials @ paths / potentials.sum())
        expected_loss -= np.log(
            potentials[(paths == true_labels).all(axis=1)].item() / potentials.sum()
        )
    assert LinearChainCRF(weights, coupling).marginals(
        features @ weights, sizes
    ) == pytest.approx(marginals)

    params = np.append(weights, coupling)
    loss, gradient = negative_log_likelihood(params, features, labels, sizes)
    perturbed_losses = [
        negative_log_likelihood(params + 1e-6 * step, features, labels, sizes)[0]
        for step in np.eye(3)
    ]
    assert loss == pytest.approx(expected_loss) and gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, field):
    good = generate_text(500, 300)
    bad = generate_low_quality_text(501)
    (row,) = score_quality(documents(spark, [(1, f"{good}\n{bad}")]), field).collect()
    lengths = [len(line.encode()) for line in f"{good}\n{bad}".split("\n")]
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-5
    )
    assert row.score == pytest.approx(len(good) / len(good + bad), abs=0.1)


def test_scores_every_edge_case_document(spark, field):
    rows = make_edge_case_documents() + [(1, "\n" * 30_000)]
    scores = (
        score_quality(documents(spark, rows), field).select("doc_id", "score").collect()
    )
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (900, 901, 902, 1)] == [
        0,
        0,
        0,
        0,
    ] and dict(scores)[903] > 0.9


def test_per_class_recall_on_held_out_documents(spark, corpus):
    predictions = (
        queries.quality_scores(spark, corpus.folder)
        .filter("held_out")
        .join(corpus.labels, "doc_id")
    )
    recalls = (
        predictions.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)


def test_training_examples_exclude_held_out_and_null_labels(spark):
    docs = documents(spark, [(n, str(n)) for n in range(12)] + [(None, "no id")])
    labels = create_df(
        spark,
        "doc_id long, quality int",
        [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (5, 1), (77, 1)],
    )
    assert_same_rows(
        join_labels(docs, labels, "quality"), [("0", True), ("2", False), ("5", True)]
    )
    assert_same_rows(
        queries.QUALITY_FOLD.examples(docs, labels, "quality"),
        [("0", True), ("2", False)],
    )


def test_empty_tables(spark):
    untrained_model = fit_quality_model(create_df(spark, EXAMPLE_SCHEMA))
    assert (
        score_quality(documents(spark, [(1, "a\nb")]), untrained_model).first().score
        == 0.5
    )
    assert score_quality(documents(spark), untrained_model).isEmpty()
