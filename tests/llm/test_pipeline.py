"""Test each pipeline stage against known bad documents. All text, including insults, is synthetic."""

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from lectern.session import materialize
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, create_df

PASSAGE = generate_text(501, 60)
QUESTION = generate_text(502, 25)
CLEAN_DOCUMENTS = {n: generate_text(n, 150) for n in range(30)} | {
    30: f"{generate_text(30, 200)}\n{PASSAGE}"
}
BAD_DOCUMENTS = {
    100: f"You stupid, worthless idiot. {generate_text(100, 40)}",
    101: CLEAN_DOCUMENTS[1],
    102: CLEAN_DOCUMENTS[2].replace("\n", "  ").replace("B", "b"),
    103: f"{PASSAGE} {generate_text(103, 200)}",
    104: f"{generate_text(104, 100)} {QUESTION}",
}


def write_corpus(spark, folder, rows) -> str:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": create_df(
            spark,
            schema,
            [(n, text, None, "web", text and len(text) or 0) for n, text in rows],
        ),
        "labels": create_df(
            spark,
            "doc_id long, quality int, toxic int",
            [(n, 1, int(n == 100)) for n, _ in rows],
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, QUESTION)] if rows else []
        ),
    }
    for name, table in tables.items():
        with_conflicting_columns(table).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN_DOCUMENTS | BAD_DOCUMENTS).items(), *make_edge_case_documents()],
    )


@pytest.fixture(scope="module")
def results(spark, folder) -> list:
    """Return the input documents followed by the output of each stage."""
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], folder)))
    return tables


def test_stages_handle_bad_documents_and_preserve_clean_ones(results):
    texts = [
        {row.doc_id: row.text for row in table.collect()} for table in results[:-1]
    ]
    assert all(CLEAN_DOCUMENTS.items() <= stage_texts.items() for stage_texts in texts)
    assert [
        sorted(BAD_DOCUMENTS.keys() & stage_texts) for stage_texts in texts[1:]
    ] == [[101, 102, 103, 104], [103, 104], [103, 104], [103]]
    assert texts[3][103] == f" {generate_text(103, 200)}"


def test_stages_preserve_schema_and_update_n_chars(results):
    assert all(table.dtypes == results[0].dtypes for table in results[:-1])
    assert results[-2].filter("NOT n_chars <=> length(text)").isEmpty()


def test_run_packs_retained_documents(spark, folder, results):
    packed = corpus_pipeline.run(spark, folder)
    assert_same_rows(packed, results[-1])
    assert_same_rows(
        packed.filter("start = 0").select("doc_id"), results[-2].select("doc_id")
    )


def test_export_resumes_after_completed_stages(spark, folder, results, tmp_path):
    for (name, _), stage_df in zip(corpus_pipeline.STAGES[:3], results[1:]):
        stage_df.filter("doc_id IN (3, 4, 104)").write.parquet(str(tmp_path / name))
    sequences = corpus_pipeline.export(spark, folder, str(tmp_path)).collect()
    pieces = results[-1].filter("doc_id IN (3, 4)").collect()
    assert (
        sum(row.n_tokens for row in sequences)
        == sum(piece.length for piece in pieces)
        > 0
    )


def test_export_does_not_overwrite_partial_stage_output(spark, folder, tmp_path):
    (partial_output := tmp_path / corpus_pipeline.STAGES[0][0] / "_temporary").mkdir(
        parents=True
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.export(spark, folder, str(tmp_path))
    assert partial_output.exists()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
