"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages except
the last return documents with the same column names and types. See the operators' docstrings for how
null text, duplicate ids and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lectern.llm.corpus import Corpus
from lectern.llm.decontamination import drop_contaminated
from lectern.llm.queries import (
    DECISION_THRESHOLD,
    train_toxicity_lexicon,
    build_packing_manifest,
    build_training_sequences,
)
from lectern.llm.repeats import remove_repeats
from lectern.llm.simhash import drop_near_duplicates
from lectern.llm.toxicity import drop_toxic
from lectern.session import build_session, interim_tables, materialize
from lectern.sources.files import Location


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity lexicon on the labelled subset of `docs` and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity_lexicon(docs, Corpus(spark, sf_dir).labels),
        DECISION_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 100 bytes or more and recompute `n_chars`. No rows are dropped."""
    deduplicated = remove_repeats(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(deduplicated.schema["n_chars"].dataType)
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each result to shared storage."""
    *cleaning_stages, last_stage = (stage for _, stage in STAGES)
    docs = Corpus(spark, sf_dir).documents
    with interim_tables(spark) as store:
        for stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def _build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return build_training_sequences(docs)


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each cleaning stage's result to `output_dir/<stage>` and the token ids to `output_dir/sequences`.

    Completed stages are read back instead of recomputed, so an interrupted job can resume. Use a new
    `output_dir` for different input. Nothing is overwritten: a partially written stage raises an error.
    """
    df = Corpus(spark, sf_dir).documents
    for name, stage in [*STAGES[:-1], ("sequences", _build_sequences)]:
        stage_dir = f"{output_dir}/{name}"
        if not Location(spark, f"{stage_dir}/_SUCCESS").exists():
            stage(spark, df, sf_dir).write.parquet(stage_dir)
        df = spark.read.parquet(stage_dir)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write its training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    options = parser.parse_args()
    export(build_session(), options.corpus, options.output)


if __name__ == "__main__":
    main()
