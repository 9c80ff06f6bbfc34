"""Report queries that run each corpus operator on a directory of tables, using production settings."""

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from lectern.llm.corpus import Corpus
from lectern.llm.decontamination import find_contamination
from lectern.llm.fitting import join_labels
from lectern.llm.licenses import scan_licenses
from lectern.llm.packing import assemble_sequences, pack_pieces
from lectern.llm.quality import fit_quality_model, score_quality
from lectern.llm.repeats import find_repeats
from lectern.llm.simhash import group_near_duplicates
from lectern.llm.style_tree import extract_main_text
from lectern.llm.tokens import tokenize_into_pieces
from lectern.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from lectern.llm.url_filter import UrlRule, classify_urls, host_has_spam_word

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
DECISION_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1


class HoldoutFold(NamedTuple):
    """A holdout set for model evaluation, selected by the CRC-32 of the document ID."""

    remainder: int
    modulus: int

    def held_out(self) -> Column:
        """Return whether a document is held out. False for a null ID, which cannot match a label either."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)

    def examples(self, docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
        return join_labels(docs, labels.filter(~self.held_out()), label_col)

    def report(self, scores: DataFrame) -> DataFrame:
        predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
        return scores.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


QUALITY_FOLD = HoldoutFold(2, 4)
TOXICITY_FOLD = HoldoutFold(1, 3)


def _format_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def train_toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit the toxicity lexicon on the labelled documents, excluding the holdout set."""
    return fit_lexicon(TOXICITY_FOLD.examples(docs, labels, "toxic"))


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence placement of each document piece, with a checksum instead of its token IDs.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    packed = pack_pieces(_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS, digest=crc32)
    return packed.withColumnRenamed("ids", "ids_crc32")


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack as in `build_packing_manifest`, but return each sequence's token IDs, padded with `END_ID`."""
    packed = pack_pieces(_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)
    return assemble_sequences(packed, SEQUENCE_TOKENS, END_ID)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, license labels and highest match confidence."""
    scans = scan_licenses(Corpus(spark, data_dir).documents)
    return scans.withColumn(
        "base", F.filter("detections", lambda match: match["kind"] == "base")
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _format_distinct_values(col("base.label")).alias("base_labels"),
        _format_distinct_values(col("detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block.

    Pages are unlabelled, so labels are derived from the URL rules and spam words in hostnames.
    """
    return classify_urls(
        Corpus(spark, data_dir).pages, host_has_spam_word(col("url")), URL_RULES
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats an earlier 100-byte window, with a digest of the rest."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the minimum document ID in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    groups = group_near_duplicates(Corpus(spark, data_dir).documents)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each page."""
    return extract_main_text(Corpus(spark, data_dir).pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding holdout labels from training."""
    corpus = Corpus(spark, data_dir)
    model = fit_quality_model(
        QUALITY_FOLD.examples(corpus.documents, corpus.labels, "quality")
    )
    return QUALITY_FOLD.report(score_quality(corpus.documents, model))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in a training sequence of up to 2,048 tokens."""
    return build_packing_manifest(Corpus(spark, data_dir).documents)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and summarise the matching items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_format_distinct_values(col("item_ids")), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a lexicon fitted without holdout labels."""
    corpus = Corpus(spark, data_dir)
    return TOXICITY_FOLD.report(
        score_toxicity(
            corpus.documents, train_toxicity_lexicon(corpus.documents, corpus.labels)
        )
    )
