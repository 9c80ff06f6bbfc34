"""Small corpora for operator tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "data",
    "start",
    "length",
    "words",
    "score",
    "label",
    "fingerprint",
    "spans",
    "host",
    "path",
    "rule",
    "layout",
    "n_rows",
    "_salt",
    "matches",
    "ids",
    "offset",
    "window",
    "odd.name",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words with varying line lengths."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na po ri sa tu ve zo ché ñu".split()
    words = []
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1][-1] == "\n" or words[-1].endswith(". ")
        suffix = (
            "."
            if i == n_words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        )
        words.append((word.capitalize() if starts_sentence else word) + suffix)
    return "".join(words)


def make_edge_case_documents(
    long_words: int = 20_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, long text, special characters, boundary IDs and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, generate_text(903, long_words)),
        (
            904,
            "İ ẞ ΣΑΣ K\u00a0x\u2028y \x00 😀 e\u0301 <|endoftext|> it's  two\n\nlines ",
        ),
        (905, "x" * 3000),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60)),
        (907, generate_text(907, 60)),
        (907, generate_text(908, 60) + " " + generate_text(907, 60)),
        (None, generate_text(906, 60)),
        (None, generate_text(909, 60)),
        (None, None),
        (-(2**63), generate_text(910, 40)),
        (2**63 - 1, generate_text(910, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable = ()) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def pages(spark: SparkSession, rows: Iterable = ()) -> DataFrame:
    return with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
