"""Shared helpers for text encoding, word splitting and document keys."""

import re
import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually
# because Java's regex engine checks a character list in a single lookup, but checks ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
CHUNK_BYTES = 1 << 20
DOCUMENT_KEY_SCHEMA = "document struct<id: long, digest: long>"

_SPACE = re.compile(rb"\s")
_WORD_BYTE_TABLE = bytes(
    code if re.match(WORD_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to valid UTF-8 that Python can decode, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def blank_non_words(data: bytes) -> bytes:
    """Lowercase ASCII letters and replace each byte not matched by `WORD_PATTERN` with a space."""
    return data.translate(_WORD_BYTE_TABLE)


def iter_word_chunks(data: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace, yielding words in chunks to limit memory use on long texts."""
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + CHUNK_BYTES)
        end = space.end() if space else len(data)
        yield data[start:end].split()
        start = end


def document_key() -> Column:
    """Build a composite key from `doc_id` and a hash of `text`.

    This distinguishes documents with null or repeated ids. Only duplicate rows share a key.
    """
    return struct(
        col("doc_id").cast("long").alias("id"),
        xxhash64(encode_utf8(col("text"))).alias("digest"),
    )


def document_sort_key(key: Column) -> Column:
    """Build a sort key that orders documents by id (nulls last), breaking ties by digest."""
    return struct(key["id"].isNull().alias("anonymous"), key.alias("document"))


def key_by_document(docs: DataFrame) -> DataFrame:
    """Add a `document` key and nest the input columns under `row` to avoid clashes with operator columns."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))
