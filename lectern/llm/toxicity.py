"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalised, deobfuscated text.

The lexicon is seeded from `toxic_terms` and learns additional words and stems from labelled documents.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from math import log
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    exp,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    log1p,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lectern.llm.fitting import minimise_lbfgs, sigmoid
from lectern.llm.runtime import Batches, map_arrow_batches, apply_arrow_udf, steps
from lectern.llm.text import blank_non_words, iter_word_chunks, text_or_empty
from lectern.llm.toxic_terms import (
    EXCEPTION_PHRASES,
    HOMOGLYPHS,
    SEED_TERMS,
    SUBSTITUTIONS,
)
from lectern.sources.schemas import BIGINT, BOOLEAN, STRING, columns

TOXICITY_THRESHOLD = 0.7
MAX_LEARNED_TERMS = 50_000
# Priors: the number of toxic words, and the probability that a document containing one is toxic.
EXPECTED_TERMS, TERM_PRECISION = 200, 0.9
MIN_TERM_WEIGHT = 0.2
# Inflected forms are too rare to learn individually, so their counts are also aggregated by prefix.
STEM_LENGTHS = range(4, 9)
# Added to the word count so that a single match cannot dominate a short text.
SMOOTHING_WORDS = 20

_WORD_COUNTS_SCHEMA = columns(
    word=STRING, trial=BOOLEAN, context=BIGINT, n_clean=BIGINT
)
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_SEPARATORS = [
    chr(code)
    for code in range(0x80, 0x3040)
    if unicodedata.category(chr(code))[0] in "PSZ"
]
_NORMALISATION_TABLE = str.maketrans(
    dict.fromkeys([*_SEPARATORS, *map(chr, range(0x1F300, 0x1FB00)), "\ufe0f"], " ")
    | dict.fromkeys(_INVISIBLE, "")
    | {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)
_NON_LATIN = re.compile("[^\x00-\x7f\xdf-\xf6\xf8-\xff]+")
_LEETSPEAK_TABLE = str.maketrans(SUBSTITUTIONS)
# Matches digits adjacent to a letter, @ or $ before a letter, and ! inside a word.
_LEETSPEAK_PATTERN = re.compile(
    r"[0-9@$!](?:(?<=[a-z][0-9])[0-9]*|(?<=[a-z]!)(?=[a-z0-9])|(?<![0-9@$][0-9@$])(?<!!)[0-9@$]*(?=[a-z]))"
)


def fold(text: str) -> str:
    """Normalise case, homoglyphs and leetspeak, leaving a single space on each side of every word."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).lower()
        text = _NON_LATIN.sub(
            lambda match: match[0].translate(_NORMALISATION_TABLE), text
        )
    text = _LEETSPEAK_PATTERN.sub(
        lambda match: match[0].translate(_LEETSPEAK_TABLE), text.lower()
    )
    chunks = filter(None, iter_word_chunks(blank_non_words(text.encode())))
    return b" ".join([b"", *map(b" ".join, chunks), b""]).decode()


def _spelling_variants(phrase: str) -> set[str]:
    """Return the normalised phrase and the variant that results when `1` is substituted for `l`."""
    return {normalised := fold(phrase), normalised.replace("l", "i")}


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the logistic regression `coefficients` used to score matches.

    The `learned` terms are normalised words, or stems such as `idiot*` that match by prefix.
    """

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    learned: Mapping[str, float] = field(default_factory=dict)
    coefficients: Sequence[float] = (-4.5, 4.0, 2.0)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        weights = {
            f" {term} ".removesuffix("* "): weight
            for term, weight in self.learned.items()
        }
        weights |= {
            spelling: weight
            for term, weight in self.terms.items()
            for spelling in _spelling_variants(term)
        }
        weights |= dict.fromkeys(map(fold, self.exceptions), 0.0)
        automaton = ahocorasick.Automaton()
        for phrase, weight in weights.items():
            automaton.add_word(
                phrase,
                (len(phrase), phrase.strip() + "*" * (phrase[-1] != " "), weight),
            )
        automaton.make_automaton()
        return automaton

    def find(self, normalised: str) -> Iterator[tuple[str, float]]:
        """Yield `(term, weight)` matches in normalised text, skipping any inside a longer term or exception."""
        matches = self._automaton.iter(normalised) if len(self._automaton) else ()
        max_end = -1
        for _, neg_end, term, weight in sorted(
            (end - size, -end, *rest) for end, (size, *rest) in matches
        ):
            if -neg_end > max_end and weight:
                yield term, weight
            max_end = max(max_end, -neg_end)

    def _measure(self, text: str) -> tuple[int, float, list[str]]:
        matches = list(self.find(normalised := fold(text)))
        return (
            normalised.count(" ") - 1,
            sum(weight for _, weight in matches),
            sorted({term for term, _ in matches}),
        )

    def matches(self, text: Column) -> Column:
        """Return a struct of the text's `n_words`, total match `weight` and distinct matched `terms`."""
        return apply_arrow_udf(
            self._measure, "n_words long, weight double, terms array<string>", text
        )

    def score(self, matches: Column) -> Column:
        intercept, *slopes = self.coefficients
        log_odds = sum(
            (
                slope * feature
                for slope, feature in zip(slopes, _match_features(matches))
            ),
            lit(intercept),
        )
        return 1 / (1 + exp(-log_odds))


def _match_features(matches: Column) -> list[Column]:
    """Return the total match weight and the weight per 100 words, both log-scaled."""
    density = 100 * matches["weight"] / (matches["n_words"] + SMOOTHING_WORDS)
    return [log1p(matches["weight"]), log1p(density)]


def _count_words(batches: Batches, known: Lexicon) -> Batches:
    """Yield clean document counts and hashed toxic contexts for each word and data split.

    A context is the two adjacent words, so duplicate documents add no extra evidence. Toxic documents
    that match the `known` lexicon are skipped, since those matches already explain the label.
    """
    for batch in batches:
        clean_counts, rows = {False: Counter(), True: Counter()}, set()
        for text, label, holdout in zip(
            *(batch[name].to_pylist() for name in ("text", "label", "trial"))
        ):
            words = (normalised := fold(text)).split(" ")
            if not label:
                clean_counts[holdout].update(set(words[1:-1]))
            elif not any(known.find(normalised)):
                contexts = dict(zip(words[1:-1], map(" ".join, zip(words, words[2:]))))
                rows.update(
                    (word, holdout, crc32(context.encode()), 0)
                    for word, context in contexts.items()
                )
        rows.update(
            (word, holdout, None, n)
            for holdout, counts in clean_counts.items()
            for word, n in counts.items()
        )
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=to_arrow_schema(_WORD_COUNTS_SCHEMA)
            )


def _compute_term_statistics(examples: DataFrame, known: Lexicon) -> DataFrame:
    """Count toxic contexts and clean documents per `term`.

    `all` covers every example. `early` covers the training split, which excludes holdout (`trial`) rows.
    """
    counts = map_arrow_batches(
        examples, partial(_count_words, known=known), _WORD_COUNTS_SCHEMA
    )
    contexts = counts.groupBy("word", "context").agg(
        expr("bool_or(NOT trial AND context IS NOT NULL) AS early_context"),
        expr("sum(n_clean) AS n_clean"),
        expr("sum(if(trial, 0, n_clean)) AS n_early"),
    )
    stems = [
        expr(f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)")
        for n in STEM_LENGTHS
    ]
    terms = contexts.withColumn("term", explode(array("word", *stems))).where(
        isnotnull("term")
    )
    return terms.groupBy("term").agg(
        expr("struct(count(context) AS toxic, sum(n_clean) AS clean)").alias("all"),
        expr("struct(count_if(early_context) AS toxic, sum(n_early) AS clean)").alias(
            "early"
        ),
    )


def _select_toxic_terms(
    terms: DataFrame, part: str, n_terms: int, toxic_share: float, most: int
) -> dict[str, float]:
    """Select the terms most likely to be toxic, using the posterior probability as the weight.

    When a stem overlaps with longer terms, only the one with the strongest evidence is kept.
    """
    log_odds = (
        log(EXPECTED_TERMS / max(n_terms, 100 * EXPECTED_TERMS))
        + col(part)["toxic"] * log(TERM_PRECISION / toxic_share)
        + col(part)["clean"] * log((1 - TERM_PRECISION) / (1 - toxic_share))
    )
    scored = terms.select(
        "term", log_odds.alias("log_odds"), (1 / (1 + exp(-log_odds))).alias("weight")
    )
    specificity_order = col("term").endswith("*"), -length("term"), "term"
    ranked = scored.where(col("weight") >= MIN_TERM_WEIGHT).orderBy(
        desc("log_odds"), *specificity_order
    )
    selected, excluded_stems = {}, set()
    for term, _, weight in ranked.limit(most).collect():
        stems = {term.rstrip("*")[:n] + "*" for n in STEM_LENGTHS}
        if term not in excluded_stems and selected.keys().isdisjoint(stems):
            selected[term] = weight
            excluded_stems |= stems
    return selected


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> list[float]:
    """Fit a logistic regression on the match features, L2-regularised towards the lexicon's coefficients.

    The prior dominates when labels are scarce. The log-scaled features are rounded to the nearest 0.05,
    so only a small histogram is collected to the driver.
    """
    matched = examples.select("label", lexicon.matches(col("text")).alias("matches"))
    binned_features = [
        F.round(20 * feature) / 20 for feature in _match_features(col("matches"))
    ]
    histogram = np.array(
        sorted(matched.groupBy("label", *binned_features).count().collect()), float
    ).reshape(-1, 4)
    labels = histogram[:, 0]
    counts = histogram[:, 3]
    prior = np.array(lexicon.coefficients)
    features = np.column_stack([np.ones(len(histogram)), histogram[:, 1:3]])

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        delta = coefficients - prior
        loss = (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds) + delta @ delta / 2
        )
        return loss, counts * (sigmoid(log_odds) - labels) @ features + delta

    return minimise_lbfgs(loss_and_gradient, prior).tolist()


def fit_lexicon(
    examples: DataFrame,
    known: Lexicon | None = None,
    max_learned: int = MAX_LEARNED_TERMS,
) -> Lexicon:
    """Extend a lexicon with up to `max_learned` terms learned from `text` and `label` (true if toxic).

    The final terms are learned from all examples. The coefficients are fitted on a 25% holdout split using
    terms learned from the rest, so they account for errors on unseen text. Returns the `known` lexicon
    unchanged unless there are both toxic and clean examples.
    """
    known = known or Lexicon()
    examples = examples.where(isnotnull("label")).select(
        text_or_empty().alias("text"), "label"
    )
    with steps(examples.sparkSession) as store:
        examples = store(
            examples.withColumn("trial", pmod(xxhash64("text"), lit(4)) == 0)
        )
        toxic_share = examples.agg(avg(col("label").cast("int"))).first()[0]
        if toxic_share in (None, 0, 1):
            return known
        terms = store(_compute_term_statistics(examples, known))
        select_terms = partial(
            _select_toxic_terms,
            terms,
            n_terms=terms.count(),
            toxic_share=min(toxic_share, 0.5),
            most=max_learned,
        )
        coefficients = _calibrate(
            examples.where("trial"), replace(known, learned=select_terms("early"))
        )
        return replace(known, learned=select_terms("all"), coefficients=coefficients)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, `n_words`, and matched `weight` and `terms`.

    Terms match whole words, and the score increases with both total weight and weight per word. Null or
    empty text scores the same as text with no matches. Rows are scored independently, regardless of `doc_id`.
    """
    matched = docs.select("doc_id", lexicon.matches(text_or_empty()).alias("matches"))
    return matched.select(
        "doc_id", lexicon.score(col("matches")).alias("score"), "matches.*"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    return docs.where(lexicon.score(lexicon.matches(text_or_empty())) < threshold)
