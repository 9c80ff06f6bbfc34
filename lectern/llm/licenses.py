"""License detection using the ordered signature rules in `license_rules.txt`."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lectern.llm.runtime import apply_arrow_udf
from lectern.llm.text import blank_non_words, iter_word_chunks, encode_utf8

RULES_FILE = Path(__file__).with_name("license_rules.txt")
# Match confidence for each rule kind, ordered from highest to lowest priority.
CONFIDENCE = {
    "veto": 0.0,
    "tag": 1.0,
    "text": 0.98,
    "notice": 0.95,
    "link": 0.9,
    "name": 0.8,
    "base": 0.8,
    "hint": 0.4,
}
PRIORITY = {kind: rank for rank, kind in enumerate(CONFIDENCE)}
SCAN_SCHEMA = (
    "n_words long, "
    "detections array<struct<label: string, kind: string, confidence: double, start: long, end: long>>"
)


class Rule(NamedTuple):
    """A regex `pattern` over lowercase, single-spaced words. Every match must contain one of `keywords`."""

    label: str
    kind: str
    keywords: Sequence[str]
    pattern: str


class _Match(NamedTuple):
    """The word span [start, end) matched by a rule. Rules are indexed by priority, then definition order."""

    start: int
    end: int
    rule: int


def read_rules(path: Path = RULES_FILE) -> list[Rule]:
    """Parse rules from a file in the `license_rules.txt` format."""
    rules, label = [], ""
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            label = line.strip("[] ")
        elif line.strip() and not line.startswith("#"):
            kind, keywords, pattern = line.split(maxsplit=2)
            rules.append(Rule(label, kind, keywords.split(","), pattern))
    return rules


def _drop_nested_matches(matches: Iterable[_Match]) -> list[_Match]:
    """Drop matches contained in another match. For identical spans, keep the highest-priority rule."""
    outermost = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rule)
    ):
        if not outermost or match.end > outermost[-1].end:
            outermost.append(match)
    return outermost


def _resolve_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    """Select matches in priority order, dropping any that overlap one already selected."""
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: (match.rule, match.start)):
        if covered_positions.isdisjoint(span := range(match.start, match.end)):
            selected.append(match)
            covered_positions.update(span)
    return selected


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = sorted(rules, key=lambda rule: PRIORITY[rule.kind])
        # Use a lookahead at each space so that overlapping matches are also found.
        self._patterns = [f" (?=({rule.pattern}) )".encode() for rule in self._rules]
        self._gated = defaultdict(list)
        for rule_idx, rule in enumerate(self._rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_idx)
        self._keywords = frozenset(self._gated)

    def _matches(self, normalised_text: bytes, rule_idx: int) -> Iterable[_Match]:
        start = byte_offset = 0
        for match in re.finditer(self._patterns[rule_idx], normalised_text):
            start += normalised_text.count(
                b" ", byte_offset, byte_offset := match.start()
            )
            yield _Match(start, start + match[1].count(b" ") + 1, rule_idx)

    def __call__(self, data: bytes) -> tuple[int, list[tuple]]:
        data, n_words, keywords = blank_non_words(data), 0, set()
        for chunk in iter_word_chunks(data):
            n_words += len(chunk)
            keywords |= self._keywords.intersection(chunk)
        if not keywords:
            return n_words, []

        normalised_text = b" ".join(
            [b"", *map(b" ".join, filter(None, iter_word_chunks(data))), b""]
        )
        candidate_rules = {
            rule_idx for keyword in keywords for rule_idx in self._gated[keyword]
        }
        matches = [
            match
            for rule_idx in candidate_rules
            for match in self._matches(normalised_text, rule_idx)
        ]
        selected = set(_resolve_overlaps(_drop_nested_matches(matches)))
        return n_words, [
            (rule.label, rule.kind, CONFIDENCE[rule.kind], match.start, match.end)
            for match in sorted(matches)
            if (rule := self._rules[match.rule]).kind == "base"
            or (match in selected and rule.label)
        ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `detections`, in text order with word spans [start, end).

    Rules are prefiltered by keyword, so a rule only runs if one of its keywords appears in the text.
    Nested matches are suppressed, so "CC BY-SA" is not also reported as "CC BY". Partial overlaps are
    resolved by kind priority, then rule order. Matches of `base` rules are reported regardless of overlap.

    Each row is scanned independently and in full, regardless of its id. Null text has no words.
    """
    scan = apply_arrow_udf(
        _Scanner(read_rules() if rules is None else rules),
        SCAN_SCHEMA,
        encode_utf8(col("text")),
    )
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
