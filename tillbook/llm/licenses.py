"""License detection using prioritized regex rules.

Texts are tokenized so that line breaks, comment markers and punctuation do not affect matching. A single Aho-Corasick
keyword pass selects candidate rules, and only their patterns are evaluated. Overlapping detections are resolved by
priority, then in favor of the span that contains the other.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.license_rules import MAX_PRIORITY, RULES, Rule
from tillbook.llm.texts import SPLIT_AT_PUNCTUATION, with_analysis

_SCAN_RESULT_SCHEMA = (
    "n_words bigint, detections array<struct<"
    "first_word bigint, end_word bigint, label string, kind string, priority int, suppressed boolean>>"
)


class _Detection(NamedTuple):
    first_word: int
    end_word: int
    label: str | None
    kind: str
    priority: int
    suppressed: bool = False


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document's full ``text`` for license statements.

    Text is split into words on ASCII punctuation, spaces and control characters, with A-Z lowercased. Adds:

    - ``n_words``, and all ``detections`` in text order, each with a half-open word range;
    - ``labels``: the distinct, sorted labels of the detections that are not ``suppressed``;
    - ``score``: the highest priority among those detections, scaled to [0, 1], or 0 if there are none.

    A detection is suppressed if it overlaps an unsuppressed one of higher priority, or is contained in one of equal
    priority. For identical spans, the earlier rule breaks the tie. Null and empty texts have no words or detections.
    Rows are scanned independently, so empty input gives empty output and duplicates are preserved. Existing columns
    are kept unless an output column has the same name.
    """
    scanned_df = with_analysis(docs, _Scanner(rules).scan, _SCAN_RESULT_SCHEMA)
    active_detections = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    score = (
        F.coalesce(F.array_max(active_detections["priority"]), F.lit(0)) / MAX_PRIORITY
    )
    return scanned_df.withColumns(
        {
            "labels": F.array_sort(F.array_distinct(active_detections["label"])),
            "score": score,
        }
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        # Consume only the leading space and use a lookahead so that overlapping matches are found.
        self._patterns = [re.compile(f" (?=({rule.pattern}) )") for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            self._keywords.add_word(
                rule.keyword, (*self._keywords.get(rule.keyword, ()), rule_index)
            )
        self._keywords.make_automaton()

    def scan(self, texts: list[bytes]) -> dict:
        results = {"n_words": [], "detections": []}
        for text in texts:
            words = text.translate(SPLIT_AT_PUNCTUATION).split()
            results["n_words"].append(len(words))
            results["detections"].append(
                _resolve_detections(
                    self._detect(b" ".join([b"", *words, b""]).decode(errors="replace"))
                )
            )
        return results

    def _detect(self, normalized_text: str) -> Iterator[_Detection]:
        for rule_index in sorted(
            {
                rule_index
                for _, rule_indices in self._keywords.iter(normalized_text)
                for rule_index in rule_indices
            }
        ):
            rule = self._rules[rule_index]
            first_word = 0
            prev_offset = 0
            for match in self._patterns[rule_index].finditer(normalized_text):
                first_word = first_word + normalized_text.count(
                    " ", prev_offset, match.start()
                )
                prev_offset = match.start()
                yield _Detection(
                    first_word,
                    first_word + match[1].count(" ") + 1,
                    rule.label,
                    rule.kind,
                    rule.priority,
                )


def _resolve_detections(detections: Iterator[_Detection]) -> list[_Detection]:
    active_by_position = defaultdict(list)
    resolved = []
    for detection in sorted(
        detections,
        key=lambda detection: (
            -detection.priority,
            detection.first_word - detection.end_word,
        ),
    ):
        span = range(detection.first_word, detection.end_word)
        suppressed = any(
            other.priority > detection.priority
            or other.first_word
            <= detection.first_word
            < detection.end_word
            <= other.end_word
            for position in span
            for other in active_by_position[position]
        )
        resolved.append(detection._replace(suppressed=suppressed))
        for position in () if suppressed else span:
            active_by_position[position].append(detection)
    return sorted(resolved, key=lambda detection: detection.first_word)
