"""Detect license statements with ordered regex rules, using only built-in Spark functions.

A single pass tokenizes each text and prefilters the rules by keyword. The candidate rules are then
run on a copy of the text with each word prefixed by its index, so that a match includes its own
position. Overlaps are resolved on the matches alone; the texts are never shuffled.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checklake.llm.license_rules import RULES, Priority, Rule
from checklake.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONFIDENCE_BY_PRIORITY = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.8,
    Priority.WORDING: 0.95,
}
RULE_SCHEMA = (
    "struct<number:int, label:string, keywords:array<string>, regex:string, priority:int, "
    "base:boolean, confidence:double>"
)
ROW_KEY_COLUMNS = ("doc_id", "row")


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full `text` of each row and return the licenses detected in it.

    ASCII letters are lowercased and word positions are zero-based. `n_base` is the number of base rule
    matches, `first_word` and `last_word` are the start positions of the first and last (null if there
    are none), and `base_labels` holds their labels. `labels` also includes the labels of `detections`:
    matches neither overlapped by a higher-priority match nor contained in one of equal priority. For
    identical spans, the earlier rule wins. Labels are deduplicated, sorted and comma-separated.
    `score` is the highest detection confidence, or 0.

    Null or empty text has no words and empty labels. Duplicate rows and null IDs are scanned like
    any other row, and other columns are ignored.
    """
    # Materialize so that row IDs are stable across task retries and can partition rows sharing a doc_id.
    matches_df = _resolve_overlaps(
        materialize(_find_matches(documents, rules), "license_matches")
    )
    is_detection = F.col("stands") & F.isnotnull("label")
    base_start = F.when(F.col("base"), F.col("start"))

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    detection = F.when(is_detection, F.struct("start", "end", "label"))
    summary_df = matches_df.groupBy(*ROW_KEY_COLUMNS, "n_words").agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        collect_labels(F.col("base")).alias("base_labels"),
        collect_labels(F.col("base") | is_detection).alias("labels"),
        F.coalesce(F.max(F.when(is_detection, F.col("confidence"))), F.lit(0.0)).alias(
            "score"
        ),
        F.sort_array(F.collect_list(detection)).alias("detections"),
    )
    return summary_df.drop("row")


def _build_rules_literal(rules: Sequence[Rule]) -> Column:
    """Build an array literal of the rules, with patterns rewritten to match `<7>word<8>word<`."""

    def to_indexed_regex(pattern: str) -> str:
        indexed_pattern = pattern.replace(r"\w", "[^<>]").replace(" ", r"(?:<\d+>)")
        return rf"<\d+>(?:{indexed_pattern})(?=<)"

    entries = [
        {
            "number": rule_index,
            "label": rule.label,
            "keywords": rule.keywords.split(),
            "regex": to_indexed_regex(rule.pattern),
            "priority": rule.priority,
            "base": rule.base,
            "confidence": CONFIDENCE_BY_PRIORITY.get(rule.priority),
        }
        for rule_index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), f"array<{RULE_SCHEMA}>")


def _find_matches(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match with its [`start`, `end`) word span, and at least one row per text."""
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords.split()})
    keywords = F.split(F.lit(" ".join(keywords)), " ")
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(
        F.coalesce(lowercase_text, F.lit("")), F.lit(WORD_PATTERN), 0
    )
    tokenized_df = documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words")
    )
    keyword_hits_df = tokenized_df.withColumn(
        "found", F.array_intersect("words", keywords)
    )

    has_keyword = F.size("found") > 0
    candidate_rules = F.filter(
        _build_rules_literal(rules),
        lambda rule: F.arrays_overlap(rule.keywords, "found"),
    )
    indexed_words = F.transform(
        "words", lambda word, i: F.concat(F.lit("<"), i, F.lit(">"), word)
    )
    candidates_df = keyword_hits_df.select(
        *ROW_KEY_COLUMNS,
        F.size("words").cast("long").alias("n_words"),
        F.when(has_keyword, candidate_rules).alias("rules"),
        F.when(
            has_keyword, F.concat(F.array_join(indexed_words, ""), F.lit("<"))
        ).alias("numbered"),
    )
    exploded_df = candidates_df.select("*", F.explode_outer("rules").alias("rule"))
    matches_df = exploded_df.select(
        *ROW_KEY_COLUMNS,
        "n_words",
        "rule",
        F.explode_outer(F.regexp_extract_all("numbered", F.col("rule.regex"), 0)).alias(
            "match"
        ),
        # Keep the first rule's row even without a match, so that every text has at least one row.
        F.col("rule.number").eqNullSafe(F.get("rules", 0).number).alias("is_first"),
    )
    start = F.regexp_extract("match", r"\d+", 0).cast("long")
    return matches_df.where("match IS NOT NULL OR is_first").select(
        *ROW_KEY_COLUMNS,
        "n_words",
        start.alias("start"),
        (start + F.regexp_count("match", F.lit("<"))).alias("end"),
        *(f"rule.{name}" for name in ("number", "label", "priority", "confidence")),
        (F.col("rule.base") & F.isnotnull("match")).alias("base"),
    )


def _resolve_overlaps(matches_df: DataFrame) -> DataFrame:
    """Flag unsuppressed matches in `stands`, using a forward and a backward window pass per text."""
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    preceding_window = Window.partitionBy(*ROW_KEY_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_window.orderBy(
        start, end.desc(), priority.desc(), "number"
    )
    backward_window = preceding_window.orderBy(
        start.desc(), end, priority, F.desc("number")
    )
    is_suppressed = F.lit(False)
    for level in Priority:
        max_preceding_end = F.max(F.when(priority == level, end)).over(forward_window)
        min_following_start = F.min(F.when(priority == level, start)).over(
            backward_window
        )
        overlaps_higher_priority = (priority < level) & (
            (max_preceding_end > start) | (min_following_start < end)
        )
        is_suppressed |= overlaps_higher_priority | (
            (priority == level) & (max_preceding_end >= end)
        )
    return matches_df.withColumn(
        "stands", start.isNotNull() & ~is_suppressed.eqNullSafe(True)
    )
