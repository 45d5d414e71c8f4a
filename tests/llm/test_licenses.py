"""Tests for license scanning. The notices are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product
from re import _parser

from checklake.llm.license_rules import BASE_RULES, RULES, Priority, Rule
from checklake.llm.licenses import CONFIDENCE_BY_PRIORITY, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "CC BY-NC-SA 4.0; cc by cc by": "cc-by,cc-by-nc-sa",
    "GNU Lesser General Public License v2.1 or later": "lgpl-2.1",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "This is not licensed under the GPL. All rights reserved.": "all-rights-reserved",
    "Not released under the MIT\nLicense": "mit",
    "Ich komme mit dem Apache. Permit license, acc by, MİT license, cc byé": "",
}


def expand_pattern(pattern) -> list[str]:
    """Return strings that match a parsed regex, covering every branch and optional part."""
    choices = []
    for opcode, value in pattern:
        if opcode == _parser.LITERAL:
            choices.append([chr(value)])
        elif opcode == _parser.IN:
            choices.append([chr(v) if k == _parser.LITERAL else "7" for k, v in value])
        elif opcode == _parser.BRANCH:
            choices.append(
                [text for branch in value[1] for text in expand_pattern(branch)]
            )
        else:
            min_repeats, _, subpattern = value
            choices.append(
                [text * max(min_repeats, 1) for text in expand_pattern(subpattern)]
                + [""] * (not min_repeats)
            )
    return list(map("".join, product(*choices)))


def reference_license_scan(text: str | None, rules=RULES) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    normalized = " " + " ".join(words) + " "
    matches = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(
            " (?:" + rule.pattern.replace(r"\w", "[^ ]") + ")(?= )", normalized
        ):
            start = normalized.count(" ", 0, match.start())
            matches.append((start, start + match[0].count(" "), rule_index, rule))

    def suppresses(other: tuple, candidate: tuple) -> bool:
        if other[3].priority != candidate[3].priority:
            return (
                other[3].priority > candidate[3].priority
                and other[0] < candidate[1]
                and candidate[0] < other[1]
            )
        if other[:2] == candidate[:2]:
            return other[2] < candidate[2]
        return other[0] <= candidate[0] and candidate[1] <= other[1]

    winning_rules = [
        m[3]
        for m in matches
        if m[3].label and not any(suppresses(o, m) for o in matches)
    ]
    base_starts = [m[0] for m in matches if m[3].base]
    base_labels = {m[3].label for m in matches if m[3].base}
    return (
        len(words),
        len(base_starts),
        min(base_starts, default=None),
        max(base_starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {rule.label for rule in winning_rules})),
        max(
            (CONFIDENCE_BY_PRIORITY[rule.priority] for rule in winning_rules),
            default=0.0,
        ),
    )


def test_every_rule_match_contains_a_rule_keyword():
    assert len(RULES) > 250 and len(BASE_RULES) == 4
    for rule in RULES:
        for phrase in expand_pattern(_parser.parse(rule.pattern)):
            assert set(phrase.split()) & set(rule.keywords.split()), (rule, phrase)


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(0)
    examples = [
        rng.choice(expand_pattern(_parser.parse(rule.pattern))) for rule in RULES
    ]
    mixed = ["-".join(rng.sample(examples, 6)).title() for _ in range(40)]
    rows = [
        *edge_case_rows(),
        *enumerate([*NOTICES, *examples, *mixed], start=100),
        (101, "cc by"),
    ]
    scanned_df = scan_licenses(documents(spark, rows)).drop("detections")
    assert_same_rows(
        scanned_df, [(doc_id, *reference_license_scan(text)) for doc_id, text in rows]
    )
    assert [reference_license_scan(notice)[5] for notice in NOTICES] == list(
        NOTICES.values()
    )
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_handles_custom_rules_ties_and_dense_matches(spark):
    rules = [Rule("first", "b", "a b"), Rule("second", "b", "a b")]
    rules.append(Rule("weak", "c", "b c", Priority.MENTION))
    actual = scan_licenses(documents(spark, [(1, "A-b c! " * 20_000)]), rules).first()
    assert actual.labels == "first"
    assert actual.detections == [(3 * n, 3 * n + 2, "first") for n in range(20_000)]
    assert scan_licenses(documents(spark, [])).collect() == []
