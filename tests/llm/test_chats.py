"""Tests for chat deduplication and formatting. All turns are synthetic."""

from __future__ import annotations

import random

import pytest

from checklake.llm.chats import ChatTemplate, format_chats, find_maximal_conversations
from checklake.session import create_report_df, clone_session
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


@pytest.fixture
def many_slices(spark):
    """Return a session with AQE coalescing off, so conversations span partitions even in small tables."""
    return clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def make_turns_df(spark, rows):
    df = create_report_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df.repartition(3))


def test_maximal_conversations_match_pairwise_comparison(many_slices):
    rng = random.Random(0)
    options = [("user", "a"), ("user", "b"), ("assistant", "a")]
    lengths = rng.choices(range(1, 7), k=150)
    chats = {
        n: tuple(rng.choices(options, [6, 1, 1], k=k)) for n, k in enumerate(lengths)
    }
    rows = [
        (n, n % 3 + 2 * i, *turn)
        for n, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    expected = [
        (
            min(n for n in chats if chats[n] == chat),
            len(chat),
            list(chats.values()).count(chat),
        )
        for chat in set(chats.values())
        if not any(other != chat == other[: len(chat)] for other in chats.values())
    ]
    assert 10 < len(expected) < len(set(chats.values()))
    assert_same_rows(
        find_maximal_conversations(make_turns_df(many_slices, rows)), expected
    )
    # With two turns per part, snapshots end before, at and after part boundaries.
    parts_df = format_chats(make_turns_df(many_slices, rows), part_turns=2)
    assert_same_rows(
        parts_df.where("part = 0").select("conv_id", "n_turns", "n_copies"), expected
    )


def test_reordered_turns_are_not_duplicates(spark):
    chats = {
        1: "abcd",
        2: "cdab",
        3: "badc",
        4: "aabb",
        5: "bbaa",
        6: "cdabe",
        None: "abcde",
    }
    rows = [
        (n, i, "user", text) for n, chat in chats.items() for i, text in enumerate(chat)
    ]
    actual = (
        format_chats(make_turns_df(spark, rows), part_turns=2)
        .select("conv_id")
        .collect()
    )
    assert {row.conv_id for row in actual} == {3, 4, 5, 6, None}


def test_edge_case_turns_are_rendered_with_exact_spans(spark):
    long_text = "é🙂 " * 100_000
    rows = [
        (0, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "[user:]🙂"),
        (None, 5, "assistant", None),
        (None, None, None, long_text),
        *((3, 0, "user", text) for text in "xy"),
        *((2, 0, "user", text) for text in "yx"),
        *((4, turn, "assistant", str(turn)) for turn in range(-1, 12)),
    ]
    chats_df = format_chats(
        make_turns_df(spark, rows), ChatTemplate("[", ":", "]"), part_turns=10
    )
    actual = {(row.conv_id, row.part): row for row in chats_df.collect()}

    assert set(actual) == {(1, 0), (None, 0), (2, 0), (4, 0), (4, 1)}
    assert actual[1, 0].text == "[user:hi][assistant:[user:]🙂]"
    assert actual[None, 0].text == f"[unknown:{long_text}][assistant:]"
    assert (actual[2, 0].n_turns, actual[2, 0].n_copies, actual[4, 1].n_turns) == (
        2,
        2,
        13,
    )
    span_texts = {
        key: [r.text[s.start : s.end] for s in r.trained_spans]
        for key, r in actual.items()
    }
    assert (span_texts[1, 0], span_texts[None, 0], span_texts[2, 0]) == (
        ["[user:]🙂]"],
        ["]"],
        [],
    )
    assert span_texts[4, 0] + span_texts[4, 1] == [f"{turn}]" for turn in range(-1, 12)]
    assert "Python" not in chats_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_broadcast_turns", [0, 1000])
def test_parts_are_split_by_turn_count_not_turn_number(
    many_slices, max_broadcast_turns
):
    timestamped = [(1, 1_700_000_000 + 60_000 * n, "user", f"t{n}") for n in range(3)]
    tied = [(2, 7, "user", f"a{n}") for n in range(25)]
    unnumbered = [(None, None, "user", f"b{n}") for n in range(25)]
    snapshot = [(3, n, "user", f"c{n}") for n in range(24)]
    continued = [(4, n, "user", f"c{n}") for n in range(25)]
    turns_df = make_turns_df(
        many_slices, timestamped + 2 * tied + unnumbered + snapshot + continued
    )
    chats = format_chats(
        turns_df, ChatTemplate("", ":", " "), 10, max_broadcast_turns
    ).collect()

    parts_by_conv = {}
    for row in sorted(chats, key=lambda row: row.part):
        parts_by_conv.setdefault(row.conv_id, []).append(
            row.text.replace("user:", "").split()
        )
    sizes = {conv_id: list(map(len, parts)) for conv_id, parts in parts_by_conv.items()}
    assert sizes == {1: [3], 2: [10, 10, 5], None: [10, 10, 5], 4: [10, 10, 5]}
    assert sum(parts_by_conv[4], []) == [text for *_, text in continued]
    assert sorted(sum(parts_by_conv[2] + parts_by_conv[None], [])) == sorted(
        row[3] for row in tied + unnumbered
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []
