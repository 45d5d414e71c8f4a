from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from checklake.llm import repetition
from checklake.llm.batches import TextBuffer
from checklake.llm.repetition import (
    MAX_REPETITION_RATIOS,
    drop_repetitive,
    evaluate_repetition,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    first_index = {line: i for i, line in reversed(list(enumerate(lines)))}
    dup_lines = [line for i, line in enumerate(lines) if first_index[line] < i]
    total_chars = sum(map(len, words))

    def repeated_ngram_starts(size: int) -> list[list[int]]:
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - size + 1):
            starts_by_ngram[tuple(words[start : start + size])].append(start)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def covered_indices(starts, size: int) -> set[int]:
        return {start + offset for start in starts for offset in range(size)}

    def char_fraction(starts, size: int) -> float:
        return sum(len(words[i]) for i in covered_indices(starts, size)) / max(
            total_chars, 1
        )

    metrics = {
        "n_words": len(words),
        "word_chars": total_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(
            covered_indices(
                [s for starts in repeated_ngram_starts(3) for s in starts], 3
            )
        ),
        "dup_line_share": len(dup_lines) / max(len(lines), 1),
        "dup_line_char_share": len("".join(WORD_PATTERN.findall(" ".join(dup_lines))))
        / max(total_chars, 1),
    }
    for size in range(2, 5):
        ngram_stats = [
            (len(starts), char_fraction(starts, size))
            for starts in repeated_ngram_starts(size)
        ]
        metrics[f"top_{size}gram_char_share"] = max(ngram_stats, default=(0, 0.0))[1]
    for size in range(5, 11):
        dup_starts = [
            start for starts in repeated_ngram_starts(size) for start in starts[1:]
        ]
        metrics[f"dup_{size}gram_char_share"] = char_fraction(dup_starts, size)
    return metrics


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("aé#  \n\r", max_size=60).map(lambda t: t * 2), min_size=1, max_size=4
    )
)
def test_metrics_match_reference(texts):
    assert repetition._compute_metrics(
        TextBuffer.of(pa.array(texts))
    ).to_pylist() == list(map(by_hand, texts))


def test_edge_case_rows_are_evaluated_and_filtered_consistently(spark):
    spam = [
        (50, generate_text(5, 100) + "\nbuy this now or never" * 6),
        (51, generate_text(6, 40) * 3),
    ]
    df = documents(spark, edge_case_rows() + spam)
    expected = []
    kept_ids = []
    for doc_id, text in edge_case_rows() + spam:
        metrics = by_hand(text)
        base_failed = (
            metrics["n_words"] < 50
            or 100 * metrics["n_repeat_words"] > 50 * metrics["n_words"]
        )
        is_kept = not base_failed and all(
            metrics[name] <= limit for name, limit in MAX_REPETITION_RATIOS.items()
        )
        expected.append(
            metrics | {"doc_id": doc_id, "base_failed": base_failed, "kept": is_kept}
        )
        kept_ids += [doc_id] * is_kept

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: (str(row["doc_id"]), row["n_words"]))

    assert sort_rows(evaluate_repetition(df).toArrow().to_pylist()) == sort_rows(
        expected
    )
    filtered_df = drop_repetitive(df)
    assert filtered_df.columns == df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(kept_ids)
    assert sorted(kept_ids) == [1, 7, 40, 2**62, 2**62]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert evaluate_repetition(documents(spark, [])).collect() == []
    plan = drop_repetitive(
        spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
