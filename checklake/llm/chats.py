"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

Services often log the full history with every request, so one chat appears many times, each a
little longer. A rolling hash over the turns gives every prefix of every conversation a key, and a
conversation is dropped if its own key matches a proper prefix of another. Deduplication uses only
the hashes; the texts are shuffled once, for rendering. Everything uses built-in Spark functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checklake.operators.lookup import join_lookup_table
from checklake.operators.running import (
    RunningAggregate,
    with_range_slices,
    with_running_aggregates,
)
from checklake.sources.scratch import materialize

# A prefix key is 128 bits: each lane is the XOR of the prefix's (position, turn) hashes.
HASH_LANES = ("lane_1", "lane_2")
TURNS_PER_PART = 4096
# About 10 MB, at roughly 100 bytes per turn.
MAX_BROADCAST_TURNS = 100_000


class ChatTemplate(NamedTuple):
    """Template that renders a turn as `opening` + role + `separator` + text + `closing`."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` for conversations that are not a prefix of a longer one.

    Turns are compared by `role` and `text`; `turn` only determines their order. Duplicate
    conversations are represented by the smallest id. A null role becomes "unknown" and a null text
    becomes empty. Null turn numbers sort first, ties are broken by hash, and duplicate rows count
    once. Rows with a null `conv_id` form one conversation, whose id sorts first. Other columns are
    ignored.
    """
    return _drop_duplicates_and_prefixes(
        _split_into_parts(turns, TURNS_PER_PART, MAX_BROADCAST_TURNS), TURNS_PER_PART
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
    max_broadcast_turns: int = MAX_BROADCAST_TURNS,
) -> DataFrame:
    """Return the rows of `find_maximal_conversations` with `part`, rendered `text` and `trained_spans`.

    Each span is a code point range [`start`, `end`) covering the text and closing marker of a turn
    of the trained role. Offsets are computed from lengths, so template markers inside a text do not
    affect them. A row holds at most `part_turns` turns, however they are numbered. The rest
    overflow into rows with higher `part` numbers, so that no task has to hold an arbitrarily long
    conversation. Texts are never truncated.

    The part assignments of overflow turns are broadcast if there are at most `max_broadcast_turns`.
    Otherwise a shuffle join is used, which gives the same result but shuffles the texts again.
    """
    turns_with_parts_df = _split_into_parts(turns, part_turns, max_broadcast_turns)
    part_numbers = F.expr(f"explode(sequence(0L, (n_turns - 1) DIV {part_turns}))")
    maximal_df = (
        _drop_duplicates_and_prefixes(turns_with_parts_df, part_turns)
        .withColumn("part", part_numbers)
        .withColumns(_join_keys())
    )

    def add_sort_key(turn: Column) -> Column:
        role = turn.role.alias("role")
        text = turn.text.alias("text")
        return F.struct(turn.turn, _hash_turn(turn.role, turn.text), role, text)

    # Aggregate before the join, so that duplicate rows are combined before the shuffle.
    join_keys = list(_join_keys())
    grouped_df = (
        turns_with_parts_df.withColumns(_join_keys())
        .groupBy(*join_keys)
        .agg(F.collect_set(F.struct("turn", "role", "text")).alias("turns"))
        .join(maximal_df, join_keys)
        .withColumn("turns", F.sort_array(F.transform("turns", add_sort_key)))
    )

    def render_header(turn: Column) -> Column:
        return F.concat(F.lit(template.opening), turn.role, F.lit(template.separator))

    def render_turn(turn: Column) -> Column:
        return F.concat(render_header(turn), turn.text, F.lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.end + F.length(render_turn(turn))
        span = F.struct(
            (acc.end + F.length(render_header(turn))).alias("start"), end.alias("end")
        )
        spans = F.when(
            turn.role == template.trained_role, F.array_append(acc.spans, span)
        )
        return F.struct(end.alias("end"), spans.otherwise(acc.spans).alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_acc = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return grouped_df.select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate("turns", initial_acc, accumulate_spans).spans.alias(
            "trained_spans"
        ),
    )


def _join_keys() -> dict[str, Column]:
    """Return non-null join keys, so that the aggregation and the following join share one shuffle."""
    return {
        "id_or_zero": F.coalesce("conv_id", F.lit(0)),
        "part_key": 2 * F.col("part") + F.isnull("conv_id").cast("long"),
    }


def _hash_turn(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))


def _split_into_parts(
    turns: DataFrame, part_turns: int, max_broadcast_turns: int
) -> DataFrame:
    """Add `digest` and `part` to each turn. Only long conversations need their turns ranked."""
    normalized_df = turns.selectExpr(
        "CAST(conv_id AS long) AS conv_id",
        "CAST(turn AS long) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    ).withColumn("digest", _hash_turn(F.col("role"), F.col("text")))
    group_keys = ["conv_id"]
    sort_keys = ["turn", "digest"]
    long_chats_df = materialize(
        normalized_df.groupBy(*group_keys).count().where(F.col("count") > part_turns),
        "long_chats",
    )
    long_chat_turns_df = join_lookup_table(
        normalized_df, long_chats_df, group_keys, "turn, digest"
    ).where(F.isnotnull("count"))
    sliced_df = with_range_slices(
        long_chat_turns_df.select(*group_keys, *sort_keys).distinct(),
        group_keys,
        sort_keys,
    )
    ranked_df = with_running_aggregates(
        sliced_df.withColumn("one", F.lit(1)),
        group_keys,
        sort_keys,
        position=RunningAggregate("sum", "one"),
    )

    turn_key = F.struct(*group_keys, *sort_keys)
    overflow_df = ranked_df.where(F.col("position") >= part_turns).select(
        turn_key.alias("place"), F.expr(f"position DIV {part_turns} AS part")
    )
    overflow_df = materialize(overflow_df, "further_turns")
    if overflow_df.count() <= max_broadcast_turns:
        overflow_df = F.broadcast(overflow_df)
    return (
        normalized_df.withColumn("place", turn_key)
        .join(overflow_df, "place", "left")
        .fillna({"part": 0})
    )


def _compute_prefix_hashes(
    turns_with_parts_df: DataFrame, part_turns: int
) -> DataFrame:
    """Return, for each turn, the rolling hash of the preceding turns in its part.

    An extra row per part, flagged `ends_part`, holds the hash of the whole part. `n_turns` counts
    from the start of the conversation.
    """
    sorted_digests = F.sort_array(F.collect_set(F.struct("turn", "digest"))).digest
    exploded_df = (
        turns_with_parts_df.groupBy("conv_id", "part")
        .agg(sorted_digests.alias("digests"))
        .selectExpr(
            "conv_id",
            "part",
            "posexplode(array_append(digests, NULL)) AS (step, digest)",
        )
        .withColumn("n_turns", F.col("part") * part_turns + F.col("step"))
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("step")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    turn_hashes = {
        lane: F.xxhash64(F.lit(lane), "n_turns", "digest") for lane in HASH_LANES
    }
    rolling_hashes = {
        lane: F.coalesce(F.bit_xor(h).over(preceding_window), F.lit(0))
        for lane, h in turn_hashes.items()
    }
    hashes_df = exploded_df.withColumns(
        rolling_hashes | {"ends_part": F.isnull("digest")}
    ).drop("step", "digest")
    return materialize(hashes_df.where("n_turns > 0"), "prefixes")


def _drop_duplicates_and_prefixes(
    turns_with_parts_df: DataFrame, part_turns: int
) -> DataFrame:
    hashes_df = _compute_prefix_hashes(turns_with_parts_df, part_turns)
    prefix_key = ["n_turns", *HASH_LANES]
    part_hashes_df = hashes_df.where("ends_part")
    turn_prefixes_df = hashes_df.where("NOT ends_part")

    # Carry the cumulative hash at the end of each full part over to the next part.
    carry_df = part_hashes_df.where(F.col("n_turns") >= part_turns).selectExpr(
        "conv_id AS carried_id",
        "part + 1 AS next_part",
        *(
            f"bit_xor({lane}) OVER (PARTITION BY conv_id ORDER BY part) AS carried_{lane}"
            for lane in HASH_LANES
        ),
    )
    is_next_part = F.expr("conv_id <=> carried_id AND part = next_part")
    overflow_prefixes_df = turn_prefixes_df.where("part > 0").join(
        carry_df, is_next_part
    )
    overflow_prefixes_df = overflow_prefixes_df.selectExpr(
        "n_turns", *(f"{lane} ^ carried_{lane}" for lane in HASH_LANES)
    )
    prefixes_df = (
        turn_prefixes_df.where("part = 0")
        .select(*prefix_key)
        .union(overflow_prefixes_df)
        .distinct()
    )

    conversation_hashes_df = part_hashes_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        *(F.bit_xor(lane).alias(lane) for lane in HASH_LANES),
    )
    deduplicated_df = conversation_hashes_df.groupBy(*prefix_key).agg(
        F.min(F.struct("conv_id")).conv_id.alias("conv_id"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated_df.join(prefixes_df, prefix_key, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )
