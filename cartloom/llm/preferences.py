"""Format conversation pairs for preference training using built-in Spark SQL functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import broadcast_if_small, with_prefix_sums
from cartloom.sources.store import materialize

SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Template for rendering a turn as `opening`, role, `separator`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Render each pair of conversations (`conv_id`, `turn`, `role`, `text`) as one prompt and two completions.

    `prompt` is the longest common prefix of turns, compared by role and text. `chosen` and `rejected` hold the
    remaining turns. `chosen_mask` and `rejected_mask` list the spans (`start`, `end`; zero-based code point offsets) of
    each completion that contribute to the loss: the text and closing of turns in `trained_roles`. `prompt_turns`,
    `chosen_turns` and `rejected_turns` are turn counts, and `trainable` is true if both loss masks are non-empty.

    Each pair produces one row with `segment` 0. To bound row size, pairs longer than `segment_turns` turns overflow
    into segments 1, 2 and so on. Concatenating the segments gives the full text.

    Turns are sorted by turn number (nulls last), then by role and the MD5 of their text. Exact duplicate rows are
    dropped. Null text is treated as empty, a null role becomes the template's `missing_role`, and null is a valid ID.
    Identical conversations have empty completions, and an unpaired conversation has an empty prompt.
    """
    messages = _select_messages(chosen, "chosen", template).unionByName(
        _select_messages(rejected, "rejected", template)
    )
    overflow = broadcast_if_small(
        materialize(_assign_overflow_segments(messages.drop("text"), segment_turns))
    )
    segmented_messages = messages.join(
        overflow, ["pair", "side", "place"], "left"
    ).fillna({"segment": 0, "diverged": False})

    turn = F.struct("place", "text")
    segments = segmented_messages.groupBy("pair", "segment", "diverged").agg(
        *[
            F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
            for side in SIDES
        ]
    )
    turn_matches = F.zip_with(
        *SIDES,
        lambda a, b: a.place.role.eqNullSafe(b.place.role) & a.text.eqNullSafe(b.text),
    )
    prefix_length = F.when(F.col("diverged"), 0).otherwise(
        F.array_position(F.array_append(turn_matches, False), False) - 1
    )
    split_segments = segments.withColumn("n_shared", prefix_length.cast("int")).select(
        "pair.conv_id",
        "segment",
        F.slice("chosen", 1, F.col("n_shared")).alias("prompt"),
        *[
            F.slice(side, F.col("n_shared") + 1, F.size(side)).alias(side)
            for side in SIDES
        ],
    )
    rendered = split_segments.select(
        "conv_id",
        "segment",
        *[
            _render_turns(F.col(part), template).alias(part)
            for part in ("prompt", *SIDES)
        ],
        *[
            _build_loss_mask(F.col(side), template).alias(f"{side}_mask")
            for side in SIDES
        ],
        *[F.size(part).alias(f"{part}_turns") for part in ("prompt", *SIDES)],
    )
    return rendered.withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _select_messages(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    pair_key = F.struct("conv_id").alias("pair")
    return conversations.select(
        pair_key, F.lit(side).alias("side"), sort_key.alias("place"), text.alias("text")
    )


def _assign_overflow_segments(messages: DataFrame, segment_turns: int) -> DataFrame:
    """Assign a `segment` to messages past the first one, with `diverged` set if the sides differ in an earlier one."""
    long_pairs = (
        messages.groupBy("pair", "side")
        .count()
        .filter(F.col("count") > segment_turns)
        .select("pair")
    )
    long_pair_messages = messages.join(
        broadcast_if_small(materialize(long_pairs)), "pair", "left_semi"
    ).distinct()
    indexed_messages = materialize(
        with_prefix_sums(
            long_pair_messages, ["place"], {"position": F.lit(1)}, by=["pair", "side"]
        )
    )

    unmatched = (
        indexed_messages.groupBy("pair", "position", "place.role", "place.digest")
        .count()
        .filter("count = 1")
    )
    first_mismatches = materialize(
        unmatched.groupBy("pair").agg(F.min("position").alias("fork"))
    )
    segment = F.floor(F.col("position") / segment_turns)
    diverged = F.col("fork") < segment * segment_turns
    overflow = indexed_messages.filter(segment > 0).join(
        first_mismatches, "pair", "left"
    )
    return overflow.select(
        "pair", "side", "place", segment.alias("segment"), diverged.alias("diverged")
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    opening, separator, closing = map(
        F.lit, (template.opening, template.separator, template.closing)
    )
    rendered = F.transform(
        turns,
        lambda turn: F.concat(opening, turn.place.role, separator, turn.text, closing),
    )
    return F.array_join(rendered, "")


def _build_loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc.end
            + len(template.opening + template.separator)
            + F.length(turn.place.role)
        )
        end = start + F.length(turn.text) + len(template.closing)
        extended_mask = F.array_append(
            acc.mask, F.struct(start.alias("start"), end.alias("end"))
        )
        mask = F.when(
            turn.place.role.isin(*template.trained_roles), extended_mask
        ).otherwise(acc.mask)
        return F.struct(end.alias("end"), mask.alias("mask"))

    empty_mask = F.array().cast("array<struct<start int, end int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("end"), empty_mask.alias("mask")),
        accumulate_turn,
        lambda acc: acc.mask,
    )
