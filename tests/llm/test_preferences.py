import random
from hashlib import md5
from itertools import takewhile

import pytest

from cartloom.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import uses_python_udf, table, with_clashing_columns

# All chat turns here are synthetic test data.
OPENING = [(0, "system", "Be brief."), (1, "user", "Héllo 😀")]
REFUSAL = [(2, "assistant", "No."), (3, "user", "?"), (4, "assistant", "")]
PAIRS = {
    1: ([*OPENING, (2, "assistant", "Hi.")], [*OPENING, *REFUSAL]),
    2: (OPENING, OPENING * 2),
    3: (OPENING, []),
    4: ([], [(0, "assistant", "alone")]),
    5: (
        [(0, "user", "a"), (1, "assistant", "same")],
        [(0, "user", "b"), (1, "assistant", "same")],
    ),
    6: (
        [
            (0, None, None),
            (None, "assistant", "x" * 100_000),
            (0, "user", "p"),
            (0, "user", "q"),
        ],
        [(7, None, "")],
    ),
    7: tuple(
        [
            (turn, "assistant", divergent_text if turn == 4 else "on")
            for turn in range(11)
        ]
        for divergent_text in "ab"
    ),
    None: ([(0, "user", "same")], [(0, "assistant", "same")]),
}


def reference_preference_split(chosen, rejected):
    def normalize_turns(turns):
        unique_turns = {
            (turn is None, turn, role or "unknown", text or "")
            for turn, role, text in turns
        }
        return [
            turn[2:]
            for turn in sorted(
                unique_turns,
                key=lambda turn: (*turn[:3], md5(turn[3].encode()).digest()),
            )
        ]

    chosen = normalize_turns(chosen)
    rejected = normalize_turns(rejected)
    n_shared = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    )
    return {
        "prompt": chosen[:n_shared],
        "chosen": chosen[n_shared:],
        "rejected": rejected[n_shared:],
    }


def make_chosen_and_rejected_dfs(spark, pairs):
    for side in (0, 1):
        rows = [
            (conv_id, *turn) for conv_id, pair in pairs.items() for turn in pair[side]
        ]
        yield with_clashing_columns(
            table(spark, "conversations", random.Random(side).sample(rows, len(rows)))
        )


@pytest.mark.parametrize("segment_turns", [1024, 3])
def test_formatted_pairs_match_reference_rendering(spark, segment_turns):
    formatted_df = format_preferences(
        *make_chosen_and_rejected_dfs(spark, PAIRS), segment_turns=segment_turns
    )
    rows = sorted(formatted_df.collect(), key=lambda row: row.segment)
    assert not uses_python_udf(formatted_df)
    assert max(
        row.prompt_turns + max(row.chosen_turns, row.rejected_turns) for row in rows
    ) == min(segment_turns, 11)
    for conv_id, pair in PAIRS.items():
        segments = [row for row in rows if row.conv_id == conv_id]
        for part, turns in reference_preference_split(*pair).items():
            rendered = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            assert "".join(row[part] for row in segments) == rendered
            assert sum(row[f"{part}_turns"] for row in segments) == len(turns)
            if part != "prompt":
                loss_spans = [
                    row[part][start:end]
                    for row in segments
                    for start, end in row[f"{part}_mask"]
                ]
                assert loss_spans == [
                    f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
                ]
    assert {row.conv_id for row in rows if row.trainable} == {1, 5, 7}


def test_applies_custom_chat_template(spark):
    template = ChatTemplate("[", "] ", "\n", trained_roles=["user"])
    row = format_preferences(
        *make_chosen_and_rejected_dfs(spark, {1: PAIRS[1]}), template
    ).first()
    assert (row.chosen, row.chosen_mask, row.rejected_mask) == (
        "[assistant] Hi.\n",
        [],
        [(23, 25)],
    )


def test_empty_input_returns_empty_output(spark):
    assert format_preferences(*make_chosen_and_rejected_dfs(spark, {})).isEmpty()
