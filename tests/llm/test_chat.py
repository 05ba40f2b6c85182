"""Chat formatting tests. Conversations are synthetic; some deliberately mimic control strings."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martworks.llm.chat import TURN_OVERHEAD_TOKENS, format_chats
from martworks.llm.chat_template import (
    escape,
    parse_turns,
    extract_span_texts,
    unescape,
)
from martworks.operators.combine import create_literal_df
from martworks.session import using
from tests.llm.corpus import documents
from tests.plans import largest_task_share, get_physical_plan
from tests.settings import LARGE_TABLE_SETTINGS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, size long"
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")


def collect_decoded_windows(spark, turns, **options) -> dict:
    """Return ordered windows per conversation, with ``turns`` and loss span texts (``learned``)."""
    windows_df = format_chats(
        create_literal_df(spark, turns, TURNS_SCHEMA), tokens_column="size", **options
    )
    decoded_columns = {
        "turns": parse_turns("text"),
        "learned": extract_span_texts("text", "loss_spans"),
    }
    by_conversation = defaultdict(list)
    for row in sorted(
        windows_df.withColumns(decoded_columns).collect(), key=lambda row: row.window_no
    ):
        by_conversation[row.conv_id].append(row)
    return by_conversation


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<[\\|/>]\n$", "s>", "INST]"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    rows = documents(spark, [*texts, "a < b[0] \\n"]).withColumn(
        "safe", escape(col("text"))
    )
    rows = sorted(rows.withColumn("again", unescape(col("safe"))).collect())
    assert all(row.again == row.text for row in rows)
    assert not any(control in row.safe for row in rows for control in CONTROL_STRINGS)
    assert rows[-1].safe == rows[-1].text


def test_later_windows_repeat_system_turn_and_masked_history(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns = [
        (1, n, role, f"é{n}", 10 - TURN_OVERHEAD_TOKENS) for n, role in enumerate(roles)
    ]
    first, second = collect_decoded_windows(spark, turns, budget=50, history=20)[1]
    assert first.text.startswith(
        "<|system|>\né0</s>\n<|user|>\né1</s>\n<|assistant|>\né2</s>\n"
    )
    assert (len(first.turns), first.n_repeated, first.learned) == (5, 0, ["é2", "é4"])
    assert [turn.text for turn in second.turns] == ["é0", "é3", "é4", "é5", "é6"]
    assert (second.n_tokens, second.n_repeated, second.learned) == (50, 3, ["é6"])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_SETTINGS], ids=["whole", "in slices"]
)
def test_windowing_respects_token_budget_and_assigns_each_turn_once(spark, settings):
    rng = random.Random(1)
    budget = 100
    history = 30
    turns = []
    for conv_id, length in enumerate([600, *range(1, 25)]):
        for n in range(length):
            role = (
                "system"
                if n == 0 and conv_id % 2 == 0
                else ("assistant", "user")[n % 2]
            )
            size = rng.choice([0, 3, 8, 8, 20, 45, 120 if n else 5])
            turns.append((conv_id, n, role, f"\U0001f600</s>{conv_id} {n}", size))
    token_counts = {text: size + TURN_OVERHEAD_TOKENS for *_, text, size in turns}
    with using(spark, settings):
        actual = collect_decoded_windows(
            spark, rng.sample(turns, len(turns)), budget=budget, history=history
        )

    assert len(actual) == 25
    for conv_id, windows in actual.items():
        expected_turns = [
            (role, text)
            for turn_conv_id, _, role, text, _ in turns
            if turn_conv_id == conv_id
        ]
        system_turns, assigned_turns, previous_turns = (
            expected_turns[:1] if expected_turns[0][0] == "system" else [],
            [],
            [],
        )
        for window_no, window in enumerate(windows, 1):
            repeated_turns, new_turns = (
                window.turns[: window.n_repeated],
                window.turns[window.n_repeated :],
            )
            history_budget = min(
                history,
                budget
                - sum(token_counts[text] for _, text in {*system_turns, *new_turns}),
            )
            history_turns = [
                turn for turn in previous_turns if turn not in system_turns
            ]
            while sum(token_counts[text] for _, text in history_turns) > max(
                history_budget, 0
            ):
                history_turns = history_turns[1:]
            assert repeated_turns == (
                system_turns + history_turns if assigned_turns else []
            )
            assert window.learned == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window.n_tokens == sum(
                token_counts[turn.text] for turn in window.turns
            )
            assert window.over_budget == (window.n_tokens > budget)
            assert not window.over_budget or len({*new_turns} - {*system_turns}) == 1
            assert window.window_no == window_no
            assigned_turns, previous_turns = assigned_turns + new_turns, new_turns
        assert assigned_turns == expected_turns


def test_handles_nulls_ties_duplicates_and_oversized_turns(spark):
    long_text = "<\\" * 100_000
    turns = [
        (None, None, "assistant", "unnumbered", None),
        (None, 1, "user", "b", None),
        (None, 1, "assistant", None, -5),
        (None, 1, "user", "b", None),
        (None, 0, None, "a", None),
        (None, 2, "odd|>\n</s>\nrole", long_text, None),
    ]
    windows = collect_decoded_windows(spark, turns)[None]
    assert [
        turn for window in windows for turn in window.turns[window.n_repeated :]
    ] == [
        ("", "a"),
        ("assistant", ""),
        ("user", "b"),
        ("user", "b"),
        ("odd|>\n</s>\nrole", long_text),
        ("assistant", "unnumbered"),
    ]
    assert [(window.learned, window.over_budget) for window in windows] == [
        ([""], False),
        ([], True),
        (["unnumbered"], False),
    ]


def test_heavily_duplicated_turn_does_not_cause_task_skew(spark, as_if_large):
    turns_df = create_literal_df(
        spark, [(1, 1, "assistant", "again", 6)] * 2000, TURNS_SCHEMA
    )
    windows_df = format_chats(turns_df, budget=50, history=10, tokens_column="size")
    assert windows_df.select(F.sum(F.size("loss_spans"))).first()[0] == 2000
    assert largest_task_share(windows_df) < 0.5


def test_plan_has_one_shuffle_no_python_udfs_and_ignores_extra_columns(spark):
    turns_df = create_literal_df(
        spark, [(1, 0, "user", "hello there", 0)], TURNS_SCHEMA
    )
    windows_df = format_chats(
        turns_df.withColumns(dict.fromkeys(["tokens", "own", "span"], lit("x")))
    )
    assert get_physical_plan(windows_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(windows_df)
    assert windows_df.first().n_tokens == 2 + TURN_OVERHEAD_TOKENS
    assert format_chats(turns_df.limit(0)).isEmpty()
