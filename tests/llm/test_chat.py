"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from shoptrail.llm import chat
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.corpus import table

pytestmark = pytest.mark.usefixtures("few_partitions")

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_renders_markers_escapes_and_loss_flags_without_udfs(spark, capsys):
    rows = [
        (1, 2, "assistant", "a\\</s>"),
        (1, 0, "system", None),
        (1, 1, "user", "[INST]"),
    ]
    rendered_df = chat.render(
        chat.format_segments(table(spark, TURN_SCHEMA, rows, "state", "position"))
    )
    (row,) = to_records(rendered_df)
    assert (
        row["formatted"] == r"<<SYS>>  <</SYS>>[INST] [\INST] [/INST]<s> a\\<\/s> </s>"
    )
    assert [segment["segment"] for segment in row["segments"] if segment["loss"]] == [
        r"a\\<\/s>"
    ]
    rendered_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_state_machine_accepts_only_declared_role_transitions(spark):
    cases = {
        "system user assistant user assistant": (True, None),
        "user assistant tool tool assistant": (True, None),
        "user assistant user": (False, None),
        "assistant": (False, 0),
        "user user assistant": (False, 1),
        "user assistant system user assistant": (False, 2),
        "user assistant <end>": (False, 2),
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    rendered_df = chat.render(chat.format_segments(table(spark, TURN_SCHEMA, rows)))
    actual = to_sorted_tuples(rendered_df, "conv_id", "accepted", "first_rejected")
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.usefixtures("small_keys_are_hot")
def test_adversarial_and_edge_case_turns_round_trip_with_hot_keys(spark):
    rng = random.Random(8)
    fragments = [
        *chat.INSTRUCT_TEMPLATE.controls(),
        "\\",
        "<",
        "[",
        "/s>",
        " ",
        "\n",
        "$1",
        "🙂",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", "tool", "", None, "[SAYS] \\ critic"]
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randint(0, 6)))] * 9]
            ),
        )
        for _ in range(300)
    ]
    rows += [*rows[:10], (4, 0, "assistant", "</s> " * 200_000)]
    parsed_df = chat.render(
        chat.format_segments(table(spark, TURN_SCHEMA, rows))
    ).select(
        "conv_id",
        chat.parse_turns(col("formatted")).alias("turns"),
        chat.extract_trainable_text(col("segments")).alias("learnt"),
    )
    actual = to_sorted_tuples(parsed_df)
    assert len(actual) == 5
    for conv_id, turns, trainable_text in actual:
        expected = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        assert turns == [{"role": role, "text": text} for *_, role, text in expected]
        assert trainable_text == "".join(
            text for *_, role, text in expected if role == "assistant"
        )


def test_custom_template_supports_trainable_end_marker_and_pagination(spark):
    roles = {
        "q": chat.Role("<|q|>", "<|end|>"),
        "a": chat.Role("<|a|>", "<|end|>", True, True),
    }
    template = chat.ChatTemplate(
        roles, {chat.START: ("q",), "q": ("a",), "a": ("q", chat.END)}
    )
    turns_df = table(
        spark,
        TURN_SCHEMA,
        [(1, turn, role, str(turn)) for turn, role in enumerate("qaqa")],
    )
    pages_df = chat.render(
        chat.format_segments(turns_df, template), template, page_turns=2
    )
    trainable_text = chat.extract_trainable_text(col("segments"), template)
    assert to_sorted_tuples(
        pages_df.select("page", "formatted", trainable_text, "accepted")
    ) == [
        (0, "<|q|> 0 <|end|><|a|> 1 <|end|>", "1 <|end|>", True),
        (1, "<|q|> 2 <|end|><|a|> 3 <|end|>", "3 <|end|>", True),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"divider": "a b"},
        {"divider": "INST"},
        {"divider": "<s>"},
        {"transitions": {"nobody": ()}},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCT_TEMPLATE, **change)


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.render(chat.format_segments(table(spark, TURN_SCHEMA, []))).collect() == []
    )
