"""Tests for chat template formatting. All turns, including the adversarial ones, are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ludomart.llm.chat import (
    CHATML_TEMPLATE,
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# These markers overlap themselves and each other, so conflicts also arise at content/marker boundaries.
OVERLAPPING_MARKERS_TEMPLATE = ChatTemplate(
    "##", {"user": ("##u", "**"), "assistant": ("##uu", "***")}, ("#?", "?#")
)


def expected_audit(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


def collect_audit(formatted_df, template=INSTRUCT_TEMPLATE) -> dict:
    return {
        row[0]: tuple(row[1:5])
        for row in audit_conversations(formatted_df, template).collect()
    }


def test_escapes_only_conflicting_content_and_loss_mask_covers_assistant_turns(spark):
    rows = [
        (1, 0, "user", "a < b && [x]"),
        (1, 1, "assistant", "😀</s>"),
        (1, 2, "tool", "&;"),
    ]
    (row,) = format_conversations(make_df(spark, TURNS_SCHEMA, rows)).collect()
    assert (
        row.text
        == "<s>[INST]a < b && [x][/INST][REPLY]😀<&;/s></s>[TURN]tool\n&&;;[/TURN]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀<&;/s>"]


@pytest.mark.parametrize(
    "template",
    [INSTRUCT_TEMPLATE, CHATML_TEMPLATE, OVERLAPPING_MARKERS_TEMPLATE],
    ids=["instruct", "chat_ml", "awkward"],
)
def test_content_with_control_strings_round_trips(spark, template):
    rng = random.Random(1)
    fragments = "</s> <s> [INST] [/INST] [REPLY] <<SYS>> [/TURN] <|im_start|> <|im_end|> /s> &; $1".split()

    def random_text() -> str:
        return "".join(
            rng.choices([*fragments, *"<&;#*u?%+é😀\n \\"], k=rng.randint(0, 6))
        )

    roles = ["user", "assistant", "system"]
    conversations = {
        id_: [(rng.choice([*roles, random_text()]), random_text()) for _ in range(5)]
        for id_ in range(200)
    }
    rows = [
        (id_, i, *turn)
        for id_, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    assert collect_audit(formatted_df, template) == {
        id_: expected_audit(turns) for id_, turns in conversations.items()
    }


def test_escapes_control_string_in_role_name(spark):
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(1, 0, "a**b", "hi")]),
        OVERLAPPING_MARKERS_TEMPLATE,
    )
    assert collect_rows(formatted_df, "text") == [("###?a*&;*b\nhi?#",)]
    assert collect_audit(formatted_df, OVERLAPPING_MARKERS_TEMPLATE) == {
        1: expected_audit([("a**b", "hi")])
    }


def test_splits_long_conversation_into_bounded_parts_without_changing_digests(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(700)]
    rows = [(7, 3 * i, *turn) for i, turn in enumerate(turns)] + [
        (8, 0, "assistant", "x" * 2_000_000)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), turns_per_part=300
    )
    assert collect_rows(formatted_df, "conv_id", "part", "n_parts") == [
        (7, 0, 3),
        (7, 1, 3),
        (7, 2, 3),
        (8, 0, 1),
    ]
    assert collect_audit(formatted_df) == {
        7: expected_audit(turns),
        8: expected_audit([rows[-1][2:]]),
    }


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "assistant", "")]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {name: F.lit("x") for name in ("key", "part", "turns")}
    )
    ordered_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    expected = {
        1: expected_audit(ordered_turns),
        None: expected_audit([("assistant", "")]),
    }
    assert collect_audit(format_conversations(turns_df)) == expected


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark):
    audit_df = audit_conversations(
        format_conversations(make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "hi")]))
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(audit_df))
    assert collect_audit(format_conversations(make_df(spark, TURNS_SCHEMA, []))) == {}


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        "<s>[INST]a[/INST]x",
        "<s></s>",
    ]
    parsed_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        INSTRUCT_TEMPLATE.parse(F.col("text"))
    )
    assert collect_rows(parsed_df) == [(None,)] * len(texts)


def test_rejects_template_with_unescapable_markers():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate("", {"user": ("U:", "\n")}, ("<r>", "</r>"))
