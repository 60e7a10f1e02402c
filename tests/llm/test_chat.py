"""Tests for chat formatting using an independent parser. All turns, including the adversarial ones, are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from candlehouse.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_conversations
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_physical_plan

CUSTOM_TEMPLATE = ChatTemplate("<|im_start|>", " says\n", "<|im_end|>")


def make_turns_df(spark, rows):
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int32(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def unescape(field, *delimiters):
    return re.sub(
        rf"\\([\\{re.escape(''.join(delimiter[1] for delimiter in delimiters))}])",
        r"\1",
        field,
    )


def parse(rendered, template=DEFAULT_TEMPLATE):
    start = template.start
    separator = template.separator
    end = template.end
    turns = []
    while rendered:
        assert rendered.startswith(start)
        role, rendered = rendered.removeprefix(start).split(separator, 1)
        text, rendered = rendered.split(f"{end}\n", 1)
        assert not any(
            delimiter in field for delimiter in (start, end) for field in (role, text)
        )
        turns.append(
            (unescape(role, start, end, separator), unescape(text, start, end))
        )
    return turns


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CUSTOM_TEMPLATE])
def test_adversarial_turns_round_trip_and_loss_spans_cover_only_assistant_text(
    spark, template
):
    rng = random.Random(0)
    delimiters = (template.start, template.separator, template.end)
    fragments = [
        fragment
        for delimiter in delimiters
        for fragment in (delimiter, delimiter[0], delimiter[1:], delimiter[:-1])
    ]

    def make_adversarial_text():
        return "".join(
            rng.choices(
                [*fragments, "\\", "\\", "\n", "a", "$1", "\U0001f4c8"],
                k=rng.randrange(7),
            )
        )

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(1500)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    records = (
        format_conversations(make_turns_df(spark, rows), template)
        .orderBy("conv_id")
        .collect()
    )
    assert [parse(record.text, template) for record in records] == conversations
    for record, turns in zip(records, conversations):
        span_texts = (
            record.text[start : start + length] for start, length in record.loss_spans
        )
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert [
            unescape(text, template.start, template.end) for text in span_texts
        ] == assistant_texts


def test_escapes_turns_only_where_needed(spark):
    texts = [r"C:\temp", r"C:\temp </turn>", r"\### Assistant: ok"]
    turns_df = make_turns_df(
        spark, [(1, turn_index, "user", text) for turn_index, text in enumerate(texts)]
    )
    (record,) = format_conversations(turns_df).collect()
    assert record.text.splitlines() == [
        r"### user: C:\temp</turn>",
        r"### user: C:\temp <\/turn></turn>",
        r"### user: \\#\## Assistant: ok</turn>",
    ]
    assert record.escaped_turns == 2


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = generate_text(100_000, "long turn")
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *2 * [(1, 5, "assistant", "a")],
        (1, -2, None, None),
    ]
    records_df = format_conversations(
        make_turns_df(spark, [*rows, (None, 0, "assistant", long_text)])
    ).orderBy("conv_id", "part")
    assert [
        (record.conv_id, parse(record.text)) for record in records_df.collect()
    ] == [
        (None, [("assistant", long_text)]),
        (1, [("", ""), ("assistant", "a"), ("assistant", "a"), ("user", "b")]),
        (1, [("user", "last")]),
    ]


def test_splits_long_conversation_into_ordered_bounded_parts(spark):
    rows = [
        (1, min(turn_index, 30), "user", f"{turn_index + 20:03}")
        for turn_index in range(-20, 60)
    ]
    records = (
        format_conversations(make_turns_df(spark, rows), turns_per_record=8)
        .orderBy("part")
        .collect()
    )
    parts = [parse(record.text) for record in records]
    assert max(map(len, parts)) == 8
    assert [(record.part, record.parts) for record in records] == [
        (part, len(parts)) for part in range(len(parts))
    ]
    assert [turn for part in parts for turn in part] == [row[2:] for row in rows]


def test_plan_has_no_python_udfs_and_empty_input_returns_no_records(spark):
    plan = get_physical_plan(
        format_conversations(make_turns_df(spark, [(1, 0, "user", "hello")]))
    )
    assert not re.search("Python|Pandas|Arrow", plan)
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_template_rejects_unescapable_delimiters():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator=":")
