"""Tests for chat formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, parse_json, regexp_count

from tests.llm.support import get_physical_plan, with_clashes
from tests.support import assert_rows
from tidewatch.llm import chat
from tidewatch.llm.chat import FieldMapping, ChatLayout, MessageMapping, ChatTemplate

EXPECTED_TURNS = [["user", "Q"], ["assistant", "A"]]


def run_format_records(spark, records, **options):
    rows = [*enumerate(json.dumps(r) if isinstance(r, dict) else r for r in records)]
    records_df = spark.createDataFrame(rows, "id int, record string").withColumn(
        "text", lit("stale")
    )
    return chat.format_records(with_clashes(records_df), **options)


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalises_every_layout_to_canonical_turns(spark):
    sharegpt_turns = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    nested_turns = [
        {"author": {"role": role}, "content": {"text": text}}
        for role, text in EXPECTED_TURNS
    ]
    cases = [
        (as_messages(EXPECTED_TURNS), "messages", EXPECTED_TURNS),
        (as_messages([[None, None]]), "messages", [["", ""]]),
        (
            {"conversations": sharegpt_turns, "system": "S"},
            "conversations",
            [["system", "S"], *EXPECTED_TURNS],
        ),
        ({"dialog": {"turns": nested_turns}}, "dialog.turns", EXPECTED_TURNS),
        (
            {"prompt": "Q", "completion": "A", "messages": None},
            "prompt_completion",
            EXPECTED_TURNS,
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            EXPECTED_TURNS,
        ),
        (
            {"question": "Q", "context": "C", "answer": 4},
            "question_answer",
            [["user", "Q\n\nC"], ["assistant", "4"]],
        ),
    ]
    result_df = run_format_records(spark, [record for record, *_ in cases])
    assert_rows(
        result_df.select("id", "layout", "turns"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_keeps_unknown_and_malformed_records_with_null_output(spark):
    ambiguous_record = {"prompt": "Q", "completion": "A", **as_messages(EXPECTED_TURNS)}
    records = [
        None,
        "",
        "{",
        "3",
        "[1]",
        {},
        {"prompt": "Q"},
        {"messages": [{"by": "x"}]},
        ambiguous_record,
    ]
    result_df = run_format_records(spark, records).select(
        "layout", "turns", "text", "loss_spans"
    )
    assert_rows(result_df, [(None,) * 4] * len(records))
    assert run_format_records(spark, []).count() == 0


def test_fingerprint_ignores_field_order_values_and_extra_fields(spark):
    records = [
        {"prompt": "a", "response": "b"},
        {"x": {"prompt": 1}, "response": "", "prompt": ""},
    ]
    baseline, same_layout, other_layout = run_format_records(
        spark, [*records, {"prompt": "a", "completion": "b"}]
    ).collect()
    assert baseline.fingerprint == same_layout.fingerprint != other_layout.fingerprint
    record = parse_json(
        lit('{"a": [{"b": [1, 2]}, {"c": null}], "d": {"e": 1}, "f": null}')
    )
    paths_df = spark.range(1).select(chat.field_paths(record, 4))
    assert_rows(paths_df, [(["a[].b[]", "a[].c", "d.e"],)])


def test_supports_custom_layout_and_template(spark):
    layout = ChatLayout(
        "log",
        [FieldMapping("system", ["meta.rules"]), MessageMapping("log", "by", "said")],
    )
    template = ChatTemplate("<|start|>", "\n", "<|end|>")
    record = {"meta": {"rules": "S"}, "log": [{"by": "assistant", "said": "🧊<|end|>"}]}
    result_df = run_format_records(spark, [record], layouts=[layout], template=template)
    expected_text = "<|start|>system\nS<|end|>\n<|start|>assistant\n🧊\\2<|end|>\n"
    assert_rows(result_df.select("text", "loss_spans"), [(expected_text, [[44, 47]])])


def test_adversarial_text_round_trips_without_injecting_turns(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [*"\\23#: \n🧊", "\\0", "\\1", "### ", "</turn>", "</", "turn>"]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            [
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            ]
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    chats.append([["assistant", "</turn>\n" * 200_000]])
    text, spans = col("text"), col("loss_spans")
    parsed_df = run_format_records(spark, map(as_messages, chats)).select(
        "id",
        template.parse(text),
        template.loss_text(text, spans),
        *(regexp_count(text, lit(marker)) for marker in ("### ", "</turn>")),
    )
    loss_texts = (
        "".join(content for role, content in turns if role == "assistant")
        for turns in chats
    )
    expected = (
        (n, turns, loss_text, len(turns), len(turns))
        for n, (turns, loss_text) in enumerate(zip(chats, loss_texts))
    )
    assert_rows(parsed_df, expected)


@pytest.mark.parametrize(
    "options", [{"closing": "##"}, {"escape": "7"}, {"opening": "\\x"}]
)
def test_rejects_ambiguous_markers(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)


def test_aggregates_messages_into_ordered_parts_of_bounded_size(spark):
    rows = [
        (1, 2, "c", "x"),
        (1, 1, "b", None),
        (1, 1, "a", "y"),
        (1, 1, "a", "y"),
        (None,) * 4,
    ]
    messages_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    parts_df = chat.aggregate_messages(
        with_clashes(messages_df).withColumn("part", lit("x")), 2
    )
    first_part = [["a", "y"], ["a", "y"], ["b", ""]]
    assert_rows(
        parts_df, [(1, 0, first_part), (1, 1, [["c", "x"]]), (None, None, [["", ""]])]
    )
