"""Test chat formatting and lossless parsing of its output. All turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reviewlake.llm.chat import INSTRUCT_TEMPLATE, ChatTemplate, format_conversations
from reviewlake.llm.queries import digest_conversations
from reviewlake.schemas import BIGINT, TEXT, build_schema
from tests.builders import collect_sorted_rows, table, write_parquet_file
from tests.comparison import assert_matches, run_reference_sql
from tests.llm.texts import LONG_TEXT, with_conflicting_columns

TURNS_SCHEMA = build_schema(conv_id=BIGINT, turn=BIGINT, role=TEXT, text=TEXT)
NAMED_ROLES_TEMPLATE = ChatTemplate(
    "<|go|>", {}, ("<|start|>", "<|says|>", "<|end|>"), "<|more|>"
)


def turns_to_rows(turns):
    return [dict(zip(TURNS_SCHEMA.names, turn)) for turn in turns]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns = [
        (1, 3, "assistant", "b\\"),
        (1, 1, "user", "</s>"),
        (1, 2, "assistant", "👍"),
    ]
    turns += [(1, 4, "tool", None)]
    expected_text = (
        r"<s>[INST]<\/s>[/INST][REPLY]👍[MORE]b\\</s>[ROLE]tool[TEXT][/ROLE]"
    )
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, turns_to_rows(turns))
    )
    assert collect_sorted_rows(formatted_df) == [
        (1, 0, 1, expected_text, [(28, 29), (35, 38)])
    ]


@pytest.mark.parametrize(
    "template", [INSTRUCT_TEMPLATE, NAMED_ROLES_TEMPLATE], ids=["instruct", "named"]
)
def test_text_and_role_cannot_inject_control_strings(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, "\\", "\\\\", "<", "[", "|", "$1", "\n", "é", "s>"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    conversations = [
        [
            (
                rng.choice(
                    ["user", "assistant", "assistant", generate_adversarial_text()]
                ),
                generate_adversarial_text(),
            )
            for _ in range(6)
        ]
        for _ in range(100)
    ]
    turns = [
        (conv_id, index, *turn)
        for conv_id, messages in enumerate(conversations)
        for index, turn in enumerate(messages)
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, turns_to_rows(reversed(turns))), template
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id", template.read_turns(text), template.read_spans(text, spans)
    )
    assert collect_sorted_rows(parsed_df) == [
        (
            conv_id,
            messages,
            [content for role, content in messages if role == "assistant"],
        )
        for conv_id, messages in enumerate(conversations)
    ]


def test_edge_case_turns_and_long_conversation_round_trip(spark, tmp_path):
    turns = [
        (1, None, "user", "z"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    turns += [(None, 0, "assistant", "x")] * 2 + [
        (2, -1, "assistant", LONG_TEXT),
        (2, 0, "user", ""),
    ]
    turns += [
        (3, n, "assistant" if n % 3 else "user", f"[INST]{n}") for n in range(1500)
    ]
    write_parquet_file(
        tmp_path / "conversations.parquet", TURNS_SCHEMA, turns_to_rows(turns)
    )
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, turns_to_rows(turns)),
        "segment",
        "turns",
        "formatted",
    )
    assert_matches(
        digest_conversations(turns_df),
        run_reference_sql(str(tmp_path), "conversation_digests"),
    )
    assert format_conversations(turns_df).filter("conv_id = 3").count() == 3
    assert digest_conversations(table(spark, TURNS_SCHEMA, [])).collect() == []


def test_short_conversation_has_one_segment_regardless_of_turn_numbers(spark):
    turns = [(1, -1, "user", "a"), (1, 10**12, "user", "b"), (1, None, "user", "c")]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, turns_to_rows(turns))
    )
    expected_text = "<s>[INST]a[MORE]b[MORE]c[/INST]"
    assert collect_sorted_rows(formatted_df, "segment", "n_segments", "formatted") == [
        (0, 1, expected_text)
    ]


def test_segments_respect_size_limit_with_null_ids_or_turn_numbers(
    spark, like_a_cluster, tmp_path
):
    turns = [
        (None, n % 2, "assistant" if n % 2 else "user", f"é{n}") for n in range(1100)
    ]
    turns += [(1, None, "assistant", "again")] * 513 + [(2, 7, "user", "alone")]
    turns_df = table(spark, TURNS_SCHEMA, turns_to_rows(turns)).repartition(5)
    turn_count = F.size(INSTRUCT_TEMPLATE.read_turns(F.col("formatted")))
    assert collect_sorted_rows(
        format_conversations(turns_df).select("conv_id", "segment", turn_count)
    ) == [
        (None, 0, 512),
        (None, 1, 512),
        (None, 2, 76),
        (1, 0, 512),
        (1, 1, 1),
        (2, 0, 1),
    ]
    write_parquet_file(
        tmp_path / "conversations.parquet", TURNS_SCHEMA, turns_to_rows(turns)
    )
    assert_matches(
        digest_conversations(turns_df),
        run_reference_sql(str(tmp_path), "conversation_digests"),
    )


@pytest.mark.parametrize("separator", ["[INST]", "]x", "a\\b", "|", "xx", "INST"])
def test_rejects_ambiguous_control_strings(separator):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, separator=separator)
