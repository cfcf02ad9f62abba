"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from ledgersieve.llm.chat import ChatTemplate, expand_replies, trainable_text
from ledgersieve.llm.queries import chat_audit
from tests.llm.texts import LONG_TEXT, get_executed_plan
from tests.support import create_df, group_rows, collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"
OTHER_TEMPLATE = ChatTemplate("<|start|>", "<|text|>", "<|end|>", ())


def test_creates_one_example_per_reply_with_prior_turns_as_context(spark):
    messages = [
        ("user", "a"),
        ("assistant", "b😀"),
        ("user", "</s>"),
        ("assistant", "d"),
        ("user", "e"),
    ]
    turns_df = create_df(
        spark,
        SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
    )
    first = "<s>user[TEXT]a</s><s>assistant[TEXT]b😀</s>"
    second = first + "<s>user[TEXT]<\\/s></s><s>assistant[TEXT]d</s>"
    examples_df = expand_replies(turns_df).select("n_turns", "text", trainable_text())
    assert collect_tuples(examples_df) == [(2, first, "b😀"), (4, second, "d")]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(examples_df))


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_turns_and_replies_round_trip_with_adversarial_content(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, *"<>[]/\\|s\n$😀", "<\\/s>", "INST"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(
                ["user", "assistant", "assistant", None, generate_adversarial_text()]
            ),
            rng.choice(
                [
                    None,
                    generate_adversarial_text(),
                    generate_adversarial_text(),
                    generate_adversarial_text(),
                ]
            ),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (70, 0, "assistant", LONG_TEXT), (71, 0, "user", None)]
    rows += [(72, turn, "assistant", str(turn)) for turn in range(100)]
    expected = {}
    for conv_id, conv_rows in group_rows(rows, lambda row: row[0]).items():
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for _, n, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        replies = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_hash, replies_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        expected[conv_id] = (len(turns), transcript_hash, len(replies), replies_hash)
    conflicting_columns = dict.fromkeys(
        ["n_turns", "body", "shown", "is_reply", "first"], lit("x")
    )
    audit_df = chat_audit(
        create_df(spark, SCHEMA, rows).withColumns(conflicting_columns), template
    )
    assert {row[0]: row[1:5] for row in collect_tuples(audit_df)} == expected


def test_long_conversation_examples_are_spread_across_partitions(spark):
    turns_df = create_df(
        spark, SCHEMA, [(1, turn, "assistant", "x") for turn in range(400)]
    )
    rows = (
        expand_replies(turns_df)
        .select("n_turns", spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.n_turns for row in rows) == list(range(1, 401))
    assert len({row.task for row in rows}) > 2


def test_empty_input_returns_no_examples(spark):
    assert (
        expand_replies(create_df(spark, SCHEMA, []), keep_unanswered=True).count() == 0
    )


@pytest.mark.parametrize("closing", ["\n", "<<end>>", "\\end"])
def test_rejects_templates_that_cannot_round_trip(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
