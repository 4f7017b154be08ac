"""Tests for chat formatting. All chat turns are synthetic."""

import random

from pyspark.sql.functions import col

from potsync.llm.chat import format_conversations, extract_loss_texts, parse_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def format_and_collect(spark, rows):
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    turns = parse_turns(col("formatted"))
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"))
    return {
        row[0]: row[1:]
        for row in formatted.select("conv_id", turns, loss_texts).collect()
    }


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "a <b> </turn>"),
        (1, 0, "user", "é"),
        (1, 1, "user", "two"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 turns", "2 formatted", "3 pages"
    )
    (conversation,) = format_conversations(turns).collect()
    assert conversation.formatted == (
        "<turn>user<text>é<text>two</turn>\n<turn>assistant<text>a <b> <\\/turn></turn>\n"
    )
    assert conversation.loss_spans == [(56, 14)]


def test_round_trip_preserves_text_across_conversation_lengths(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<text>",
        "<",
        "\\",
        "turn>",
        "text>",
        "/",
        "😀",
        "$1",
    ]
    roles = ["assistant", "assistant", "user", "", "<text>x</turn>\n"]
    conversations = {
        size: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
            for n in range(size)
        ]
        for size in (1, 2, 63, 64, 65, 128, 129, 20_000)
    }
    conversations[0] = [("assistant", "long <text> " * 200_000)]
    rows = [
        (k, n, *turn)
        for k, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    assert format_and_collect(spark, rows) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_long_run_of_same_role_turns_stays_in_one_block(spark):
    turns = spark.createDataFrame([(1, n, "user", "x") for n in range(200)], SCHEMA)
    assert (
        format_conversations(turns).first().formatted
        == f"<turn>user{'<text>x' * 200}</turn>\n"
    )


def test_turns_per_part_splits_conversation(spark):
    turns = spark.createDataFrame([(1, n, "user", str(n)) for n in range(3)], SCHEMA)
    parts = format_conversations(turns, turns_per_part=2).select("part", "formatted")
    assert sorted(parts.collect()) == [
        (0, "<turn>user<text>0<text>1</turn>\n"),
        (1, "<turn>user<text>2</turn>\n"),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "c"),
    ]
    rows += [(1, 2, "assistant", None), *[(None, 0, "assistant", "twice")] * 2]
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("", "c"),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert format_and_collect(spark, rows) == {
        1: (turns, [""]),
        None: ([("assistant", "twice")] * 2, ["twice"] * 2),
    }
    assert format_and_collect(spark, []) == {}


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    formatted = format_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
