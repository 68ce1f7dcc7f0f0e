"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from knockwatch.llm import chat, queries
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, create_df, read_rows

FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[MORE]",
    "[TEXT]",
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "MORE]",
    "$1",
    "\n",
]


def make_conversations(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, queries.TABLES["conversations"]).repartition(3)
    )


def digests(rows) -> list[tuple]:
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    results = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        turns = [row[2:] for row in sorted(conv_rows)]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        num_messages = len(list(groupby(role for role, _ in turns)))
        results.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
                num_messages,
            )
        )
    return results


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "[INST] a<b"),
        (1, 2, "assistant", "é😀"),
    ]
    rows.append((1, 4, "user", None))
    (row,) = chat.format_conversations(make_conversations(spark, rows)).collect()
    assert (
        row.text
        == r"<s>user[TEXT][\INST] a<b</s><s>assistant[TEXT]é😀[MORE]b<\/s></s><s>user[TEXT]</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "é😀",
        r"b<\/s>",
    ] and row.n_messages == 3


def test_consecutive_same_role_turns_merge_into_one_message(spark):
    rows, expected = [], []
    for conv_id, (num_user_turns, num_assistant_turns) in enumerate(
        product((1, 15, 16, 17, 32, 50), repeat=2)
    ):
        roles = (
            ["user"] * num_user_turns + ["assistant"] * num_assistant_turns + ["user"]
        )
        rows += [(conv_id, turn, role, str(turn)) for turn, role in enumerate(roles)]
        runs = groupby(range(len(roles)), roles.__getitem__)
        text = "".join(
            f"<s>{role}[TEXT]{'[MORE]'.join(map(str, turns))}</s>"
            for role, turns in runs
        )
        expected.append((conv_id, text, 3))
    assert to_multiset(
        chat.format_conversations(make_conversations(spark, rows)),
        "conv_id",
        "text",
        "n_messages",
    ) == to_multiset(expected)


def test_sample_and_adversarial_conversations_round_trip(spark, sample_dir):
    rng = random.Random(3)
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    for turn in range(600):
        text = "".join(rng.choices([*FRAGMENTS, "\ufeff", "😀"], k=rng.randrange(6)))
        role = rng.choice(["user", "assistant", "assistant", "</s>[TEXT]", None])
        rows.append(
            (
                rng.choice([-1, -2, None, -10 - turn]),
                turn,
                role,
                rng.choice([text, text, None]),
            )
        )
    rows += [(-3, 1, "assistant", "twice")] * 2 + [
        (-3, 1, "assistant", "tied"),
        (-3, None, "user", "y" * 200_000),
    ]
    assert to_multiset(
        queries.compute_chat_digests(make_conversations(spark, rows)).drop(
            "formatted_chars"
        )
    ) == to_multiset(digests(rows))


def test_splits_large_conversation_into_segments(spark):
    turns = spark.range(30_000).selectExpr(
        "1 AS conv_id", "id AS turn", "string(id % 3 = 0) AS role", "'hi' AS text"
    )
    segments = chat.format_conversations(turns, segment_turns=1_000)
    assert to_multiset(
        segments.select("segment", F.size(chat.parse_turns(F.col("text"))))
    ) == to_multiset([(segment, 1_000) for segment in range(30)])
    assert queries.compute_chat_digests(turns).first().n_messages == 20_000


def test_segmentation_is_lossless_for_arbitrary_turn_numbers(spark):
    rng = random.Random(5)
    rows = [(7, 0, "user", "short"), (7, 1, "assistant", "one")] + [
        (3, 1, "assistant", "again")
    ] * 120
    for i in range(900):
        turn = rng.choice([None, 4, i * 10**12, -i])
        text = "".join(rng.choices([*FRAGMENTS, "😀"], k=rng.randrange(4)))
        rows.append(
            (
                rng.choice([1, None]),
                turn,
                rng.choice(["user", "assistant", None]),
                text or None,
            )
        )
    turns = make_conversations(spark, rows)

    segments = chat.format_conversations(turns, segment_turns=50)
    assert segments.agg(F.max(F.size(chat.parse_turns(F.col("text"))))).first()[0] == 50
    assert to_multiset(segments.where("is_whole"), "conv_id", "segment") == to_multiset(
        [(7, 0)]
    )
    actual = queries.compute_chat_digests(turns, segment_turns=50).drop(
        "formatted_chars", "n_messages"
    )
    assert to_multiset(actual) == to_multiset([row[:-1] for row in digests(rows)])


def test_byte_limit_splits_segments_before_turn_limit(spark):
    turns = make_conversations(
        spark, [(1, turn, "user", "x" * 996) for turn in range(20)]
    )
    segments = chat.format_conversations(turns, segment_turns=100, segment_bytes=5_000)
    sizes = segments.select("segment", F.size(chat.parse_turns(F.col("text"))))
    assert to_multiset(sizes) == to_multiset([(segment, 5) for segment in range(4)])


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    queries.compute_chat_digests(
        queries.read_table(spark, sample_dir, "conversations")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert chat.format_conversations(make_conversations(spark, [])).collect() == []
    with pytest.raises(ValueError):
        chat.ChatTemplate(opening="<<SYS>>")
