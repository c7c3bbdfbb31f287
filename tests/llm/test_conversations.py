"""Conversation repair on turns made up for the tests."""

from __future__ import annotations

import random

from candlewick.llm.conversations import FINISHED, GUESS, costs_again, costs_before, digest_messages, repair_conversations, trace

RNG = random.Random(2)


def repaired(spark, rows, schema="conv_id long, turn long, role string, text string"):
    result = repair_conversations(spark.createDataFrame(rows, schema))
    found = {r[0]: r.asDict() for r in result.conversations.collect()}
    lines = {i: [] for i in found}
    for r in sorted(result.messages.collect(), key=lambda r: r.place):
        lines[r[0]].append(f"{r.role}:{r.text}")
    return found, lines


def test_each_edit(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes."),  # nothing to do
            (2, 0, "user", "Hi!"), (2, 1, "user", "So?"),  # the second becomes the answer
            (3, 0, "user", "Hi!"), (3, 4, "assistant", " \n"), (3, 5, "user", "Hi!"), (3, 6, "assistant", "cut o"),
            (4, None, "user", "Alone."), (5, 3, None, None), (None, 1, "tool", "x.")]
    found, lines = repaired(spark, rows)
    assert {i: r["audit"] for i, r in found.items()} == {1: "KKK", 2: "KR", 3: "KDDK", 4: "KI", 5: "D", None: "D"}
    assert {i: r["cost"] for i, r in found.items()} == {1: 0, 2: 2, 3: 7, 4: 2, 5: 3, None: 3}
    assert lines == {1: ["system:Be kind.", "user:Hi!", "assistant:Yes."], 2: ["user:Hi!", "assistant:So?"], 3: ["user:Hi!", "assistant:cut o"],
                     4: ["user:Alone.", "assistant:"], 5: [], None: []}
    assert [found[3][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [3, 1, 1, 1, 0]


def test_one_long_conversation_is_cut_into_chunks_without_a_difference(spark):
    rows = [(9, k // 2, RNG.choice(["system", "user", "assistant", "tool"]), RNG.choice([f"{k}.", f"{k}", "same.", ""])) for k in range(700)]
    rows += [(9, 500, "user", "copied.")] * 300 + [(k, 0, "user", "first.") for k in range(10, 40)]
    whole = repaired(spark, rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert repaired(spark, rows) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert whole[0][9]["duplicate"] >= 299 and len(whole[0]) == 31


def test_costs_from_a_guess_converge():
    codes = "".join(RNG.choices("suaoSUAOx", k=5000))
    found = costs_before(codes, GUESS)
    assert found == costs_before(codes, FINISHED) == costs_again(codes, GUESS, found, FINISHED)
    edits, cost, _ = trace(codes, 0, FINISHED)
    assert len(edits) == 5000 and cost > 0


def test_empty_table_and_clashing_columns(spark):
    schema = "conv_id string, turn int, role string, text string, who int, chunk string, message string, codes int"
    found, lines = repaired(spark, [], schema)
    assert found == lines == {}
    found, _ = repaired(spark, [("a", 1, "user", "Hi.", 1, "c", "m", 2)], schema)
    assert found["a"]["audit"] == "KI"
    assert digest_messages(repair_conversations(spark.createDataFrame([], schema)).messages).isEmpty()
