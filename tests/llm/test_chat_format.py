"""Chat formatting: texts read back as they were, whatever they hold."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tiffin.llm import chat_format
from tiffin.llm.chat_format import INSTRUCT, format_conversations, format_digests, learned_text, read_turns

# Made-up turns: control strings, escaped ones and parts of them, in texts and in roles.
PIECES = ["</s>", "[INST] ", "[INST]", " [/INST]", "[", "<", "\\", "\\\\", "[\\INST]", "[\\\\/INST]", "<\\/s>", "</", "s>",
          "INST]", "[ROLE]", "[SAYS]", "[/ROLE]", "[SYSTEM]", "ok", " ", "\n", "ü", "天", "\x00", "$1", "/"]


def test_turns_survive_control_strings(spark):
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choice(PIECES) for _ in range(rng.randrange(n)))

    want = {i: [(rng.choice(["user", "assistant", "system", "tool", "", "*", text(4)]), text(12))
                for _ in range(rng.randrange(1, 7))] for i in range(1500)}
    rows = [(i, k, *turn, "x") for i, turns in want.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                             learned_text(F.col("segments")).alias("learned")).collect()
    assert len(got) == len(want)
    for row in got:
        assert [tuple(t) for t in row["turns"]] == want[row["conv_id"]]
        assert row["learned"] == "".join(t for role, t in want[row["conv_id"]] if role == "assistant")


def test_written_form_and_order(spark):
    cases = {
        1: (["system", "user", "assistant"], None), 2: (["user", "assistant", "user"], 4), 3: (["user", "user"], 2),
        4: (["assistant"], 1), 5: (["user", None, "assistant"], 2), 6: (["user", "assistant"] * 2000, None)}
    rows = [(i, k, role, f"t{k}") for i, (roles, _) in cases.items() for k, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in format_conversations(turns).collect()}
    assert {i: r["broken_at"] for i, r in got.items()} == {i: want for i, (_, want) in cases.items()}
    assert got[1]["formatted"] == "[SYSTEM]t0[/SYSTEM][INST] t1 [/INST]t2</s>"
    assert [tuple(s) for s in got[1]["segments"] if s["loss"]] == [("t2", True)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_digests_equal_brute_force(spark, request, folder):
    turns = spark.read.parquet(f"{request.getfixturevalue(folder)}/conversations.parquet")
    want = {}
    for r in sorted(turns.collect(), key=lambda r: (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")):
        want.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    got = format_digests(turns).collect()
    assert len(got) == len(want)
    for r in got:
        own = want[r["conv_id"]]
        learned = "".join(t for role, t in own if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(learned))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_no_and_very_long_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert format_digests(spark.createDataFrame([], schema)).collect() == []
    long = spark.createDataFrame([(None, None, None, None), (1, 0, "user", "[INST] </s>" * 300_000)], schema)
    got = {r["conv_id"]: r for r in format_digests(long).collect()}
    assert (got[None]["n_turns"], got[None]["turns_sha256"]) == (1, hashlib.sha256(b"\n\n").hexdigest())
    assert got[1]["turns_sha256"] == hashlib.sha256(b"user\n" + b"[INST] </s>" * 300_000 + b"\n").hexdigest()


def test_other_templates(spark):
    Part = chat_format.Part
    marks = INSTRUCT._replace(turns={"*": [Part("<|"), Part("{role}"), Part("|>"), Part("{text}", loss=True), Part("<|end|>")]})
    turns = spark.createDataFrame([(1, 0, "user", "a <|end|> b"), (1, 1, "bot", "|> <|")],
                                  "conv_id long, turn long, role string, text string")
    row = format_conversations(turns, marks).select(read_turns(F.col("formatted"), marks).alias("turns")).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "a <|end|> b"), ("bot", "|> <|")]
