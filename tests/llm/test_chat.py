"""Chat formatting: layouts, forged markup and exact read-back. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import json

import pytest
from churnkit.llm.chat import BREAK, END, START, canonical_turns, conversation_digests, format_conversations, joined, read_turns
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, role string, text string"
NASTY = ["", "\\", "<\\|im_end|>", f"{END}{START}user{BREAK}", "[INST] <s></s> <<SYS>> [\\\\/INST]", "<", "|im_end|>", "a\nb", "日本"]


@pytest.mark.parametrize("extra", [False, True])
def test_texts_survive_the_template(spark, extra):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(NASTY)]
    rows += [(2, 0, "assistant", None), (2, 0, None, "tie"), (2, None, "system", "x"), (3, 0, f"{BREAK}odd", "y" * 50_000)]
    table = spark.createDataFrame(rows, TURNS)
    if extra:
        table = table.withColumn("record", F.lit(1)).withColumn("layout", F.lit("x"))
    found = {r["conv_id"]: r for r in conversation_digests(table).collect()}
    for conv in (1, 2, 3):
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or ""))]
        loss = "".join(text for role, text in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        r = found[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), digest(loss))
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_every_layout_gives_the_same_turns(spark):
    records = [
        {"conv_id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
        {"conv_id": 2, "conversations": [{"from": "user", "value": "hi"}, {"from": "assistant", "value": "yo"}]},
        {"conv_id": 3, "prompt": "hi", "completion": "yo"},
        {"conv_id": 4, "instruction": "hi", "input": "", "output": "yo"},
        {"conv_id": 5, "turn": 0, "role": "user", "text": "hi"},
        {"conv_id": 5, "turn": 1, "role": "assistant", "text": "yo"},
        {"conv_id": 6, "something": "else"},
        {"conv_id": 7, "prompt": None, "completion": "yo"},
    ]
    table = spark.createDataFrame([(json.dumps(r),) for r in records], "line string")
    turns = canonical_turns(table.select(F.parse_json("line").alias("record")))
    assert [r["conv_id"] for r in turns.where("layout is null").collect()] == [6]
    out = format_conversations(turns).select("conv_id", read_turns(joined(F.col("segments"))).alias("turns")).collect()
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in out}
    assert read == {i: [("user", "hi"), ("assistant", "yo")] for i in range(1, 6)} | {7: [("user", ""), ("assistant", "yo")]}
