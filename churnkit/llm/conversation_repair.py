"""Mend damaged conversations with the cheapest edits.

A whole conversation is an optional system turn followed by user and assistant in
turns, or nothing. Edits keep, re-role, delete or insert turns at fixed prices. The best
choice is a shortest path through a graph whose nodes are a turn and what came before it.

A path's length is one integer. Its high digits are the cost. Its low digits have a
fixed width and spell the initials of the edits from the left, filled up with zeros at
the end, so of equally cheap paths the smaller integer is the one whose initials come
first in ASCII order. Taking minimums of integers then decides everything.

Conversations are cut into stretches of bounded length. For each, the best path from
every state to every other is found, and stretches are joined until one is left, so a
conversation of any length is spread over tasks. Only notes on the turns take part in
this; the texts follow once the edits are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.ranking import row_numbers
from churnkit.session import checkpointed

STRETCH = 1_000  # turns, or stretches, that are looked at together
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; the last comes on top for a truncated turn that stays

BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn was
STATES = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WHOLE = (START, ASSISTANT)  # where a conversation may end
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}

Path = tuple[int, str]  # cost and initials


@lru_cache(10_000)
def cheapest_edits(initials: str, faults: str) -> list[Path | None]:
    """For every pair of states, before and after, the best path through turns with these role initials.

    ``faults`` has a letter per turn: ``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none.
    """
    low = 3 * (3 * len(initials) + 4)  # bits for the initials: at most two inserted turns beside each other

    def first(letter: str, cost: int, length: int) -> int:
        """The length of a path with one more edit in front of it."""
        spelt = length & ((1 << low) - 1)
        return (((length >> low) + cost) << low) + (DIGITS[letter] << (low - 3)) + (spelt >> 3)

    def with_inserts(after: list[int | None]) -> list[int | None]:
        for _ in range(2):  # three in a row are never cheaper than one
            more = [
                [first("I", INSERT, after[to]) for (state, role), to in FOLLOWS.items() if state == before and role in "ua" and after[to] is not None]
                for before in STATES
            ]
            after = [min((x for x in [now, *new] if x is not None), default=None) for now, new in zip(after, more)]
        return after

    tables = []
    for end in STATES:
        after = with_inserts([0 if state == end else None for state in STATES])
        for initial, fault in zip(reversed(initials), reversed(faults)):
            extra = TRUNCATED if fault == "t" else 0
            before = []
            for state in STATES:
                options = [] if after[state] is None else [first("D", DELETE, after[state])]
                if fault not in "bd":
                    for (origin, role), to in FOLLOWS.items():
                        if origin == state and after[to] is not None:
                            if role == initial:
                                options.append(first("K", extra, after[to]))
                            if role in "ua":
                                options.append(first("R", REROLE + extra, after[to]))
                before.append(min(options, default=None))
            after = with_inserts(before)
        tables.append(after)

    def read(length: int | None) -> Path | None:
        if length is None:
            return None
        digits = ((length >> shift) & 7 for shift in range(low - 3, -1, -3))
        return length >> low, "".join(LETTERS[d] for d in digits if d)

    return [read(tables[end][begin]) for begin in STATES for end in STATES]


def joined(first: list[Path | None], second: list[Path | None]) -> list[Path | None]:
    """The best paths through two stretches.

    Paths of equal cost through the same turns never start with one another, since every
    further initial would be an insertion and cost more. So they keep their order whatever follows.
    """

    def between(begin: int, end: int) -> Path | None:
        pairs = ((first[4 * begin + middle], second[4 * middle + end]) for middle in STATES)
        return min(((a[0] + b[0], a[1] + b[1]) for a, b in pairs if a and b), default=None)

    return [between(begin, end) for begin in STATES for end in STATES]


SUMS = ["blank", "duplicate", "truncated", "illegal", "turns"]
SUMMARY = (
    "conv_id string, stretch long, head string, tail string, low long, high long, "
    + "".join(f"{name} long, " for name in SUMS)
    + "costs array<long>, audits array<string>"
)


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _summary(conv_id: str, stretch: int, initials: list[str], faults: str, turns: list[int]) -> dict:
    known = [t for t in turns if t is not None]
    # Longer or missing initials can't be kept, and neither can letters outside the pattern.
    paths = cheapest_edits("".join(i if i in ("s", "u", "a") else "-" for i in initials), faults)
    return {
        "conv_id": conv_id, "stretch": stretch, "head": initials[0], "tail": initials[-1],
        "low": min(known, default=None), "high": max(known, default=None), "turns": len(set(known)),
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(map(_illegal, initials, initials[1:])),
        "costs": [p[0] if p else -1 for p in paths], "audits": [p[1] if p else "" for p in paths],
    }


def _together(a: dict, b: dict) -> dict:
    """The summary of two stretches that follow each other."""
    paths = [[(c, s) if c >= 0 else None for c, s in zip(x["costs"], x["audits"])] for x in (a, b)]
    both = joined(*paths)
    out = {name: a[name] + b[name] for name in SUMS}
    out["illegal"] += _illegal(a["tail"], b["head"])
    out["turns"] -= a["high"] is not None and a["high"] == b["low"]  # numbers rise, so only these can be the same
    low, high = (a["low"] if a["low"] is not None else b["low"]), (b["high"] if b["high"] is not None else a["high"])
    return out | {
        "conv_id": a["conv_id"], "stretch": a["stretch"], "head": a["head"], "tail": b["tail"], "low": low, "high": high,
        "costs": [p[0] if p else -1 for p in both], "audits": [p[1] if p else "" for p in both],
    }


def _frame(summaries: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(summaries, columns=[field.split()[0] for field in SUMMARY.split(", ")])
    return out.astype({"low": "Int64", "high": "Int64"})


def numbered(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their ``place`` in the conversation, stored, and a note on each with its first ``fault``."""
    empty = F.lit("")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    said = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("said")]
    placed = checkpointed(row_numbers(rows.withColumn("said", said), order, "place", partition_by=["conv_id"]))
    first = placed.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("new"))
    fault = (
        F.when(F.col("text").rlike(BLANK), "b").when(F.col("new").isNull(), "d").when(~F.col("text").rlike(FINISHED), "t").otherwise("-")
    )
    return placed, placed.join(first, ["conv_id", "place"], "left").select(
        "conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )


def cheapest_repairs(notes: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per conversation the faults found, and the ``cost`` and initials (``audit``) of the cheapest edits."""
    listed = F.sort_array(F.collect_list(F.struct("place", "turn", "initial", "fault")))
    of = lambda name: F.transform("rows", lambda r: r[name])
    parts = notes.groupBy(F.col("conv_id").cast("string"), F.floor((F.col("place") - 1) / stretch).alias("stretch")).agg(listed.alias("rows"))
    parts = parts.select("conv_id", "stretch", of("initial").alias("initials"), F.array_join(of("fault"), "").alias("faults"), of("turn").cast("array<string>").alias("turns"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("conv_id", "stretch", "initials", "faults", "turns"))
            yield _frame([_summary(c, s, list(i), f, [None if t is None else int(t) for t in ts]) for c, s, i, f, ts in zip(*columns)])

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for number, parts in zip(batch["number"], batch["parts"]):
                whole, *others = parts
                for other in others:
                    whole = _together(whole, other)
                out.append({**whole, "stretch": number})
            yield _frame(out)

    found = checkpointed(parts.mapInPandas(summed, SUMMARY))
    while found.agg(F.max("stretch")).first()[0]:
        names = [c for c in found.columns if c != "stretch"]
        together = F.sort_array(F.collect_list(F.struct("stretch", *names))).alias("parts")
        groups = found.groupBy("conv_id", F.floor(F.col("stretch") / stretch).alias("number")).agg(together)
        found = checkpointed(groups.mapInPandas(merged, SUMMARY))

    ends = [F.struct(F.col("costs")[end].alias("cost"), F.col("audits")[end].alias("audit")) for end in WHOLE]
    best = F.array_min(F.filter(F.array(*ends), lambda p: p["cost"] >= 0))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0))
    return found.select(
        F.col("conv_id").cast(notes.schema["conv_id"].dataType), gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", best["cost"].alias("cost"), best["audit"].alias("audit")
    )


def edited(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn left."""

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                edits = [np.frombuffer(a.encode(), np.uint8) for a in part["audit"]]
                stays = [e != ord("D") for e in edits]
                out = pd.DataFrame(
                    {
                        "conv_id": np.repeat(part["conv_id"].to_numpy(), [len(e) for e in edits]),
                        "place": np.concatenate([np.cumsum(e != ord("I")) for e in edits]),
                        "position": np.concatenate([np.cumsum(s) for s in stays]),
                        # The last turn is the assistant's, and before it the roles alternate.
                        "reply": np.concatenate([(s.sum() - np.cumsum(s)) % 2 == 0 for s in stays]),
                        "edit": list("".join(part["audit"])),
                    }
                )
                yield out[out["edit"] != "D"]

    schema = "conv_id string, place long, position long, reply boolean, edit string"
    plan = repairs.where("audit <> ''").select(F.col("conv_id").cast("string"), "audit").mapInPandas(steps, schema)
    plan = plan.withColumn("conv_id", F.col("conv_id").cast(placed.schema["conv_id"].dataType))
    alternating = F.when(F.col("reply"), "assistant").otherwise("user")
    kept = plan.where("edit <> 'I'").join(placed.select("conv_id", "place", "role", "text"), ["conv_id", "place"])
    kept = kept.select("conv_id", "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(alternating).alias("role"), "text")
    return kept.union(plan.where("edit = 'I'").select("conv_id", "position", alternating, F.lit("")))


def repair(turns: DataFrame, stretch: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and mend them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. Turns are ordered by number, null first, then by role and text. The first
    table returned has a row per conversation: ``gaps`` in the numbers, ``blank``,
    ``duplicate`` and ``truncated`` turns (each counted for its first fault only),
    ``illegal`` neighbours, and the ``cost`` and initials (``audit``) of the edits. The
    second one has the turns of the mended conversations with their ``position``.

    Null roles and texts count as empty, and an empty text is blank. Rows without a
    ``conv_id`` belong to no conversation and are left out. Repeated rows are
    duplicates. An empty table gives two empty tables.
    """
    placed, notes = numbered(turns)
    repairs = checkpointed(cheapest_repairs(notes, stretch))
    return repairs, edited(placed, repairs)


def digests(mended: DataFrame) -> DataFrame:
    """Per conversation ``repaired_sha256``, a digest of its lines ``role:text``.

    Each conversation streams through one task, as a digest of the whole demands, and only one batch is held.
    """

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running is not None:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    ordered = mended.repartition("conv_id").sortWithinPartitions("conv_id", "position").withColumn("conv_id", F.col("conv_id").cast("string"))
    found = ordered.mapInPandas(digested, "conv_id string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(mended.schema["conv_id"].dataType))
