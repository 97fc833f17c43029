"""Format conversations for training, whatever layout they come in.

A record's layout is known by its fingerprint, a hash of its nested field paths.
It selects a declarative mapping to canonical turns: conversation, turn number,
role, text. Turns are then written with a template whose control strings can't
be forged, since a control string inside a text is escaped, and can be read
back without loss. Everything is Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: This template's control strings and those of other common ones, each as first character and rest.
CONTROL = r"([<\[])(\\*)(\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"
ESCAPED = r"([<\[])\\(\\*)(\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"


@dataclass(frozen=True)
class Layout:
    """``paths``: the field paths as Spark writes a variant's schema, without scalar types.

    ``turns``: an SQL expression for the record's turns, over the variant ``record``.
    """

    name: str
    paths: str
    turns: str


def _messages(items: str, role: str, text: str) -> str:
    entries = f"variant_get(record, '$.{items}', 'array<struct<{role} string, {text} string>>')"
    return f"transform({entries}, (m, i) -> struct(CAST(i AS long) AS turn, m.{role} AS role, m.{text} AS text))"


def _pair(user: str, answer: str) -> str:
    return (
        f"array(struct(0L AS turn, 'user' AS role, {user} AS text),"
        f" struct(1L AS turn, 'assistant' AS role, variant_get(record, '$.{answer}', 'string') AS text))"
    )


_GET = "variant_get(record, '$.{}', 'string')".format
LAYOUTS = (
    Layout(
        "turn rows",
        "OBJECT<conv_id, role, text, turn>",
        f"array(struct(variant_get(record, '$.turn', 'long') AS turn, {_GET('role')} AS role, {_GET('text')} AS text))",
    ),
    Layout("messages", "OBJECT<conv_id, messages: ARRAY<OBJECT<content, role>>>", _messages("messages", "role", "content")),
    Layout("from and value", "OBJECT<conv_id, conversations: ARRAY<OBJECT<from, value>>>", _messages("conversations", "`from`", "value")),
    Layout("prompt", "OBJECT<completion, conv_id, prompt>", _pair(_GET("prompt"), "completion")),
    Layout(
        "instruction",
        "OBJECT<conv_id, input, instruction, output>",
        _pair(f"concat_ws('\\n', {_GET('instruction')}, nullif({_GET('input')}, ''))", "output"),
    ),
)


def fingerprint(record: Column) -> Column:
    """A hash of a variant's nested field paths; types of plain values don't count."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z_]+(\([0-9,]+\))?", "")
    return F.xxhash64(paths)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns (conv_id, turn, role, text, layout) of ``records`` (a variant column ``record``).

    Records may differ in layout from row to row. One of an unknown layout
    gives a single row whose layout is null, so that it can be counted and
    looked into; such rows and conversations without turns format to nothing.
    """
    found = records.select("record", fingerprint(F.col("record")).alias("print"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<turn long, role string, text string>>")
    for layout in layouts:
        own = F.col("print") == F.xxhash64(F.lit(layout.paths))
        name, turns = F.when(own, layout.name).otherwise(name), F.when(own, F.expr(layout.turns)).otherwise(turns)
    return found.select(
        F.expr("try_variant_get(record, '$.conv_id', 'long')").alias("conv_id"), name.alias("layout"), F.explode_outer(turns).alias("t")
    ).select("conv_id", "t.turn", "t.role", "t.text", "layout")


def turn_records(rows: DataFrame) -> DataFrame:
    """A table with a row per turn (conv_id, turn, role, text; others are left out) as records."""
    columns = [F.col(c) for c in ("conv_id", "turn", "role", "text")]
    return rows.select(F.to_variant_object(F.struct(*columns)).alias("record"))


def escape(text: Column) -> Column:
    """One more backslash after the first character of every control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """A row per conversation: ``conv_id`` and ``segments`` (text, trained), whose texts joined are the output.

    The loss covers the ``trained`` segments: every assistant text, and nothing
    of the markup. Turns are ordered by number, then role, then text; a null
    number comes first, null roles and texts are empty. Repeated turns stay.
    """
    empty = F.lit("")
    kept = turns.where(F.col("layout").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    written = lambda t: F.array(
        segment(F.concat(F.lit(START), escape(t["role"]), F.lit(BREAK)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)),
    )
    return kept.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", written)).alias("segments")
    )


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, exactly as they were."""
    parts = F.split(formatted, r"<\|im_end\|>")
    turns = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(START) + 1, 1 << 30), BREAK, 1)).alias("role"),
            unescape(F.substring_index(t, BREAK, -1)).alias("text"),
        ),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format the conversations of ``rows`` (a row per turn) and digest what can be read back.

    Per conversation: its turns and a digest of their roles and texts, the
    characters under the loss and a digest of them, and the output's length.
    """
    out = format_conversations(canonical_turns(turn_records(rows)))
    loss = unescaped_loss(F.col("segments"))
    read = out.select("conv_id", joined(F.col("segments")).alias("formatted"), loss.alias("loss"))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.withColumn("turns", turns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def unescaped_loss(segments: Column) -> Column:
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
