"""Pack tokenized documents into fixed-length training sequences.

Sum-of-squares packing: every document's last, partial piece goes to the open
sequence whose fill level keeps the squared counts of open sequences per level
smallest. An array holds those counts. Such packing keeps a spread of levels
open, so later pieces find an exact fit.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_tokens long, ids binary"
)
ROWS_AT_ONCE = 2000
#: How byte-level BPE of this family splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on a million whitespace characters in a row. A run of this many counts as long.
LONG_RUN = 500_000
LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")


def byte_bpe(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """An encoder for a byte-level BPE vocabulary in the JSON form of ``tokenizers``.

    It gives the ids of that library's default settings about four times as fast.
    Texts that hold a special token's string, which becomes that token, or a very
    long run of whitespace go to the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    special = {t["content"] for t in spec["added_tokens"]}
    # The vocabulary writes bytes as visible characters: printable Latin-1 as itself, the others from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)
    }
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    library = cache(lambda: Tokenizer.from_str(tokenizer_json))  # made only if a text needs it

    def encode(text: str) -> np.ndarray:
        if any(t in text for t in special) or len(text) >= LONG_RUN and LONG_SPACE.search(text):
            return np.array(library().encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(encoding.encode_ordinary(text), dtype="<u4")

    return encode


class Packer:
    """Sequences of one partition. ``place`` and ``finish`` yield finished rows of SCHEMA."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.levels = np.zeros(size + 1, np.int64)  # open sequences per fill level
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Rows for one sequence; a piece is (doc_id, start, document's tokens, ids)."""
        sequence, offset, total = self.next_id, 0, sum(len(p[3]) for p in pieces)
        self.next_id += 1
        for doc_id, start, tokens, ids in pieces:
            yield doc_id, start, len(ids), tokens, sequence, offset, total, ids.tobytes()
            offset += len(ids)

    def level_for(self, length: int) -> int:
        """The fill level to extend; 0 opens a new sequence."""
        levels = np.flatnonzero(self.levels[: self.size - length + 1])
        if not len(levels):
            return 0
        after = levels + length
        gain = np.where(after < self.size, 2 * self.levels[after] + 1, 0) - 2 * self.levels[levels] + 1
        best = len(gain) - 1 - int(np.argmin(gain[::-1]))  # of equals, the fullest
        return int(levels[best]) if gain[best] <= 2 * self.levels[length] + 1 else 0

    def place(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        tokens, whole = len(ids), len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield from self.close([(doc_id, start, tokens, ids[start : start + self.size])])
        if whole == tokens:
            return
        length = tokens - whole
        level = self.level_for(length)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append((doc_id, whole, tokens, ids[whole:].copy()))
        if level + length == self.size:
            yield from self.close(pieces)
        else:
            self.open[level + length].append(pieces)
            self.levels[level + length] += 1

    def finish(self) -> Iterator[tuple]:
        """Close what is open: the emptiest fill the gaps of the fullest, and the last is cut at powers of two."""
        left = deque(pieces for level in sorted(self.open, reverse=True) for pieces in self.open[level])
        while left:
            pieces = left.popleft()
            gap = self.size - sum(len(p[3]) for p in pieces)
            while gap and left:
                donor = left[-1]
                doc_id, start, tokens, ids = donor.pop()
                if len(ids) > gap:
                    donor.append((doc_id, start + gap, tokens, ids[gap:]))
                    ids = ids[:gap]
                if not donor:
                    left.pop()
                pieces.append((doc_id, start, tokens, ids))
                gap -= len(ids)
            yield from self.cut(pieces) if gap else self.close(pieces)

    def cut(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Sequences whose lengths are the powers of two that add up to the pieces' length: no padding."""
        total = sum(len(p[3]) for p in pieces)
        rest = deque(pieces)
        for length in (1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1):
            own = []
            while length:
                doc_id, start, tokens, ids = rest.popleft()
                if len(ids) > length:
                    rest.appendleft((doc_id, start + length, tokens, ids[length:]))
                    ids = ids[:length]
                own.append((doc_id, start, tokens, ids))
                length -= len(ids)
            yield from self.close(own)


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Every document's tokens, each followed by ``end_id``, as pieces of sequences of ``size`` tokens.

    Returns a row per piece: the document, where the piece starts in it, its
    length, the sequence and the offset there, the sequence's tokens, and the
    ids as little-endian unsigned 32-bit integers. Nearly all sequences are
    full; the last of each partition have a power of two as length. Each
    partition packs its own documents, so nothing is shuffled.

    A null or empty text is ``end_id`` alone. Repeated rows are packed each.
    An empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    columns = [c.split()[0] for c in SCHEMA.split(", ")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_bpe(vocabulary.value)
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4")
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rows += packer.place(doc_id, np.concatenate([encode(text or ""), end]))
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        rows += packer.finish()
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(packed, SCHEMA)
