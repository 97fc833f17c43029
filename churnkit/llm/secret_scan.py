"""Find secrets in texts, also where they hide under layers of encoding.

Every text starts a worklist. Each layer on it is searched for secrets, then
decoded further: percent and Unicode escapes down to the last level, base64 runs,
also those broken into lines, and compressed data inside those, piece by piece. A
decoded layer joins the worklist unless the same content from the same place was
there before, so the work ends when nothing new appears. Every find is mapped back
to the characters of the original text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # greedy, so the same runs as of any length with the short ones dropped

ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}")
#: Escapes are made of these characters only, so nested ones can't reach beyond such a run.
ESCAPED = re.compile(r"[%\\u0-9A-Fa-f]*(?:%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4})[%\\u0-9A-Fa-f]*")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Lines that may continue each other's base64. Nothing is tried twice, so long runs cost linear time.
LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
#: Compressed data may start after a separator inside a longer run.
PACKED = re.compile(r"(?<=[/_-])(?:H4sI|eJ|eN|eA|eF)")
#: Inflated data is searched in pieces of this size that overlap by OVERLAP.
PIECE, OVERLAP = 16 << 20, 1 << 20

Span = tuple[str, int, int]
Locate = Callable[[int, int], tuple[int, int]]


@dataclass
class Layer:
    text: str
    locate: Locate  # a range of this text -> the range of the original text


def matches(text: str) -> Iterator[Span]:
    """Secrets spelt out in ``text``: leftmost, without overlaps within a kind, code points, end exclusive."""
    for m in ASSIGNED.finditer(text):
        if len(m[2]) >= 12:
            yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS_KEY.finditer(text):
            if m.end() - m.start() >= 18:
                yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def unescaped(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """The characters of a run of escapes with every level resolved, each with the range it stands in.

    Characters go onto a stack. As soon as the last ones spell an escape, its value takes
    their place and can complete another one, so any depth takes time in proportion to the run.
    """
    stack: list[tuple[str | int, int, int]] = []  # a number is one byte of a longer character
    for at in range(start, end):
        stack.append((text[at], at, at + 1))
        while True:
            tail = [s[0] if isinstance(s[0], str) else " " for s in stack[-6:]]
            if ESCAPE.fullmatch(last := "".join(tail[-3:])):
                value, size = int(last[1:], 16), 3
                new: str | int = chr(value) if value < 128 else value
            elif ESCAPE.fullmatch(last := "".join(tail)):
                new, size = chr(int(last[2:], 16)), 6
            else:
                break
            stack[-size:] = [(new, stack[-size][1], stack[-1][2])]
    for many, group in groupby(stack, key=lambda s: isinstance(s[0], int) or "\ud800" <= s[0] <= "\udfff"):
        parts = list(group)
        if many:
            data = b"".join(bytes([v]) if isinstance(v, int) else v.encode("utf-16-be", "surrogatepass") for v, _, _ in parts)
            whole = data.decode("utf-8" if isinstance(parts[0][0], int) else "utf-16-be", "replace")
            yield whole, parts[0][1], parts[-1][2]
        else:
            yield from parts


def without_escapes(layer: Layer) -> Layer | None:
    """The whole layer with its escapes resolved."""
    out: list[str] = []
    at: list[tuple[int, int, int]] = []  # position here, start and end there; start == end: plain text
    here = there = 0
    for m in ESCAPED.finditer(layer.text):
        out.append(layer.text[there : m.start()])
        at.append((here, there, there))
        here += len(out[-1])
        for piece, start, end in unescaped(layer.text, *m.span()):
            out.append(piece)
            at.append((here, start, end))
            here += len(piece)
        there = m.end()
    if not out:
        return None
    at.append((here, there, there))
    out.append(layer.text[there:])
    starts = [a[0] for a in at]

    def locate(start: int, end: int) -> tuple[int, int]:
        own, first, last = at[bisect_right(starts, start) - 1]
        begin = first if last > first else first + start - own
        own, first, last = at[bisect_right(starts, end - 1) - 1]
        return layer.locate(begin, last if last > first else first + end - own)

    return Layer("".join(out), locate)


def wrapped_runs(text: str) -> Iterator[list[list[tuple[int, int]]]]:
    """For each base64 run broken into lines, the ways to read it, longest first, as the spans of its lines.

    The lines have one width. A shorter one before or after them can be part of the run or a word of its own.
    """
    for m in LINES.finditer(text):
        lines = [line.span() for line in LINE.finditer(text, *m.span())]
        first = 0
        for width, group in groupby(end - start for start, end in lines):
            last = first + len(list(group))
            shorter = lambda i: int(0 <= i < len(lines) and lines[i][1] - lines[i][0] < width)
            ways = [
                lines[first - head : last + tail]
                for head in range(shorter(first - 1), -1, -1)
                for tail in range(shorter(last), -1, -1)
            ]
            yield [way for way in ways if len(way) > 1 and way[-1][1] - way[0][0] >= 16]
            first = last


def bytes_of(run: str) -> bytes:
    run = run.rstrip("=")
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4), validate=True)


def inflated(data: bytes) -> Iterator[str]:
    """The text in compressed ``data``, in overlapping pieces; nothing if it isn't compressed text.

    Further members of the data follow the first, and what is damaged ends it.
    """
    decode, text = codecs.getincrementaldecoder("utf-8")().decode, ""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0:
        inflater = zlib.decompressobj(wbits=47)
        while data and not inflater.eof:
            try:
                text += decode(inflater.decompress(data, PIECE))
            except (zlib.error, UnicodeDecodeError):
                data = b""
                break
            data = inflater.unconsumed_tail
            if len(text) >= PIECE:
                yield text
                text = text[-OVERLAP:]
        data = inflater.unused_data if inflater.eof else b""
    if text:
        yield text


def from_base64(layer: Layer) -> Iterator[Layer]:
    """The texts that base64 runs hold, inflated if compressed."""
    for ways in chain(([[m.span()]] for m in BASE64.finditer(layer.text)), wrapped_runs(layer.text)):
        for lines in ways:
            run = "".join(layer.text[start:end] for start, end in lines)
            try:
                data = bytes_of(run)
            except binascii.Error:
                continue
            packed = False
            for text in inflated(data):
                packed = True
                yield Layer(text, located(layer, lines, whole=True))
            if packed:
                break
            try:
                text = data.decode("utf-8")
            except UnicodeDecodeError:
                continue
            yield Layer(text, located(layer, lines, whole=not text.isascii()))
            break
        else:
            if len(ways) == 1:
                yield from inside_run(layer, *ways[0][0])


def inside_run(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """What a run holds whose base64 starts further inside, as after a part of a web address.

    Text shows up in one of the four alignments, whatever stands before it; a byte is a
    character here, since secrets are ASCII. Compressed data has to start at its first byte.
    """
    run = layer.text[start:end]
    for skipped in range(4):
        try:
            yield Layer(bytes_of(run[skipped:]).decode("latin-1"), located(layer, [(start + skipped, end)], whole=False))
        except binascii.Error:
            continue
    for m in PACKED.finditer(run):
        try:
            head = bytes_of(run[m.start() : m.start() + 64])
            if any(True for _ in inflated(head)):  # tells compressed text from chance without reading on
                for text in inflated(bytes_of(run[m.start() :])):
                    yield Layer(text, located(layer, [(start + m.start(), end)], whole=True))
        except binascii.Error:
            continue


def located(layer: Layer, lines: list[tuple[int, int]], whole: bool) -> Locate:
    """From a text decoded from ``lines`` to the original: to all of the lines, or to the characters that hold a range."""
    if whole:
        return lambda start, end: layer.locate(lines[0][0], lines[-1][1])
    begins = [0, *accumulate(end - start for start, end in lines)][:-1]

    def place(i: int) -> int:
        line = bisect_right(begins, i) - 1
        return lines[line][0] + i - begins[line]

    # Three bytes stand in four characters.
    return lambda start, end: layer.locate(place(start * 4 // 3), place(-(-end * 4 // 3) - 1) + 1)


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Finds in the text itself, and all finds with those of decoded layers.

    Both lists are ordered by start, then kind, and hold no repeats.
    """
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])

    def decoded(layer: Layer) -> Iterator[Layer]:
        if ("%" in layer.text or "\\u" in layer.text) and (plainer := without_escapes(layer)):
            yield plainer
        yield from from_base64(layer)

    plain = sorted(matches(text), key=order)
    found = set(plain)
    # Layers are decoded one at a time, so the pieces of large data are never held together.
    work, seen = [decoded(Layer(text, lambda start, end: (start, end)))], set()
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
        elif new.text:
            key = xxhash.xxh3_128_digest(new.text.encode("utf-8", "surrogatepass")), *new.locate(0, len(new.text))
            if key not in seen:
                seen.add(key)
                found.update((kind, *new.locate(start, end)) for kind, start, end in matches(new.text))
                work.append(decoded(new))
    return plain, sorted(found, key=order)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every whole text: a row per document, in no particular order.

    ``plain_spans`` lists the secrets spelt out in the text and ``spans`` adds
    those under encodings, both as ``kind:start:end`` in code points of the
    text. Null and empty texts have none. Repeated rows are scanned each. Only
    ``doc_id`` and ``text`` are read.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                plain, spans = scan(text or "")
                kinds = [s[0] for s in plain]
                rows.append([*(kinds.count(k) for k in KINDS), written(plain), written(spans)])
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "plain_spans", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        scanned, "doc_id long, n_assign long, n_access long, n_hex long, plain_spans string, spans string"
    )
