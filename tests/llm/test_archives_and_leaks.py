"""WARC bundles read back as written, and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import zstandard
from churnkit.llm.decontamination import find_passages
from churnkit.llm.warc import parse_record, read_records, write_bundles
from pyarrow import fs


def test_pages_come_back_from_the_bundles(spark):
    big = "<p>é</p>" * 30
    pages = [(1, "http://a/\r\nX: y", None), (2, None, ""), (3, "u", "tiny"), (4, "u", "tiny"), (9, "u", big), (7, "u", big), (8, "u", big)]
    pages += [(100 + i, f"http://b/{i}", f"page {i}" * 500) for i in range(200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_bundles(table, frame_bytes=20_000)
    assert index.agg({"frame": "max"}).first()[0] > 3
    found = {r["page_id"]: r for r in read_records(index).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        r, payload = found[page_id], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 7) if page_id in (8, 9) else ("response", None))

    # Any Zstandard reader gets the whole bundle, and one record needs one frame.
    place = index.where("page_id = 150").first()
    store, path = fs.FileSystem.from_uri(place["bundle"])
    with store.open_input_stream(path, compression=None) as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == index.where(index["bundle"] == place["bundle"]).count()
    start = whole.rindex(b"WARC/1.1", 0, whole.index(b"WARC-Record-ID: <urn:page:150>"))
    _, body = parse_record(whole[start:])
    assert body == b"page 50" * 500


def test_pages_that_share_an_id_keep_their_own_payloads(spark):
    first, other = "<p>first</p>" * 20, "<p>other page</p>" * 30
    pages = [(1, "a", first), (2, "b", first), (2, "b", other), (3, "c", other)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = read_records(write_bundles(table)).select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    assert {tuple(r) for r in found} == {
        (1, "response", None, len(first)),
        (2, "revisit", 1, len(first)),
        (2, "response", None, len(other)),
        (3, "revisit", 2, len(other)),
    }


def test_large_page_ids(spark):
    page, first = "<p>same</p>" * 20, 2**60 + 1
    table = spark.createDataFrame([(first, "a", page), (first + 2, "b", page), (5, "c", "other")], "page_id long, url string, html string")
    found = read_records(write_bundles(table.coalesce(1))).select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    assert {tuple(r) for r in found} == {(first, "response", None, 220), (first + 2, "revisit", first, 220), (5, "response", None, 5)}


def test_texts_that_share_an_id_are_searched_apart(spark, documents):
    words = [f"w{i}" for i in range(12)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = [(7, " ".join(words[:10])), (7, " ".join(["x", *words])), (7, "clean"), (7, "clean")]
    found = sorted((r["n_words"], r["n_hit"]) for r in find_passages(documents(rows), items).collect())
    assert found == [(1, 0), (1, 0), (10, 10), (13, 12)]


def test_no_pages_no_records(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_bundles(empty)).count() == 0


def brute_force(documents, benchmark, window=10):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, text in benchmark:
        w = split(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    out = {}
    for doc_id, text in documents:
        w, hit, items = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(w[i : i + n])]
        out[doc_id] = (len(w), len(hit), items)
    return out


def test_benchmark_passages_match_brute_force(spark, documents):
    rng = np.random.default_rng(4)
    some = lambda n, k: [f"É{i}" if i % 7 == 0 else f"w{i}" for i in rng.integers(0, k, n)]
    benchmark = [(i, " ".join(some(int(rng.integers(8, 40)), 3000))) for i in range(30)]
    benchmark += [(50, "w1 w2"), (51, "W3"), (52, None), (53, "--"), (54, benchmark[0][1]), (55, "a b a b a b a b a b a b")]
    rows = []
    for i in range(120):
        text = some(80, 200)
        if i % 3 == 0:
            source = benchmark[i % 30][1].upper().replace("É", "É").split()
            cut = source[int(rng.integers(0, 5)) :][: int(rng.integers(5, 40))]
            text[40:40] = cut
        rows.append((i, ", ".join(text)))
    rows += [(500, None), (501, ""), (502, "a b " * 3000), (503, "w1 w2"), (504, "w3")]
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"] or ())) for r in find_passages(documents(rows), items).collect()}
    assert found == brute_force(rows, benchmark)
    assert all(r["n_hit"] == 0 for r in find_passages(documents(rows[:5]), items.limit(0)).collect())
    assert find_passages(documents([]), items).count() == 0
