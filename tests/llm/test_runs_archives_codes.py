"""Periodic runs, web archives and vector codes against brute force, odd rows included.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random

import pytest

from premium_recon.llm.repeats import find_runs
from premium_recon.llm.vector_codes import compress_vectors
from premium_recon.llm.web_archive import CHUNK_BYTES, SEGMENT_BYTES, file_records, read_archives, unframe, write_archives


def brute_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """(start, period, length) of all runs by comparing all places a period apart, for every period."""
    found = set()
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                stretch = words[start : i + p]
                smaller = any(stretch[q:] == stretch[:-q] for q in range(1, p))
                if len(stretch) >= max(least, 2 * p) and not smaller:
                    found.add((start, p, len(stretch)))
                start = i + 1
    return sorted(found)


def looped_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a " * 11, "a " * 12, "a b " * 6, "\ta\x0bb\x0c" * 40 + "c", "é ü " * 9, "a a " * 13]
    for _ in range(60):
        n, distinct = rng.randint(2, 180), rng.choice([2, 3, 50])
        words = [f"w{rng.randrange(distinct)}" for _ in range(n)]
        start, period = rng.randrange(n), rng.randint(1, 40)
        texts.append(" ".join(w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)))
    return texts


def test_runs_equal_brute_force(spark):
    rows = [(i // 2, text, "kept") for i, text in enumerate(looped_texts() * 2)]
    found = find_runs(spark, spark.createDataFrame(rows, "row int, text string, period string").withColumnRenamed("row", "doc"), 12).collect()
    want = []
    for doc, text, extra in rows:
        words = (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [w for w in words if w]
        runs = brute_runs(words, 12)
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        want.append((doc, " ".join(w for i, w in enumerate(words) if i not in dropped), extra, len(words), [tuple(r) for r in runs]))
    assert sorted((r.doc, r.text, r.period, r.n_words, [tuple(x) for x in r.runs]) for r in found) == sorted(want)


def test_a_very_long_looped_text(spark):
    block = [f"w{i}" for i in range(70_000)]
    rows = [(1, " ".join(block * 3 + ["end"])), (2, "same " * 200_000)]
    found = {r.doc_id: r for r in find_runs(spark, spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 70_000, 210_000)]
    assert found[1].text == " ".join([*block, "end"])
    assert [tuple(r) for r in found[2].runs] == [(0, 1, 200_000)] and found[2].text == "same"


def test_no_documents_no_runs(spark):
    assert find_runs(spark, spark.createDataFrame([], "doc_id int, text string")).collect() == []


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (2, "http://b.example/", "<p>same</p>"),
    (3, "http://c.example/\r\nWARC-Type: response", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello"),
    (4, None, None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/", "é" * CHUNK_BYTES),
    (7, "http://f.example/", "".join(chr(97 + i % 26) for i in range(5 * SEGMENT_BYTES + 1))),
    (8, "http://g.example/", "x" * (CHUNK_BYTES * 3)),
    (9, "http://h.example/", "twice"),
    (9, "http://h.example/", "twice"),
]


def test_archives_return_every_page(spark, tmp_path):
    folder = str(tmp_path / "archives")
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "id int, url string, payload string, digest string")
    write_archives(pages, folder)
    found = {r.record_id: r for r in read_archives(spark, folder).collect()}
    assert len(found) == 9
    for number, url, html in PAGES:
        r, payload = found[f"<urn:capture:{number}>"], (html or "").encode()
        later = {1: 2, 4: 5}.get(number)
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(payload), digest(payload), None)
        assert r.uri == (url and url.replace("\r\n", ""))
        if later:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:capture:{later}>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_small_payloads_can_be_stored_each(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(PAGES[:2], "id int, url string, payload string"), folder, least_bytes=12)
    assert {r.record_type for r in read_archives(spark, folder).collect()} == {"response"}


def test_no_pages_no_records(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], "id int, url string, payload string"), folder)
    assert read_archives(spark, folder).collect() == []


def record(kind: str, name: str, content: bytes, **more: str) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(content)}"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in more.items()]
    return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def test_damaged_archives_are_reported(spark, tmp_path):
    """Archives from elsewhere, deliberately damaged: segments out of order, missing, of a wrong length; a broken chunk."""
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    rows = [
        record("warcinfo", "i", b"software: none"),
        record("continuation", "a2", b"cd", WARC_Segment_Number="2", WARC_Segment_Origin_ID="<a>", WARC_Segment_Total_Length=str(len(head) + 4)),
        record("response", "a", head + b"ab", WARC_Segment_Number="1"),
        record("response", "b", head + b"ab", WARC_Segment_Number="1"),
        record("continuation", "b3", b"ef", WARC_Segment_Number="3", WARC_Segment_Origin_ID="<b>", WARC_Segment_Total_Length="25"),
        record("response", "c", head + b"ab", WARC_Segment_Number="1"),
        record("continuation", "c2", b"cd", WARC_Segment_Number="2", WARC_Segment_Origin_ID="<c>", WARC_Segment_Total_Length="99"),
        record("response", "d", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=1\r\nabc\r\nZZ\r\n"),
        record("response", "e", head + b"ab", WARC_Payload_Digest="sha1:AAAA"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in rows[:5]))
    (tmp_path / "two.warc").write_bytes(b"".join(rows[5:]))
    found = {r.record_id: (bytes(r.payload), r.problem) for r in read_archives(spark, str(tmp_path)).collect()}
    assert found == {
        "<a>": (b"abcd", None), "<b>": (b"abef", "segments missing"), "<c>": (b"abcd", "wrong total length"),
        "<d>": (b"abc", "broken chunk"), "<e>": (b"ab", "wrong digest"),
    }


def test_a_cut_off_archive_gives_what_is_left():
    data = gzip.compress(record("response", "a", b"x")) + gzip.compress(record("response", "b", b"y" * 100))[:-20]
    assert [r[0] for r in file_records(data)][:1] == ["<a>"]
    assert unframe(b"") == (b"", "broken chunk")


def brute_codes(vectors: list[list[float]], n_parts: int, n_entries: int, rounds: int) -> list[tuple[str, int]]:
    whole = [[math.floor(4096 * x) for x in v] for v in vectors]
    width = len(whole[0]) // n_parts
    parts = [[v[i * width : (i + 1) * width] for v in whole] for i in range(n_parts)]
    out = [("", 0)] * len(vectors)
    for column in parts:
        book = column[:n_entries]
        nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
        for _ in range(rounds):
            groups = [[x for x in column if nearest(x)[1] == i] for i in range(len(book))]
            book = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
        out = [(code + f"{i:02x}", error + d) for (code, error), (d, i) in zip(out, map(nearest, column))]
    return out


@pytest.mark.parametrize("spread", [1.0, 0.001])
def test_codes_equal_brute_force(spark, spread):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, spread) for _ in range(12)] for _ in range(300)]
    vectors[7] = vectors[3] = vectors[250]  # equal vectors, so some entries tie
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    bad = [(-1, None, "n"), (-2, [None] * 12, "n"), (-3, [float("nan")] * 12, "n"), (-4, [float("-inf")] * 12, "n"), (999, [1.0], "n"), (998, [], "n")]
    codes, books = compress_vectors(spark, spark.createDataFrame(bad + rows, "vec_id int, embedding array<double>, code string"), 4, 16, 3)
    found = codes.orderBy("vec_id").collect()
    assert books.shape == (4, 16, 3)
    assert [(r.code, r.error) for r in found] == brute_codes(vectors, 4, 16, 3)
    assert codes.columns == ["vec_id", "code", "error"]


def test_few_or_huge_vectors(spark):
    schema = "vec_id int, embedding array<float>"
    assert compress_vectors(spark, spark.createDataFrame([], schema))[0].collect() == []
    rows = [(1, [1e30] * 8), (1, [1e30] * 8), (2, [-1e30] * 8)]
    found = compress_vectors(spark, spark.createDataFrame(rows, schema))[0].collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [(1, "00" * 8, 0), (1, "00" * 8, 0), (2, "02" * 8, 0)]
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark, spark.createDataFrame([(1, [1.0] * 9)], schema))
