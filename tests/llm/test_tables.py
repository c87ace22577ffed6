"""Vector search, web archive, tool calls and components against plain Python versions."""

import base64
import hashlib
import json

import numpy as np

from loadatlas.llm import archive, components, tool_calls, topk


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)) * rng.choice([0.2, 1, 5], (300, 1))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk.integer_vectors(table)
    got = topk.top_k(found.where("vec_id % 20 = 0"), found, k=5, bucket_rows=64, query_rows=8).collect()
    exact = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(exact[q] @ exact[c]), c) for c in range(300) if c != q)[:5]
        want += [(q, r + 1, c, -s) for r, (s, c) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert topk.top_k(found.limit(0), found).count() == 0


def test_archive_round_trip(spark, workdir):
    pages = [(1, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (3, None, None), (4, "http://d", ""),
             (5, "http://e", "é"), (None, "http://f", "alone")]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/warc")
    got = {r.page_id: r for r in archive.read_archive(spark, f"{workdir}/warc").collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        newest = {1: 2, 3: 4}.get(page_id)
        r = got[page_id]
        assert (r.payload_digest, r.payload_bytes, bytes(r.payload), r.refers_to) == (
            digest, len(payload), payload, newest)
        assert r.record_type == ("revisit" if newest else "response")
        body = b"" if newest else payload
        assert bytes(r.record) == r.header.encode() + body + b"\r\n\r\n"
        assert f"Content-Length: {len(body)}\r\n" in r.header


def test_tool_calls(spark):
    """The calls are made up."""
    calls = spark.createDataFrame([
        ("a", 1, "add", '{"y": 2, "x": 1.5}', None), ("b", 2, "add", '{"x": "one", "z": 0}', "a"),
        ("c", 3, "none", "{}", "b"), ("d", 4, "add", "[1", "gone"), ("e", 5, "add", None, "f"),
        ("f", 6, "add", '{"x": 1, "y": null}', "e"), (None, 7, "add", '{"x": 1, "y": 1}', None)],
        "call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([("a", 2, "later"), ("a", 1, "3.5"), ("x", 9, "lost"), (None, 9, "nobody's")],
                                    "call_id string, turn long, content string")
    schemas = {"add": {"x": ("number", True), "y": ("integer", True)}}
    rows = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert len(rows) == 9
    got = {r.call_id: r for r in rows if r.call_id}
    assert [got[c].depth for c in "abcdef"] == [0, 1, 2, 0, None, None]
    assert [got[c].status for c in "abx"] == ["linked", "no result", "no call"]
    assert got["a"].problems == [] and got["c"].problems == ["unknown tool"]
    assert got["b"].problems == ["unknown argument z", "x is not of type number", "y is missing"]
    assert got["d"].problems == got["e"].problems == ["arguments are not a JSON object"]
    assert got["f"].problems == ["y is not of type integer"]
    message = json.loads(got["a"].message)
    assert got["a"].message == json.dumps(message, sort_keys=True, separators=(",", ":"))
    assert message == {"arguments": {"x": 1.5, "y": 2}, "id": "a", "name": "add", "result": "3.5"}


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 1)]
    got = dict(map(tuple, components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 200: 200}


def test_further_links_do_not_go_through_known_components_again(spark, monkeypatch):
    stored, rows = components.stored, []

    def counted(df, name):
        out = stored(df, name)
        rows.append(out.count())
        return out

    monkeypatch.setattr(components, "stored", counted)
    groups = spark.createDataFrame([(i, i // 500 * 500) for i in range(1500)], "node long, component long")
    links = spark.createDataFrame([(3, 4), (1100, 900), (2000, 1499), (3001, 3000), (7, 7)], "a long, b long")
    got = dict(map(tuple, components.joined_components(groups, links).collect()))
    assert got == {**{i: 0 for i in range(500)}, **{i: 500 for i in range(500, 1500)}, 2000: 500, 3000: 3000, 3001: 3000}
    assert max(rows) <= 7
