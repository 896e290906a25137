"""Vectors, URLs and conversations against brute force and exact round trips; all rows are made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from beaconlake.llm.chat import PART, escape, format_chats, read_chats, unescape
from beaconlake.llm.url_rules import apply_rules, filter_urls
from beaconlake.llm.vector_dedup import vector_groups


def test_vector_groups_find_all_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    x = np.concatenate([rng.standard_normal((300, 16)), centres[rng.integers(0, 30, 200)] + 0.12 * rng.standard_normal((200, 16)),
                        np.repeat(centres[:1], 40, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    got = {r[0]: tuple(r)[1:] for r in vector_groups(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>"), window=60).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in range(50):
        label = np.array([label[n].min() for n in near])
    found = sum(got[i][0] for i in range(len(x))) / (near.sum() - len(x))
    assert found >= 0.99 and all(got[i][0] <= near[i].sum() - 1 for i in range(len(x)))
    assert sum(got[i][1] == label[i] for i in range(len(x))) >= 0.99 * len(x)
    assert all(got[i] == (0, i, True) for i, _ in odd)
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vectors_that_lean_the_same_way_keep_their_links(spark):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    x = unit(0.92 * unit(rng.standard_normal(32)) + 0.39 * unit(rng.standard_normal((3000, 32))))
    x[300:600] = unit(x[:300] + 0.27 * unit(rng.standard_normal((300, 32))))
    near = x @ x.T >= 0.95
    assert near.sum() > len(x) + 500
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for passes, window in ((1, 20), (16, 100)):  # the first pair is too small at first and grows by rounds
        got = vector_groups(frame, passes=passes, window=window).agg(F.sum("n_links")).first()[0]
        assert 0.99 * (near.sum() - len(x)) <= got <= near.sum() - len(x)


def test_rules_reach_aliases(spark):
    link = '<LINK href="{}" rel=canonical>'
    pages = spark.createDataFrame([
        (1, "http://a.bad.com/x", ""), (2, "http://mirror.org/x#top", link.format("http://a.bad.com/x")),
        (3, "http://far.org/", '<meta http-equiv="refresh" content="0; url=/next">'), (4, "http://far.org/next", None),
        (5, "http://good.bad.com/ok/1", link.format("http://third.org/")), (6, "http://third.org/", ""),
        (7, None, "x"), (8, "no scheme", ""), (9, "HTTP://BAD.com?q", ""), (10, "http://notbad.com/", "")],
        "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("good.bad.com", "/ok", "allow")], "host string, path string, decision string")
    redirects = spark.createDataFrame([("http://far.org/next", "http://mirror.org/x"), ("http://third.org/", "http://b.bad.com/")],
                                      "a string, b string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules, redirects).collect()}
    assert got == {1: ("a.bad.com", "bad.com/", "block"), 2: ("mirror.org", None, "block"), 3: ("far.org", None, "block"),
                   4: ("far.org", None, "block"), 5: ("good.bad.com", "good.bad.com/ok", "allow"), 6: ("third.org", None, "allow"),
                   7: ("", None, "allow"), 8: ("", None, "allow"), 9: ("bad.com", None, "allow"), 10: ("notbad.com", None, "allow")}


def test_hosts_of_many_labels(spark):
    hosts = ["a." * 50_000 + "bad.com", "a." * 50_000 + "notbad.com", "bad.com", ".bad.com", "com", ""]
    urls = spark.createDataFrame([(h, "/") for h in hosts], "host string, path string")
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("x.y.org", "/", "block")], "host string, path string, decision string")
    got = {r.host: r.rule for r in apply_rules(urls, rules).collect()}
    assert got == {h: "bad.com/" if h == "bad.com" or h.endswith(".bad.com") else None for h in hosts}
    assert apply_rules(urls, rules.where("false")).where("rule is not null").count() == 0


def test_chats_read_back_exactly(spark):
    texts = ["plain", r"\### user: </turn> ok", "\\", "\\\\### a: b </turn>\n", "<image 1> ###", None, "", "é\n\n### x"]
    assert all(unescape(escape(t)) == t for t in texts if t is not None)
    rows = [((2**60 + 1, None)[i % 2], i, ["user", "assistant", "a:b", None][i % 4], t) for i, t in enumerate(texts)]
    got = {r["conv_id"]: r for r in read_chats(format_chats(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in (2**60 + 1, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own) and got[conv]["loss_chars"] == len(loss)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_typed_parts_become_placeholders(spark):
    part = lambda kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None: (  # one typed part
        kind, text, uri, width, height, seconds, pages)
    parts = [part("text", "See "), part("image", uri="s3://x/1.png", width=56, height=29), part("audio", uri="a", seconds=2.0),
             part("document", uri="d", pages=3), part("video", uri="v"), part("text", "<image 1>"), None]
    turns = spark.createDataFrame([(1, 0, "assistant", None, parts), (1, 1, "user", None, None)],
                                  f"conv_id long, turn long, role string, text string, parts array<{PART}>")
    rows = format_chats(turns, F.col("parts")).orderBy("turn").collect()
    assert rows[0]["formatted"] == "### assistant: See <image 1><audio 2><document 3><other 4>\\<image 1> </turn>\n"
    assert [(a["place"], a["uri"], a["tokens"]) for a in rows[0]["attachments"]] == [
        (1, "s3://x/1.png", 4), (2, "a", 50), (3, "d", 3072), (4, "v", 0)]
    assert rows[1]["formatted"] == "### user:  </turn>\n" and rows[0]["expanded_tokens"] == 3126
