"""Secrets, spelling variants and whitening against brute force on small rows; all rows and credentials are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm.secret_scan import literal_bits, name_weight, scan, secret_spans
from beaconlake.llm.spelling import count_words, edit_keys, spelling_variants
from beaconlake.llm.whitening import whiten


def _literals(text):
    return {(text[s:e], name) for kind, s, e, name, _ in scan(text) if kind == "literal"}


def test_literals_reach_sensitive_names():
    # None of these credentials is real.
    assert _literals('db.password = "tr0ub4dor&3xyz"') == {("tr0ub4dor&3xyz", "password")}
    assert _literals('{"api_key": "Zk93hs8Dk2Lq", "user": "Zk93hs8Dk2Lq"}') == {("Zk93hs8Dk2Lq", "api_key")}
    assert _literals("export SERVICE_TOKEN=Zk93hs8Dk2Lq==\n") == {("Zk93hs8Dk2Lq==", "SERVICE_TOKEN")}
    assert _literals("<clientSecret>Zk93hs8Dk2Lq</clientSecret>") == {("Zk93hs8Dk2Lq", "clientSecret")}
    assert _literals("secret: str = 'Zk93' + 'hs8Dk2Lq'") == {("Zk93", "secret"), ("hs8Dk2Lq", "secret")}
    assert _literals('const A = "Zk93hs8Dk2Lq"\nlet B = A;\nlogin(user, password=config.B)') == {("Zk93hs8Dk2Lq", "password")}
    assert _literals('password = A\nA = B\nB = A\nB = """Zk93\nhs8Dk2Lq"""') == set()  # holds a line break: no credential
    for clean in ('token_count = "Zk93hs8Dk2Lq"', 'colour = "Zk93hs8Dk2Lq"', 'password = "enter your password"', "password = ${DB_PASS_1}",
                  "password: <your-Password-1>", 'secret = "changeme123"', "The secret: representation", 'token == "Zk93hs8Dk2Lq"', ""):
        assert _literals(clean) == set(), clean
    assert (name_weight("dbPassword"), name_weight("token_value"), name_weight("tokenType"), name_weight("monkey")) == (1, 0.5, 0, 0)
    assert literal_bits("aaaaaaaaA") < literal_bits("aBcDeFgHi")


def test_secret_spans(spark):
    texts = ["x\U0001F600 api_KEY' = \"abcdefghijkl\" AKIA" + "Z" * 13, "AKIA" + "Z9" * 7 + "a" * 16, "token: secret: abcdefghijklm", None, "",
             "PASSWD==abcdefghijkl token:abcdefghijk", "toKen: abcdefghijklm", "a" * 100_000 + "=" + "b" * 15, "word " * 50_000 + "token=0123456789abcdef",
             'token = "' + "x\\" * 30_000, "token=" * 3000]
    expected = []
    for i, text in enumerate(texts):
        found, t = [], text or ""
        patterns = [(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                    (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16)]
        for kind, (pattern, group, least) in enumerate(patterns):
            found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, t) if len(m[group]) >= least]
        expected.append((i, [(["assign", "access", "hex"][k], s, e) for s, k, e in sorted(found)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    rows = docs.select("doc_id", secret_spans(docs).alias("s")).collect()
    assert sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.s if s.kind != "literal"]) for r in rows) == expected
    assert docs.where("false").select(secret_spans(docs)).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_keys_cover_all_edits_once():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 3, (40, 5)).astype(np.uint64)
    hashed = lambda s: int(edit_keys(np.array([s], np.uint64).reshape(1, len(s)), 3)[0][0])
    own, row, key = edit_keys(words, 3)
    for w, word in enumerate(words.tolist()):
        near = {tuple(word)} | {(*word[:i], *word[i + 1:]) for i in range(5)}
        near |= {(*word[:i], c, *word[i + k:]) for c in range(3) for k in (0, 1) for i in range(6 - k)}
        assert own[w] == hashed(word) and sorted(key[row == w].tolist()) == sorted(map(hashed, near))


def test_spelling_variants(spark):
    choose = random.Random(8)
    base = ["".join(choose.choices("abcé", k=choose.randint(1, 9))) for _ in range(60)]
    words = {w: choose.choice([5, 6, 40, 300, 300, 9000]) for w in base}
    for w in base:  # each word's edits, and edits of those
        for _ in range(6):
            i = choose.randrange(len(w) + 1)
            w = w[:i] + choose.choice(["", "a", "é", "\U0001F600"]) + w[i + choose.randint(0, 1):]
            words.setdefault(w, choose.choice([5, 6, 40, 300]))
    words |= {"x" * 30_000: 7, "x" * 29_999 + "y": 70, "": 9}
    expected = {}
    for w, n in words.items():
        near = [(-m, v) for v, m in words.items() if _near(w, v)] if len(w) < 100 else [(-m, v) for v, m in words.items() if v != w and len(v) > 100]
        best = min(near, default=(0, None))
        expected[w] = (best[1], n, len(near), -best[0]) if -best[0] >= 5 * n else (None, n, len(near), None)
    def root(w):
        return root(expected[w][0]) if expected[w][0] is not None else w
    rows = [(w, n, 1) for w, n in words.items()] + [(None, 4, 1), ("abc_no_count", None, 1)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(
        spark.createDataFrame(rows, "word string, n long, key int").repartition(3)).collect()}
    assert got == {w: (form, root(w), *rest) for w, (form, *rest) in expected.items()}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame(rows, "word string, n long, key int"), ratio=1)


def test_spelling_variants_send_no_keys_through_the_driver(spark):
    choose = random.Random(9)
    words = {"".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=12)): 5 for _ in range(30_000)} | {"neighbour": 90, "neighbor": 7}
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "100m")  # the words take less, the strings within one edit of them more
    try:
        rows = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    finally:
        spark.conf.unset(limit)
    assert len(rows) == len(words)
    assert [(r.word, r.form) for r in rows if r.form] == [("neighbor", "neighbour")]


def test_count_words(spark):
    texts = ["Straße ÉCOLE école, abcdefg-ABCDEFG1abcdefg", "École Straße straße", None, "", "z" * 200_000] * 3
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in count_words(docs, 6, 6).collect()} == {(w, n) for w, n in counts.items() if n >= 6}


@pytest.mark.parametrize("factor", [1, 2.0**40])
def test_whitening(spark, factor):
    rng = np.random.default_rng(6)
    x = (rng.standard_normal((500, 5)) @ rng.standard_normal((5, 5)) + 3) * factor
    x = np.concatenate([x, x[:50]])
    odd = [(900, None), (901, []), (902, [float("nan")] * 5), (903, [None] * 5), (904, [float("inf")] * 5), (905, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    rows = whiten(frame.withColumn("v", F.lit("clash")).repartition(4), components=3).collect()
    grid = np.floor(x * 1024).astype(np.int64).astype(object)
    n, sums = len(x), grid.sum(0)
    off = (grid * n - sums)
    deviation = (off * off).sum(1)
    centred = (off / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 3 * n
    for r in rows:
        assert r.n == n and r.deviation == (deviation[r.vec_id] if deviation[r.vec_id] < 2**63 else None)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs(centred[r.vec_id] @ axes[:, -r.component]) / values[-r.component]**0.5, rel=1e-6, abs=1e-9)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in whiten(same).collect()} == {
        (1, 3, 0, None, None, 0.0), (2, 3, 0, None, None, 0.0)}
    assert whiten(same.where("false")).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], "vec_id long, embedding array<float>")
    assert {(r.component, r.whitened and round(abs(r.whitened), 9), round(r.explained, 9)) for r in whiten(line).collect()} == {(1, 1.0, 1.0), (2, None, 0.0)}
