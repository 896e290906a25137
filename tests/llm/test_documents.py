"""Text operators against brute force on small made-up rows, with NULL, empty, long and repeated texts."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from beaconlake.llm.common import connected_components
from beaconlake.llm.decontaminate import benchmark_hits
from beaconlake.llm.mixing import mix_sources
from beaconlake.llm.quality import classify_quality
from beaconlake.llm.repeats import anchors, common_pieces, remove_repeats
from beaconlake.llm.simhash import simhash_groups
from beaconlake.llm.token_counts import count_tokens
from beaconlake.llm.token_store import pack, read_tokens, unpack, write_tokens
from beaconlake.llm.tokenizers import CACHE_LETTERS, PieceCounter, read_model
from beaconlake.session import scratch_dir

# Made up for the tests: random words, copies with one changed word, and texts of control strings.
RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefgé", k=RANDOM.randint(1, 9))) for _ in range(400)]
BASE = [" ".join(RANDOM.choices(WORDS, k=n)) for n in (300, 80, 40, 12, 5000)]
TEXTS = [*BASE, BASE[0], BASE[0].replace(" ", "\n", 3), BASE[0] + " tail.", "x " + BASE[1] + BASE[2], BASE[4][1000:9000],
         None, "", " \t\n", "One", "TWO words", "<|endoftext|> <s> İ. é? ▁ a\x1cb", BASE[3] * 9, "a" * 350]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size int, start string, print int, copies int"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["a", "b", None, "c", "é"]
    rows = [(7 * i, t, sources[i % 5], "en", None, 0, "clash", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        label = {i: min(label[j] for j in ids if j == i or linked(i, j)) for i in ids}
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 230)] + [(9, 9), (None, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, *range(200, 230)]}}


def test_simhash_groups(spark, docs):
    def reference(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {7 * i: reference(t) for i, t in enumerate(TEXTS)}
    label = _components(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = _rows(simhash_groups(docs.union(docs.limit(1))))
    assert len(got) == len(TEXTS) + 1
    assert {(i, p % 2**64, c) for i, p, c in got} == {(i, prints[i], label[i]) for i in prints}
    assert simhash_groups(docs.where("false")).count() == 0


def test_repeated_passages(spark, docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            gone[s:s + 100] |= data[s:s + 100] in seen
            seen.add(data[s:s + 100])
        expected[7 * i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(docs).collect()}
    assert got == expected
    assert remove_repeats(docs.where("false")).count() == 0


def test_a_common_line_is_not_one_group(spark):
    random = lambda n: "".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    line = "This line stands in every one of the documents, made up here."
    texts = [f"{random(60)}\n{line}\n{random(60)}" for _ in range(10_000)]
    texts[5000:5100] = [t[20:] for t in texts[:100]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = common_pieces(docs.select(F.col("text").cast("binary")))
    groups = Counter(a for t in texts for anchor, _, _ in anchors(t.encode(), 100, common) for a in anchor.tolist())
    assert max(groups.values()) < 1000
    removed = F.size("spans") > 0
    assert [r[0] for r in remove_repeats(docs).where(removed).orderBy("doc_id").select("doc_id").collect()] == list(range(5000, 5100))


def test_benchmark_hits(spark, docs):
    items = [("i1", " ".join(BASE[0].split()[50:75])), ("i2", "two, WORDS!"), ("i3", None), (None, "one"), ("i4", "..."),
             ("i1", "two words"), ("i5", BASE[4][2000:4000])]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = set()
    for i, text in enumerate(TEXTS):
        words, hit, found = cut(text), set(), set()
        for item, passage in items:
            own = cut(passage)
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {item} - {None}
        expected.add((7 * i, len(words), len(hit), ",".join(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = benchmark_hits(docs.union(docs.limit(2)), benchmark).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {(r.doc_id, r.n_words, sum(r.ends) - sum(r.starts), ",".join(r["items"])) for r in rows} == expected
    assert benchmark_hits(docs, benchmark.where("false")).where("size(starts) = 0").count() == len(TEXTS)
    assert benchmark_hits(docs.where("false"), benchmark).count() == 0


def test_windows_that_share_their_rarest_words_are_told_apart(spark):
    """Words over 16 bytes with equal ends have one hash, so only the comparison of whole windows parts them."""
    long = [f"beginning{i}{'x' * 20}{i}conclusion" for i in range(10)]
    item = " ".join([*long[:3], "one two three four five six seven"])
    texts = {1: item, 2: item.replace("beginning1x", "beginning1y"), 3: "zero " + item.upper() + " eight", 4: item[:-1]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    hits = benchmark_hits(docs, spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert {r.doc_id: (r.starts, r.ends) for r in hits.collect()} == {1: ([0], [10]), 2: ([], []), 3: ([1], [11]), 4: ([], [])}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 50), f"s{i % 4}" if i % 7 else None) for i in range(4000)] + [(4001, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_copies=3)
    assert _rows(mixed) == _rows(mix_sources(docs.repartition(5), max_copies=3))
    sources = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("size"), F.max("source_size"), F.max("target"), F.sum("taken"), F.max("copies")).collect()
    assert sum(r[3] for r in sources) == pytest.approx(sum(r[1] for r in sources))
    for _, size, source_size, target, taken, copies in sources:
        assert size == source_size and target <= 3 * size and copies <= 3
        assert abs(taken - target) <= 50
    level = {r[0]: r[3] for r in sources}
    assert level["empty"] == 0 and level["s0"] == pytest.approx(2 * level["s1"])  # "empty" weighs 5, then 2 and 1


def test_token_store_round_trip(spark, docs):
    from tokenizers import Tokenizer

    ids = np.random.default_rng(1).integers(0, 2**32, 9000, dtype=np.uint64).astype(np.uint32)
    ids[4096:] = ids[4096:] % 300 + 70_000
    for part in (ids, ids[:1], ids[:0], np.full(5000, 7, np.uint32)):
        payload, starts = pack(part)
        assert (unpack(payload, np.array(starts), len(part)) == part).all()
    library, path = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), scratch_dir(spark, "tokens")
    expected, start = [], 0
    for i, text in enumerate(TEXTS):
        own = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((7 * i, start, len(own), zlib.crc32(own)))
        start += len(own)
    write_tokens(docs, path, read_model("word_bpe_49k.json"), 2)
    assert sorted(tuple(r) for r in read_tokens(spark, path).collect()) == expected


def test_token_counts(spark, docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {(7 * i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert {tuple(r)[:3] for r in count_tokens(docs).collect()} == expected
    choose = random.Random(9)
    counter = PieceCounter(read_model("piece_bpe_32k.model"))
    for _ in range(5000):
        text = "".join(choose.choices([" ", "  ", "▁", "\n", "a", "the", "Zürich", "。", "日本", "x" * 70], k=choose.randint(1, 7)))
        assert counter.count(text) == len(library.encode(text)), text
    assert all(len(word) <= CACHE_LETTERS for word in counter.known)


def test_quality_on_held_out_documents(spark):
    def text(i):
        words = RANDOM.choices(WORDS, k=60) + (["vile"] if i % 5 == 0 else [])  # "vile" stands for a toxic word
        return " | ".join(words) + " ###" * 30 if i % 7 == 0 else " ".join(words)

    rows = [(i, text(i), "en", f"s{i % 3}") for i in range(1200)] + [(5000, None, None, None), (5001, "", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(700)] + [(None, 1, 0), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    keep = {r["doc_id"]: r["keep"] for r in classify_quality(docs, labels).collect()}
    held = range(700, 1200)
    assert sum(keep[i] == (i % 7 > 0 and i % 5 > 0) for i in held) >= 0.97 * len(held)
    assert len(keep) == len(rows)
    assert classify_quality(docs, labels.where("false")).where("keep").count() == len(rows)


def test_metadata_learns_from_documents_without_label(spark):
    """Source "farm" has no label, but its unlabelled texts are bad by their words, so its harmless ones are suspected too."""
    def row(i):
        bad = i % 4 == 0 if i < 800 else i % 2 == 0
        words = RANDOM.choices(WORDS, k=60) + ["vile", "crude"] * 2 * bad  # made-up marks of bad texts
        return i, " ".join(words), "en", f"s{i % 3}" if i < 800 else "farm" if bad else "library"

    plain = " ".join(RANDOM.choices(WORDS, k=60))
    docs = spark.createDataFrame([*map(row, range(6000)), (7000, plain, "en", "farm"), (7001, plain, "en", "library")],
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(800)], "doc_id long, quality int, toxic int")
    score = {r.doc_id: r for r in classify_quality(docs, labels).where("doc_id >= 7000").collect()}
    assert score[7000].metadata_score < 0.3 and score[7001].metadata_score > 0.8
    assert score[7000].content_score == score[7001].content_score
