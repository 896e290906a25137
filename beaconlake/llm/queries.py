"""The text operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.chat import format_chats, read_chats
from beaconlake.llm.decontaminate import benchmark_hits
from beaconlake.llm.mixing import mix_sources
from beaconlake.llm.quality import classify_quality
from beaconlake.llm.repeats import remove_repeats
from beaconlake.llm.secret_scan import secret_spans
from beaconlake.llm.simhash import simhash_groups
from beaconlake.llm.spelling import count_words, spelling_variants
from beaconlake.llm.token_counts import count_tokens
from beaconlake.llm.token_store import read_tokens, write_tokens
from beaconlake.llm.tokenizers import read_model
from beaconlake.llm.url_rules import filter_urls
from beaconlake.llm.vector_dedup import vector_groups
from beaconlake.llm.whitening import whiten
from beaconlake.session import scratch_dir
from beaconlake.sources.tables import Tables

ENCODER, END_ID = "word_bpe_49k.json", 2
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings at cosine 0.95 or more, with each vector's number of links."""
    return vector_groups(Tables(spark, sf_dir).embeddings)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mix_sources(Tables(spark, sf_dir).documents).select("doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups within three bits."""
    groups = simhash_groups(Tables(spark, sf_dir).documents)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one lies."""
    path = scratch_dir(spark, "tokens")
    write_tokens(Tables(spark, sf_dir).documents, path, read_model(ENCODER), END_ID)
    return read_tokens(spark, path)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    tables = Tables(spark, sf_dir)
    hit = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, s: n + s.ends - s.starts)
    return benchmark_hits(tables.documents, tables.benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("starts") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(Tables(spark, sf_dir).documents)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a classifier trained on the labelled ones keeps."""
    tables = Tables(spark, sf_dir)
    return classify_quality(tables.documents, tables.labels)


def chat_training_text(turns: DataFrame) -> DataFrame:
    """Formats conversations as training text and reads digests of them back."""
    return read_chats(format_chats(turns))


def url_verdicts(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Judges all pages by the collection's URL rules."""
    rules = pages.sparkSession.createDataFrame(URL_RULES, "host string, path string, decision string")
    return filter_urls(pages, rules, redirects)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without passages of 100 bytes or more that occur earlier."""
    cleaned = remove_repeats(Tables(spark, sf_dir).documents)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts of each known shape and the spans of all."""
    docs = Tables(spark, sf_dir).documents
    found = docs.select("doc_id", secret_spans(docs).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    shaped = F.filter("spans", lambda s: s.kind != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(shaped), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("literal"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words that occur at least five times in ``docs``."""
    return spelling_variants(count_words(docs))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings whitened along their eight main components."""
    return whiten(Tables(spark, sf_dir).embeddings)
