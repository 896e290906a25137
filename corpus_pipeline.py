"""From raw documents to token files: judge quality, drop near-duplicates and benchmark leaks, mix sources, encode.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All stages but the last return the columns of
``documents``. Repeated rows and NULLs pass every stage; see each operator for what they mean there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.common import stored
from beaconlake.llm.decontaminate import benchmark_hits
from beaconlake.llm.mixing import mix_sources
from beaconlake.llm.quality import quality_scores, train_quality
from beaconlake.llm.queries import ENCODER, END_ID
from beaconlake.llm.simhash import simhash_groups
from beaconlake.llm.token_store import read_tokens, write_tokens
from beaconlake.llm.tokenizers import read_model
from beaconlake.session import scratch_dir
from beaconlake.sources.tables import Tables

GOOD = 0.5
# Tells rows apart that have no id or share one; in order of id, rows without one last.
ROW_KEY = "struct(doc_id is null as no_id, doc_id, sha2(cast(coalesce(text, '') as binary), 256) as text)"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, Tables(spark, sf_dir).labels)
    return docs.where(quality_scores(docs, model)["score"] >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id. Of rows with the same id and text one stays."""
    keyed = docs.withColumn("_key", F.expr(ROW_KEY))
    others = simhash_groups(keyed, id_column="_key").where("doc_id <> component_id")
    others = others.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(others, "_key", "left_anti").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    keyed = docs.withColumn("_key", F.expr(ROW_KEY))
    leaks = benchmark_hits(keyed, Tables(spark, sf_dir).benchmark, id_column="_key").where(F.size("starts") > 0)
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    keyed = docs.withColumn("_key", F.expr(ROW_KEY))
    copies = mix_sources(keyed, id_column="_key").groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies"))
    own = keyed.join(copies.where("_copies > 0"), "_key")
    return own.withColumn("_copy", F.explode(F.expr("sequence(1, int(_copies))"))).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and where in them each one lies."""
    path = scratch_dir(spark, "tokens")
    write_tokens(docs, path, read_model(ENCODER), END_ID)
    return read_tokens(spark, path)


STAGES = [
    ("keep good documents", keep_good),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_to_weights),
    ("write token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = Tables(spark, sf_dir).documents
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
