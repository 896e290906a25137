"""Token counts of whole texts with a ``sentencepiece`` model."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from beaconlake.llm.common import limit_batches
from beaconlake.llm.tokenizers import PieceCounter, once, read_model


def token_count(docs: DataFrame, model: bytes, text_column: str = "text") -> Column:
    """A column for ``docs``: tokens of the whole text without begin or end tokens; 0 for NULL and empty texts."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = once(PieceCounter, shared.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(F.col(text_column))


def count_tokens(docs: DataFrame, model: str = "piece_bpe_32k.model", limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``model`` is a path or the name of a file in ``TOKENIZER_DIR``. Repeated rows stay; an empty table
    gives no rows.
    """
    counted = docs.select(F.col(id_column).alias("doc_id"),
                          F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(docs, read_model(model), text_column).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
