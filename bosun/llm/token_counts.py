"""Token counts through a cache keyed by content digest and tokenizer version.

Counting is the dearest step of corpus accounting and its answers never change,
so they are stored. A run digests every text, looks the digests up, encodes one
copy of each text that the cache lacks, and appends the new counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.sources.storage import written
from bosun.llm.tokenizers import TokenizerFile

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return id, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    ``cache`` is a folder that all executors reach; it is created when missing.
    A NULL text counts as an empty one: 0 bytes and 0 tokens. Repeated rows each
    get their row. A NULL or repeated id is allowed; at worst a text is encoded
    twice. Other columns are not read, so their names cannot clash.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    digests = written(texts.select("id", digest.alias("digest"), F.octet_length("text").alias("n_bytes")),
                      "text-digests")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = _of_version(spark.read.schema(CACHE_SCHEMA).parquet(cache), tokenizer)
    # One document stands for all copies of its text; only ids and digests are shuffled to find it.
    missing = (digests.groupBy("digest").agg(F.min("id").alias("id"))
               .join(known, "digest", "left_anti").select(F.col("id").alias("of")))
    # The misses grow with the corpus, so they are never broadcast: small and large runs share one plan.
    misses = texts.join(missing.hint("merge"), F.col("id").eqNullSafe(F.col("of")), "left_semi")
    new = (misses.select(digest.alias("digest"), "text")
           .mapInArrow(_counter(tokenizer), "digest binary, n_tokens long")
           .select(F.lit(tokenizer.version).alias("tokenizer"), "digest", "n_tokens"))
    new.write.mode("append").parquet(cache)

    # Runs side by side may have stored a digest twice; every copy has the same count.
    known = _of_version(spark.read.schema(CACHE_SCHEMA).parquet(cache), tokenizer)
    counts = written(known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    return (digests.join(counts, "digest")
            .select(F.col("id").alias(id_column), F.col("n_bytes").cast("long").alias("n_bytes"), "n_tokens"))


def _of_version(cache: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    return cache.where(F.col("tokenizer") == tokenizer.version).select("digest", "n_tokens")


def _counter(tokenizer: TokenizerFile):
    def count(batches):
        encoder = tokenizer.encoder()
        for batch in batches:
            counts = [encoder.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             ["digest", "n_tokens"])

    return count
