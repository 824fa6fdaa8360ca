"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.decontamination import find_benchmark_leaks
from bosun.llm.line_dedup import drop_recurring_lines
from bosun.llm.near_duplicates import near_duplicate_groups
from bosun.llm.packing import pack_documents
from bosun.llm.permutation_index import nearest_by_permutation
from bosun.llm.quality import QualityModel, fit_quality, score_quality, text_statistics
from bosun.llm.repeated_text import remove_repeated_text
from bosun.llm.sharding import shard_records
from bosun.sources.storage import new_folder, written
from bosun.llm.token_counts import count_tokens
from bosun.llm.token_files import token_file_index, write_token_files
from bosun.llm.tokenizers import TokenizerFile
from bosun.llm.vector_search import nearest_by_inner_product
from bosun.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 24


def tokenizer_file(spark: SparkSession, name: str) -> TokenizerFile:
    return TokenizerFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into 2,048-token sequences: where each piece lies, with its checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file(spark, WORD_TOKENIZER))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a 4,096-token context; starts an empty cache."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file(spark, PIECE_TOKENIZER),
                          new_folder(spark, "token-count-cache"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as coded files, then list what reading them back gives."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file(spark, WORD_TOKENIZER), path)
    return token_file_index(spark, path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes; equal texts lie together."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return shard_records(sizes, "text_hash", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _fold() -> Column:
    """0, 1 or 2 by document id; fold 1 is held out, 0 fits and 2 calibrates."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3


def quality_model(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier learnt from the labelled documents that are not held out."""
    learnt = labels.where(_fold() != 1).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"),
                                               (_fold() == 2).alias("calibrate"))
    return fit_quality(stats, learnt, F.col("calibrate"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    stats = written(text_statistics(read_table(spark, folder, "documents")), "text-statistics")
    model = quality_model(stats, read_table(spark, folder, "labels"))
    return (score_quality(stats, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across the corpus, and how many were cut."""
    cleaned = drop_recurring_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over three-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_inner_product(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings that a permutation index finds for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_permutation(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or with up to a fifth of its words changed."""
    return find_benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once each 100-byte string that starts earlier in the corpus is cut."""
    cut = remove_repeated_text(read_table(spark, folder, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
