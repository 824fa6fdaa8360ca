"""From raw documents to packed training sequences, in stages.

Each stage takes (session, documents, folder of tables) and returns what it
keeps, with the columns of ``documents``; the last returns packed pieces. Stages
are written as Parquet and read again, so a run that stops loses one stage.

Documents may have any further columns, which stay as they are. Ids may be NULL or
repeated: each row is judged by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.decontamination import find_benchmark_leaks
from bosun.llm.line_dedup import drop_recurring_lines
from bosun.llm.near_duplicates import near_duplicate_groups
from bosun.llm.packing import pack_documents
from bosun.llm.quality import text_statistics, with_quality
from bosun.llm.queries import WORD_TOKENIZER, quality_model, tokenizer_file
from bosun.sources.storage import new_folder, written
from bosun.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good; a NULL text is judged as an empty one."""
    model = quality_model(written(text_statistics(docs), "text-statistics"), read_table(spark, folder, "labels"))
    score = _unused(docs, "quality_score")
    return with_quality(docs, model, name=score).where(F.col(score) >= 0.5).select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across documents; every document stays, with its new length."""
    own = {c: _unused(docs, f"own_{c}") for c in docs.columns if c.lower() in ("n_lines", "n_dropped")}
    cut = drop_recurring_lines(docs.withColumnsRenamed(own))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat both id and text are one document. Documents without words
    are no duplicates of one another and stay, as do those without an id.
    """
    groups = near_duplicate_groups(docs, words=5, percent=80)
    dropped = written(groups.where("component_id < doc_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated.take(1) else kept


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or slightly changed; NULL and empty texts stay."""
    key = _unused(docs, "text_hash")
    hashed = docs.withColumn(key, F.xxhash64("text"))
    leaks = written(find_benchmark_leaks(hashed, read_table(spark, folder, "benchmark"), id_column=key).select(key).distinct(), "leaks")
    return hashed.join(leaks, key, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file(spark, WORD_TOKENIZER))


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate lines", cut_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
