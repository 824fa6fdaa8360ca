import os

from pyspark.sql import functions as F

import corpus_pipeline
from bosun.llm import queries
from tests.llm.helpers import documents, odd_documents


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_their_columns_and_filter(spark):
    docs = spark.read.parquet(f"{folder()}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder())
        assert kept.schema.names == docs.schema.names
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert 0 < docs.count() < before
    packed = corpus_pipeline.pack(spark, docs, folder())
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_leave_columns_with_clashing_names_alone(spark):
    clashing = {name: F.lit(7) for name in ("quality_score", "n_dropped", "leaked", "text_hash")}
    odd = odd_documents(spark).withColumns(clashing)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, odd, folder()).collect()
        assert rows[0].__fields__ == odd.columns
        assert len(rows) == (9 if name == "near duplicates" else 10)
        assert all(row[column] == 7 for row in rows for column in clashing)
        assert stage(spark, documents(spark, []), folder()).count() == 0


def test_only_the_row_that_leaks_goes(spark):
    item = spark.read.parquet(f"{folder()}/benchmark.parquet").where("text IS NOT NULL").first().text
    docs = spark.createDataFrame([(None, f"so {item} then"), (None, "clean"), (1, item), (1, "clean too"), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_leaked_benchmarks(spark, docs, folder()).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, "clean"), (1, "clean too"), (2, None)}


def test_queries_give_each_document_one_row(spark):
    rows = spark.read.parquet(f"{folder()}/documents.parquet").count()
    for query in (queries.sharded_documents, queries.similar_documents, queries.quality_scores, queries.documents_without_boilerplate,
                  queries.token_file_contents, queries.token_counts, queries.documents_without_repeats):
        found = query(spark, folder())
        assert found.count() == found.select("doc_id").distinct().count() == rows
