"""All stages of the pipeline over a small table."""

from pyspark.sql import functions as F

import corpus_pipeline
from cuadra.llm.mixing import mix_sources
from cuadra.sources.tables import read_table


def test_stages_keep_clean_documents_and_their_order(spark, small, tmp_path):
    # Invented extra rows: no text, no letter, and a column named like one of a stage.
    docs = read_table(spark, small, "documents").withColumn("score", F.col("doc_id") * 2)
    odd = docs.limit(2).withColumns({"doc_id": -F.col("doc_id") - 1, "text": F.when(F.col("doc_id") % 2 == 0, "12 34")})
    docs.union(odd).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, small, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    given = now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, now = now, stage(spark, now, str(tmp_path))
        now.write.parquet(f"{tmp_path}/{name}")
        now = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "encoding" or set(given.columns) <= set(now.columns)
        assert now.select("doc_id").subtract(before.select("doc_id")).isEmpty()
        if name == "mixing":
            mixture = [r.doc_id for r in mix_sources(before).orderBy("stretch", "place", "doc_id").collect()]
    assert [r.doc_id for r in now.orderBy("stretch", "place", "doc_id").collect()] == mixture
    assert all(r.doc_id >= 0 and r.score == 2 * r.doc_id for r in now.select("doc_id", "score").collect())
    good = given.join(read_table(spark, small, "labels").filter("quality = 1"), "doc_id").count()
    assert now.select("doc_id").distinct().count() > 0.5 * good
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == now.count()
