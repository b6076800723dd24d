"""Raw documents to encoded training text, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes as
Parquet and reads again for the next one. All stages but the last return the columns of
``documents``, and each sees only what the stages before it kept. Mixing adds ``stretch`` and
``place``, which hold the order of the mixture, since rows may be read in another order than
they were written in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.language import add_language, fit_language
from cuadra.llm.mixing import mix_sources
from cuadra.llm.quality import add_quality, fit_quality
from cuadra.llm.simhash import one_of_each_group
from cuadra.llm.wordpieces import add_pieces, tokenizer_file
from cuadra.session import work_dir
from cuadra.sources.tables import read_table

LEAST_QUALITY = 0.5
# Probability from which on a predicted language replaces another one in ``lang``.
SURE_LANGUAGE = 0.8


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not; null texts count as empty."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return add_quality(docs, model, score="__score").filter(F.col("__score") >= LEAST_QUALITY).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with at least one letter; ``lang`` is filled in where it is null, and corrected
    where the text is almost surely in another language.

    If no document has a ``lang``, there is nothing to learn from and it stays null.
    """
    model, written = fit_language(docs), docs.filter(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return written
    # Columns of the documents that have the names of the answer step aside.
    aside = {c: f"__{c}" for c in ("lang_pred", "score")}
    found = add_language(written.withColumnsRenamed(aside), model)
    better = F.col("lang").isNull() | (F.col("score") >= SURE_LANGUAGE)
    found = found.withColumn("lang", F.when(better, F.col("lang_pred")).otherwise(F.col("lang")))
    return found.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words are one group."""
    return one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, those of rare sources repeated; sorting by (stretch, place) gives the
    mixture."""
    kept = [c for c in docs.columns if c not in ("stretch", "place")]
    return mix_sources(docs).select(*kept, "stretch", "place").orderBy("stretch", "place", "doc_id")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids, with the source bytes of each and the text they decode to."""
    return add_pieces(docs, tokenizer_file("piece_bpe_32k.model"), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; their tables stay in a new folder of the shared one."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
