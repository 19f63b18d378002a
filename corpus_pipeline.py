"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import decontamination, line_dedup, near_duplicates, queries, toxicity
from cumulus.session import work_folder


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the text's length brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, folder))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds."""
    return _with_text(docs, line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every class of near duplicates.

    Documents with a NULL id are not compared and all stay.
    """
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Rows are told apart by id and text together, so each is judged by its own
    text also where ids are NULL or repeated.
    """
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    key = F.xxhash64(docs["doc_id"], docs["text"])
    leaks = decontamination.find_leaks(docs.select(key.alias("row_key"), "text"), items, id="row_key")
    leaks = leaks.select(F.col("doc_id").alias("leak_key")).distinct()
    return docs.join(leaks, key == leaks["leak_key"], "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is kept in a new shared folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    results = work_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
