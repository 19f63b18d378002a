"""The text operators applied to whole tables, as (spark, folder) jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import decontamination, html_text, language_id, license_scan, line_dedup, long_repeats, near_duplicates, packing, quality_rules, toxicity, warc
from cumulus.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id: Column) -> Column:
    """A fifth of the ids, chosen by a checksum of their digits, kept out of every fit."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first quality figures and the verdict of every document."""
    judged = quality_rules.clean_lines(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "kept_percent")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are gone."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The sentence model learned from the labelled documents outside the held-out fifth."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.fit_toxicity(_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, and its offending sentences."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(~held_out(F.col("doc_id"))), _vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence of 1024 tokens."""
    return packed(_table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents as pieces of sequences, with a checksum in place of the ids."""
    pieces = packing.pack(docs, _vocabulary_file("byte_bpe_50k.tiktoken"), added_file=_vocabulary_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of documents that share nine tenths of their three-word shingles with each."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"), shingle_words=3, min_percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the document."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without its site's templates."""
    pages = html_text.extract_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, in the order of capture histories."""
    archive_folder = work_folder(spark, "warc")
    archives = warc.write_archives(_table(spark, folder, "pages"), archive_folder)
    captures = warc.index_archives(spark, archives, archive_folder)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset", "length")


def documents_without_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without bytes in strings of 200 that occur elsewhere."""
    found = long_repeats.remove_long_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements of every document."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.col("phrase_places.start")
    return found.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrase_places.label")), ",").alias("base_labels"),
        F.array_join("license_labels", ",").alias("labels"), F.col("license_score").alias("score"))
