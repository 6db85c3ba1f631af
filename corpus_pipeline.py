"""From raw documents to packed training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language import UNKNOWN, fit_languages, held_out, predict_languages
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.ngram_join import ngram_jaccard_join
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import default_tokenizer
from tillroll.llm.storage import Stage, drop_documents

#: Calibrated probability below which a text has no clear language.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those of no clear language."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    rejected = predict_languages(docs, model).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return drop_documents(docs, rejected, Stage(spark, "language-stage"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, and documents of which no text is left."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    found = dedup_lines(docs.select("doc_id", "text", rest))
    left = found.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    columns = {c: F.col("rest")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(columns["n_chars"])
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    copies = ngram_jaccard_join(docs).where("doc_id != component_id")
    return drop_documents(docs, copies, Stage(spark, "near-copies-stage"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences: each piece with its ids, its sequence and its offset there."""
    return pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    stage = Stage(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage.keep(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
