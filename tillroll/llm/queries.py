"""Corpus jobs over a folder of tables: each takes a session and the folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.collocations import mine_collocations
from tillroll.llm.conversations import format_conversations
from tillroll.llm.decontamination import find_test_items
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.language import identify_languages
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.ngram_join import ngram_jaccard_join
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import personal_data_per_document
from tillroll.llm.quality import judge_quality
from tillroll.llm.secret_scan import secrets_per_document
from tillroll.llm.substring_dedup import dedup_substrings
from tillroll.llm.token_alignment import align_tokenizers


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The tokenizer that packing counts with, from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_find_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that copy a benchmark item, whole or edited."""
    return find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the three-line windows that repeat an earlier one."""
    return dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    packed = pack_documents(_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return ngram_jaccard_join(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled ones outside the held-out quarter."""
    return identify_languages(_table(spark, folder, "documents"))


def run_secrets_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: numbers, places and whether they look live."""
    return secrets_per_document(_table(spark, folder, "documents"))


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is worth keeping."""
    return judge_quality(_table(spark, folder, "documents"))


def run_format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations that are no snapshot of a longer one, as chat text."""
    return format_conversations(_table(spark, folder, "conversations"))


def run_dedup_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its 20-word runs that start earlier: word counts and a digest of what is left."""
    return dedup_substrings(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def run_extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(_table(spark, folder, "pages"))


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: numbers of known forms and all places."""
    return personal_data_per_document(_table(spark, folder, "documents"))


def run_mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most telling phrases of each language in the documents."""
    return mine_collocations(_table(spark, folder, "documents"))


def run_align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenizer cut each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(_table(spark, folder, "documents"), *paths)
