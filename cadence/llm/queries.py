"""One query per operator: it reads its whole table and returns one row per input row or per finding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import word_bpe
from cadence.llm.byte_bpe import round_trip_digests
from cadence.llm.hard_negatives import mine_hard_negatives
from cadence.llm.jaccard_join import jaccard_components
from cadence.llm.license_scan import scan_licenses
from cadence.llm.main_text import extract_main_text
from cadence.llm.mixing import mix_sources
from cadence.llm.phrases import mine_phrases
from cadence.llm.quality_rules import judge
from cadence.llm.tables import new_folder, read_table
from cadence.llm.token_files import token_file_digests, write_token_files
from cadence.llm.vector_join import vector_links


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents"), shingle_words=3, percent=90)


def byte_token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token ids of every document and the text that they decode to, as digests."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(read_table(spark, folder, "documents"), path)


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of every document, ended by id 2, to files and list each document as read back."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, end_id=2, folder=files)
    return token_file_digests(spark, files)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether its own rules and those of its source let it stay."""
    return judge(read_table(spark, folder, "documents"), host=F.col("source"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes of each, by its source's weight."""
    return mix_sources(read_table(spark, folder, "documents"), sources=F.array("source"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licenses(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of at least 0.9."""
    return vector_links(read_table(spark, folder, "embeddings"), cosine=0.9)


def word_token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Word-piece token ids of every document and the text that they decode to, as digests."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.round_trip_digests(read_table(spark, folder, "documents"), path)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred, against all others.

    One label in seven is moved on by one first, so that some close neighbours differ in label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return mine_phrases(read_table(spark, folder, "documents"))
