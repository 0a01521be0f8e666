"""From raw documents to training tokens: each stage works on all that the one before it kept.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables folder) and returns a DataFrame, which
``run`` writes as Parquet and reads again before the next stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.byte_bpe import encode_documents
from cadence.llm.jaccard_join import keep_one_of_each
from cadence.llm.mixing import draw_mix
from cadence.llm.passages import drop_repeated_passages
from cadence.llm.quality_rules import keep_good
from cadence.llm.tables import read_table, write_step


#: Documents that pass between Spark and Python at once. Texts are long, and a worker holds a few batches.
BATCH_ROWS = 2000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents with too few words or too much repetition, and those of sources that mostly fail.

    This and all later stages pass ``BATCH_ROWS`` documents at a time to Python, which the session's settings decide.
    """
    spark.conf.set(ARROW_ROWS, BATCH_ROWS)
    return keep_good(docs, host=F.col("source"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return keep_one_of_each(docs, shingle_words=5, percent=80)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw one and a half times the words by the sources' weights; a document used twice has two rows."""
    return draw_mix(docs, sources=F.array("source"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level token ids of each row, from the tokenizer files in ``TOKENIZER_DIR``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a tables folder; return (doc_id, ids).

    The session's settings are afterwards as they were before.
    """
    before = spark.conf.get(ARROW_ROWS)
    docs = read_table(spark, sf_dir, "documents")
    try:
        for _, stage in STAGES:
            docs = write_step(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(ARROW_ROWS, before)
    return docs
