"""Token ids of whole texts, written to compact files in document order and read back.

A file is a Parquet file whose rows are runs of documents that follow one another by id. A run holds the
documents' ids and token counts, its tokens as Simple-8b words, and the word at which each block begins,
so that a reader can decode all blocks of a run, or only those of one document, with array operations.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import simple8b
from cadence.llm.token_cache import PieceEncoder, flat_ids
from cadence.llm.words import slices

#: Bytes of text in a run.
RUN_BYTES = 2 << 20

_RUNS = "file int, first_id long, n_tokens long, ids array<long>, sizes array<long>, words binary, blocks array<long>"


class WordTokenizer:
    """A tokenizer file that drops white space and marks the last token of each of a text's parts.

    Strings of special tokens are ordinary text. A word of letters is one part, so many of them are encoded
    as one text and told apart by the marks, which takes half the time; other words are encoded one by one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat_ids(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each, all ids) of words without white space."""
        letters = np.array([w.isalpha() and "\u0130" not in w for w in words], bool)
        plain = [w for w, only in zip(words, letters.tolist()) if only]
        _, ids = self._encode([" ".join(plain[k:k + 256]) for k in range(0, len(plain), 256)])
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(plain):  # the tokenizer takes a letter for something else
            return self._encode(words)
        sizes = np.zeros(len(words), np.int64)
        sizes[letters] = np.diff(ends, prepend=0)
        sizes[~letters], others = self._encode([w for w, only in zip(words, letters.tolist()) if not only])
        merged = np.zeros(int(sizes.sum()), np.int32)
        of_letters = np.repeat(letters, sizes)
        merged[of_letters], merged[~of_letters] = ids, others
        return sizes, merged


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> PieceEncoder:
    """One tokenizer for all batches that a worker process handles."""
    return PieceEncoder(WordTokenizer(path).words, keep_space=False)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode each whole text, append ``end_id``, and write the ids to a new folder in ascending id order.

    A null text has only the end id. Documents must have ids; equal ids follow one another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for first, part in slices(batch.column("text"), RUN_BYTES):
                bounds, tokens = encoder.column(part)
                tokens = np.insert(tokens, bounds[1:], end_id)
                words, blocks = simple8b.encode(tokens)
                ids = batch.column("id").slice(first, len(part))
                yield pa.RecordBatch.from_arrays([
                    pa.array([0], pa.int32()), ids[:1], pa.array([len(tokens)], pa.int64()), _one_list(ids),
                    _one_list(pa.array(np.diff(bounds) + 1)), pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    _one_list(pa.array(blocks))],
                    ["file", "first_id", "n_tokens", "ids", "sizes", "words", "blocks"])
    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, _RUNS).withColumn("file", F.spark_partition_id()).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, ids) per document; start counts the ids of all documents before it."""
    return _decode(spark, folder, "ids array<long>", lambda texts: pa.array([t.tolist() for t in texts], pa.list_(pa.int64())))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32): the checksum of the ids as little-endian 32-bit integers."""
    return _decode(spark, folder, "ids_crc32 long",
                   lambda texts: pa.array([crc32(t.astype("<u4").tobytes()) for t in texts], pa.int64()))


def _decode(spark: SparkSession, folder: str, column: str, derive: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    """One row per document with its place in the whole stream and what ``derive`` makes of its tokens."""
    runs = spark.read.schema(_RUNS).parquet(folder)
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = (runs.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"), F.min("first_id").alias("first_id"))
             .select("file", before(Window.orderBy("first_id", "file")).alias("file_start")))
    in_file = runs.select("file", "first_id", "n_tokens", "ids", "sizes", "words").withColumn(
        "run_start", before(Window.partitionBy("file").orderBy("first_id", F.element_at("ids", -1))))
    placed = in_file.join(files, "file").select((F.col("file_start") + F.col("run_start")).alias("start"), "ids", "sizes", "words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                tokens = simple8b.decode(np.frombuffer(batch.column("words")[k].as_py(), "<u8"))
                sizes = batch.column("sizes")[k].values.to_numpy()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[k].values, pa.array(batch.column("start")[k].as_py() + ends - sizes),
                     pa.array(sizes), derive(np.split(tokens, ends[:-1]))],
                    ["doc_id", "start", "n_tokens", column.split()[0]])
    return placed.mapInArrow(run, f"doc_id long, start long, n_tokens long, {column}")


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
