"""BPE with word ends: whole texts to token ids and back, through a lexicon of the corpus's frequent words.

It is for vocabularies that ignore white space and case and merge runs of letters, single digits and runs of other
characters apart. A text's ids are then those of such words, one after another. So the ids of frequent words are
worked out once: the words become a minimal transducer whose output leads to their ids, and every machine maps the
file. Words that it doesn't know are merged by the tokenizers library, once per part of a batch. The result is the
library's own for every text, whatever the lexicon holds.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import share_file, write_step
from cadence.llm.token_files import WordTokenizer
from cadence.llm.word_automaton import MOST_BYTES, build_automaton, map_file, mapped_automaton, pack
from cadence.llm.words import Words, hash_words, slices, split_words, spread, word_texts

#: A word is frequent if it is at least one in this many of all words. So the lexicon holds no more than this many.
LEXICON_WORDS = 500_000
#: Bytes of text handled at once.
PART_BYTES = 2 << 20

#: Bytes as letters (1), digits (2), others (3) and parts of characters beyond ASCII (0).
_KINDS = np.full(256, 3, np.uint8)
_KINDS[128:] = 0
_KINDS[48:58] = 2
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def merged_words(part: pa.Array, whole: bytes) -> Words:
    """The words of some texts, cut where two ASCII characters are never merged, and in lower case if all ASCII.

    Words that hold an apostrophe, which may open a contraction, or a byte of ``whole`` are left as they are.
    """
    words = split_words(part)
    if not len(words.start):
        return words
    # Each word reaches to the start of the next here: white space is a character of its own kind.
    reach = np.diff(words.start, append=len(words.data))
    kinds = _KINDS[words.data]
    kept = np.logical_or.reduceat(np.isin(words.data, np.frombuffer(b"'" + whole, np.uint8)), words.start)
    cut = np.zeros(len(kinds), bool)
    cut[1:] = (kinds[1:] > 0) & (kinds[:-1] > 0) & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == 2))
    cut[words.start[0]:] &= np.repeat(~kept, reach)
    cut &= ~_SPACE[words.data]
    cut[words.start] = False
    inner = np.flatnonzero(cut)
    start, end = np.sort(np.append(words.start, inner)), np.sort(np.append(words.end, inner))
    lower = (np.minimum.reduceat(kinds, start) > 0) & ~kept[np.searchsorted(words.start, start, side="right") - 1]
    data = words.data.copy()
    data[start[0]:] = np.where(np.repeat(lower, np.diff(start, append=len(data))), _LOWER[data[start[0]:]], data[start[0]:])
    return Words(data, words.offsets, np.searchsorted(words.offsets, start, side="right") - 1, start, end)


def count_words(docs: DataFrame, whole: bytes, text_column: str = "text") -> DataFrame:
    """Return (word, n): how often each word that is merged on its own comes in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column("text"), PART_BYTES):
                words = merged_words(part, whole)
                places, first = _distinct(words)
                yield pa.RecordBatch.from_arrays(
                    [word_texts(words, first), pa.array(np.bincount(places, minlength=len(first)))], ["word", "n"])
    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, path: str, text_column: str = "text") -> str:
    """Compile the frequent words of ``docs`` with their ids and send the file to all machines; return its name."""
    counts = write_step(count_words(docs, _special_starts(path), text_column))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where((F.col("n") * LEXICON_WORDS >= total) & (F.octet_length("word") <= MOST_BYTES))
    words = sorted(w.encode() for w in frequent.select("word").toArrow().column("word").to_pylist())
    sizes, ids = _tokenizer(path).words([w.decode() for w in words])
    lexicon = build_automaton(words)._asdict() | {"bounds": np.append(0, np.cumsum(sizes)), "ids": ids}
    return share_file(docs.sparkSession, "lexicon", pack(lexicon))


def encode_documents(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, ids): the token ids of each whole text, as the tokenizer file at ``path`` gives them.

    ``path`` must exist on every machine. No start or end is added, and truncation and padding are off; the name of
    a special token within a text becomes that token. A null or empty text has an empty array. Repeated ids keep
    their rows, other columns are ignored, and long texts are encoded whole.
    """
    return _each_text(docs, path, id_column, text_column, "ids array<int>",
                      lambda bounds, ids: [pa.ListArray.from_arrays(bounds.astype(np.int32), ids)])


def decode_documents(encoded: DataFrame, path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Return (id, text): the tokens of each array of ids, joined by spaces as the library does for this vocabulary.

    Word ends stay marked. Null ids give a null text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else " ".join(_tokens(path)[0][ids].tolist()) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])
    chosen = encoded.select(F.col(id_column).cast("long").alias("id"), F.col(ids_column).alias("ids"))
    return chosen.mapInArrow(run, "id long, text string").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids, and return (id, n_tokens, ids_sha256, decoded_sha256).

    The digests are of the decimal ids joined by spaces and of the decoded text. They are taken where the ids are
    made, so that ids needn't move. A null text counts as empty.
    """
    def digests(bounds: np.ndarray, ids: np.ndarray) -> list[pa.Array]:
        found = []
        for spelled in _tokens(path)[::-1]:
            joined = (" ".join(spelled[ids[a:b]].tolist()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            found.append(pa.array([hashlib.sha256(text.encode()).hexdigest() for text in joined], pa.string()))
        return [pa.array(np.diff(bounds)), *found]
    return _each_text(docs, path, id_column, text_column,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _each_text(docs: DataFrame, path: str, id_column: str, text_column: str, columns: str, derive) -> DataFrame:
    """One row per text with what ``derive`` makes of (bounds, ids) of some texts."""
    name = share_lexicon(docs, path, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text"), PART_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(part)), *derive(*_encode(part, path, name))],
                                                 ["id", *(column.split()[0] for column in columns.split(", "))])
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, f"id long, {columns}").withColumnRenamed("id", id_column)


def _encode(part: pa.Array, path: str, lexicon: str) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, ids): the ids of text k are ids[bounds[k]:bounds[k + 1]]."""
    automaton, bounds, ids = _lexicon(lexicon)
    words = merged_words(part, _special_starts(path))
    numbers = automaton.numbers(words)
    unseen = np.flatnonzero(numbers < 0)
    if len(unseen):
        rest = words._replace(start=words.start[unseen], end=words.end[unseen])
        places, first = _distinct(rest)
        sizes, merged = _tokenizer(path).words(word_texts(rest, first).to_pylist())
        numbers[unseen] = len(bounds) - 1 + places
        bounds, ids = np.append(bounds, bounds[-1] + np.cumsum(sizes)), np.append(ids, merged)
    sizes = bounds[numbers + 1] - bounds[numbers]
    counts = np.bincount(words.row, sizes, minlength=len(part)).astype(np.int64)
    return np.append(0, np.cumsum(counts)), ids[spread(bounds[numbers], sizes)]


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(which distinct word each word is, the place of a word that is it)."""
    places, found = pd.factorize(hash_words(words, lower=False))
    first = np.empty(len(found), np.int64)
    first[places] = np.arange(len(places))
    return places, first


@functools.lru_cache(maxsize=2)
def _lexicon(name: str):
    arrays = map_file(SparkFiles.get(name))
    return mapped_automaton(arrays), arrays["bounds"], arrays["ids"]


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    words = WordTokenizer(path)
    words.tokenizer.encode_special_tokens = False
    words.tokenizer.no_truncation()
    words.tokenizer.no_padding()
    return words


@functools.lru_cache(maxsize=2)
def _special_starts(path: str) -> bytes:
    """The first bytes of special tokens' names, which are looked for in the text itself."""
    return bytes(sorted({token.content.encode()[0] for token in _tokenizer(path).tokenizer.get_added_tokens_decoder().values()}))


@functools.lru_cache(maxsize=2)
def _tokens(path: str) -> tuple[np.ndarray, np.ndarray]:
    """(token, decimal id) of every id, as text."""
    tokenizer = _tokenizer(path).tokenizer
    last = max(tokenizer.get_vocab(with_added_tokens=True).values())
    spelled = [tokenizer.id_to_token(k) or "" for k in range(last + 1)]
    return np.array([*spelled, None], object)[:-1], np.array([*map(str, range(last + 1)), None], object)[:-1]
