"""Quality rules for documents and for the hosts that they come from.

Each document is held against simple rules about its words, lines and symbols. The share of a host's
documents that fail says more about the host than about one page, but a host with three pages tells little.
So every host's share is shrunk towards the shares of all hosts by a beta prior fitted to them. Documents
of a host whose shrunk share is too high are rejected even if they pass the rules themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import free_name, map_rows, write_step
from cadence.llm.words import hash_spans, hash_words, join_hashes, mix, slices, split_words

#: A document needs this many words.
FEWEST_WORDS = 20
#: At most this share of its words may lie in repeated windows.
MOST_REPEATED_PERCENT = 30
#: Words of a window that counts as repeated when the text holds it twice.
WINDOW_WORDS = 8
#: A host is rejected when its shrunk share of failed documents is above this.
HOST_LIMIT = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text: words, their characters, symbols, repeated lines, words in repeated windows.

    A line counts as repeated if it has a word and equals an earlier line. A null text has zeros.
    """
    words = split_words(column)
    n = len(column)
    characters = (words.data & 0xC0) != 0x80
    totals = np.append(0, np.cumsum(characters))
    symbols = np.append(0, np.cumsum(_SYMBOLS[words.data]))[words.offsets]
    return {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": np.bincount(words.row, totals[words.end] - totals[words.start], minlength=n).astype(np.int64),
        "n_symbols": np.diff(symbols),
        "n_dup_lines": _repeated_lines(words, n),
        "n_repeat_words": _words_in_repeated_windows(words, n),
    }


def _repeated_lines(words, n: int) -> np.ndarray:
    breaks = np.unique(np.concatenate([np.flatnonzero(words.data == 10) + 1, words.offsets[:-1]]))
    line_of = np.unique(np.searchsorted(breaks, words.start, side="right") - 1)
    if not len(line_of):
        return np.zeros(n, np.int64)
    start = breaks[line_of]
    end = np.append(breaks, len(words.data))[line_of + 1]
    end -= (words.data[end - 1] == 10)
    row = np.searchsorted(words.offsets, start, side="right") - 1
    keys = mix(hash_spans(words.data, start, end) + mix(row.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n)


def _words_in_repeated_windows(words, n: int) -> np.ndarray:
    windows = join_hashes(hash_words(words, lower=False), WINDOW_WORDS)
    within = words.row[:len(windows)] == words.row[WINDOW_WORDS - 1:WINDOW_WORDS - 1 + len(windows)]
    places = np.flatnonzero(within)
    keys = mix(windows[places] + mix(words.row[places].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(edges, places[repeated], 1)
    np.add.at(edges, places[repeated] + WINDOW_WORDS, -1)
    return np.bincount(words.row[np.cumsum(edges[:-1]) > 0], minlength=n)


def breaks_rules(found: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each text has too few words or repeats itself too much."""
    return (found["n_words"] < FEWEST_WORDS) | \
        (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])


def measured(docs: DataFrame, host: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, host, the measures, base_failed) per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                found = measure(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(part)), batch.column("host").slice(first, len(part)),
                     *(pa.array(found[m].astype(np.int64)) for m in _MEASURES), pa.array(breaks_rules(found))],
                    ["id", "host", *_MEASURES, "base_failed"])
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), host.cast("string").alias("host"),
                         F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "id long, host string, " + ", ".join(f"{m} long" for m in _MEASURES)
                             + ", base_failed boolean")


def host_verdicts(documents: DataFrame) -> DataFrame:
    """Return (host, n_docs, n_failed, shrunk_rate, rejected) from ``measured`` rows; a null host is no host.

    The beta prior has the mean and the spread of all hosts' rates, each host weighing as its documents do.
    Its strength is the size of a sample that would tell as much as the other hosts do.
    """
    hosts = documents.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    hosts = write_step(hosts)
    n, rate = F.col("n_docs").cast("double"), F.col("n_failed") / F.col("n_docs")
    sums = hosts.agg(F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"),
                     F.sum(n * rate).alias("f"), F.sum(n * rate * rate).alias("ff")).first()
    mean, strength = _beta_prior(sums["k"], sums["n"] or 0.0, sums["nn"] or 0.0, sums["f"] or 0.0, sums["ff"] or 0.0)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("shrunk_rate", shrunk).withColumn("rejected", F.col("shrunk_rate") > HOST_LIMIT)


def _beta_prior(hosts: int, docs: float, squares: float, failed: float, spread: float) -> tuple[float, float]:
    """Mean and strength of the prior by the method of moments, less the spread that chance alone gives."""
    if not docs:
        return 0.0, 1.0
    mean = failed / docs
    noise = mean * (1 - mean)
    between = (spread - docs * mean * mean - (hosts - 1) * noise) / max(docs - squares / docs, 1.0)
    if noise <= 0 or between <= noise / 1e6:
        return mean, 1e6 if noise > 0 and hosts > 1 else 1.0
    return mean, max(1.0, noise / between - 1)


def judge(docs: DataFrame, host: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, the measures, base_failed, host_rate, kept) for each document.

    kept is false for a document that breaks a rule or whose host is rejected. A null or blank text has no
    words and fails; a document without a host is judged by its text alone.
    """
    documents = write_step(measured(docs, host, id_column, text_column))
    hosts = write_step(host_verdicts(documents).select("host", "shrunk_rate", "rejected"))
    return documents.join(hosts, "host", "left").select(
        F.col("id").alias(id_column), *_MEASURES, "base_failed",
        F.col("shrunk_rate").alias("host_rate"),
        (~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame, host: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    Texts stay where they are: only the list of rejected hosts is joined, and rules are applied in place.
    """
    documents = measured(docs, host, id_column, text_column)
    name = free_name(docs, "rejected_host")
    rejected = write_step(host_verdicts(documents).where("rejected").select(F.col("host").alias(name)))
    good_hosts = docs.join(rejected, host.cast("string") == F.col(name), "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(text_column)):
                yield batch.slice(first, len(part)).filter(pc.invert(pa.array(breaks_rules(measure(part)))))
    return map_rows(good_hosts, run, docs.schema)
