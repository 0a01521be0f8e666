"""Byte-level BPE: whole texts to token ids and back, with the tokenizers library over Arrow batches.

The library merges characters, not bytes. So every byte is mapped to a printable character of its own:
the vocabulary is read from a file of ranked byte strings and spelled in those characters, and decoding
reverses the table. A token may end inside a character of several bytes; its bytes only form text again
together with its neighbours', which is why decoding joins bytes before it reads characters.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.token_cache import PieceEncoder, flat_ids
from cadence.llm.words import slices

#: The pattern that cuts a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose ids are passed on at once.
PART_BYTES = 2 << 20

#: White space other than space, tab, line feed, vertical tab, form feed and carriage return, in UTF-8.
_OTHER_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each id, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def merges_of(tokens: list[bytes]) -> list[tuple[bytes, bytes]]:
    """The merge that makes each token of several bytes, in the order of the ranks.

    It joins the two parts that are left when the token's bytes are merged by all earlier ranks.
    """
    rank = {token: k for k, token in enumerate(tokens) if token}
    found = []
    for k, token in enumerate(tokens):
        if len(token) < 2:
            continue
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], k))
            if rank.get(parts[best] + parts[best + 1], k) >= k:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            found.append((parts[0], parts[1]))
    return found


class ByteBpe:
    """Encodes and decodes text columns by a file of ranked byte strings, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        self.tokens = read_ranks(path)
        character = byte_characters()
        spell = lambda token: "".join(character[b] for b in token)
        vocabulary = {spell(token): k for k, token in enumerate(self.tokens) if token}
        merges = [(spell(a), spell(b)) for a, b in merges_of(self.tokens)]
        self.tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.pieces = PieceEncoder(lambda texts: flat_ids(self.tokenizer.encode_batch_fast(texts)), keep_space=True,
                                   whole=lambda text: bool(_OTHER_SPACE.search(text)))
        self.bytes_of = np.array([*self.tokens, None], object)[:-1]
        self.digits_of = np.array([*map(str, range(len(self.tokens))), None], object)[:-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(bounds, ids) of a text column; a null text has no ids."""
        return self.pieces.column(texts)

    def offsets(self, text: str) -> list[tuple[int, int, int]]:
        """(id, first character, end character) of a text; parts of one character share its place."""
        found = self.tokenizer.encode(text)
        return [(i, a, b) for i, (a, b) in zip(found.ids, found.offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes_of[ids].tolist())


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One tokenizer for all batches that a worker process handles."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, ids): the token ids of each whole text, as an array. A null text has an empty array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text"), PART_BYTES):
                bounds, ids = byte_bpe(path).encode(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(part)), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)],
                    ["id", "ids"])
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Return (id, text) from arrays of ids; bytes that form no character become U+FFFD. Null ids: no text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else byte_bpe(path).decode(np.array(ids, np.int64)).decode(errors="replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])
    chosen = encoded.select(F.col(id_column).cast("long").alias("id"), F.col(ids_column).alias("ids"))
    return chosen.mapInArrow(run, "id long, text string").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids, and return (id, n_tokens, ids_sha256, decoded_sha256).

    The first digest is of the decimal ids joined by spaces, the second of the decoded bytes. Both are
    taken where the ids are made, so that ids needn't move. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bpe = byte_bpe(path)
            for first, part in slices(batch.column("text"), PART_BYTES):
                bounds, ids = bpe.encode(part)
                listed, decoded = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = ids[a:b]
                    listed.append(hashlib.sha256(" ".join(bpe.digits_of[own].tolist()).encode()).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(own)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(part)), pa.array(np.diff(bounds)),
                     pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string") \
        .withColumnRenamed("id", id_column)
