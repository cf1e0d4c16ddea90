"""Byte-level byte-pair encoding of texts, and decoding.

A text is split into pieces by a pattern, and in each piece the neighbouring
tokens whose union has the lowest rank merge first, the leftmost one on ties.

The places to merge wait in buckets, one per rank.  A bitmap of three levels
tells which buckets hold places, so the lowest rank is found by three
find-first-set steps, however long the piece is.  Tokens form a linked list.  A merge changes
the pairs beside it; their old places stay in the buckets and are skipped when they
come up.  A piece of n bytes, such as a long line without blanks, takes about n
log n steps.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table

# How the vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEPT_PIECES = 200_000
_LONGEST_KEPT = 64
_BATCH_SIZE = 2 << 20  # characters that are encoded at once


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Vocabulary:
    """Merges pieces of bytes into tokens; ``tokens`` and ``ranks`` tell them apart.

    The ranks must come from byte-pair training: the bytes of every token merge
    into that token.
    """

    def __init__(self, lines: bytes):
        self.ranks = ranks = parse_ranks(lines)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = max(self.tokens) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # All pairs of tokens whose union is a token, as one number each.
        halves = ((ranks.get(t[:k]), ranks.get(t[k:]), r) for t, r in ranks.items() for k in range(1, len(t)))
        pairs = np.array([(a * (self.size + 1) + b, r) for a, b, r in halves if a is not None and b is not None])
        pairs = pairs.reshape(-1, 2)[np.argsort(pairs.reshape(-1, 2)[:, 0])]
        self.keys, self.unions = np.append(pairs[:, 0], 1 << 62), np.append(pairs[:, 1], -1)

    def union(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the union of two tokens, -1 if it is none."""
        key = a * (self.size + 1) + b
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.unions[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian 32-bit numbers."""
        codes = np.frombuffer(b" " + b"".join(piece + b" " for piece in pieces), np.uint8)
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        gaps = np.concatenate([[0], np.cumsum(sizes + 1)])
        token = self.bytes[codes]
        token[gaps] = self.size  # pairs with nothing
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        alive = np.ones(len(token), bool)
        pairs = np.append(self.union(token[:-1], token[1:]), -1)
        queue = RankQueue(self.size)
        queue.push(pairs, np.arange(len(token)))
        while queue.top:
            rank, at = queue.pop()
            at = at[pairs[at] == rank]  # the others are stale
            if len(at) > 1:
                touching = after[at[:-1]] == at[1:]
                if touching.any():  # as in "aaa": every second one of a run, from its left end
                    place = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(np.append(False, touching), 0, place))
                    at = at[(place - first) % 2 == 0]
            gone = after[at]
            end = after[gone]
            token[at], after[at], before[end], alive[gone], pairs[gone] = rank, end, at, False, -1
            changed = np.concatenate([before[at], at])
            pairs[changed] = new = self.union(token[changed], token[after[changed]])
            queue.push(new, changed)
        alive[gaps] = False
        ends = np.cumsum(alive)[gaps].tolist()
        ids = token[alive].astype("<u4").tobytes()
        return [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]


class RankQueue:
    """Buckets of places by rank, and a bitmap of three levels over the buckets in use."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low, self.middle, self.top = [0] * ((ranks >> 6) + 1), [0] * ((ranks >> 12) + 1), 0

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Add places to the buckets of their ranks; those of rank -1 are left out."""
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        ends = np.append(starts[1:], len(ranks)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            if rank in self.buckets:
                self.buckets[rank].append(places[start:end])
            else:
                self.buckets[rank] = [places[start:end]]
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and its places in order, by a find-first-set on each level."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.middle[group]
        part = group << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[part]
        rank = part << 6 | (bits & -bits).bit_length() - 1
        self.low[part] = bits & (bits - 1)
        if not self.low[part]:
            self.middle[group] &= self.middle[group] - 1
            if not self.middle[group]:
                self.top &= self.top - 1
        places = np.sort(np.concatenate(self.buckets.pop(rank)))
        return rank, places[np.diff(places, prepend=-1) > 0]


class Encoder:
    """Encodes texts and remembers short pieces, since most of a corpus are common words."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary, self.split, self.known = vocabulary, regex.compile(pattern).findall, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = [self.split(text) for text in texts]
        new = list({piece for pieces in split for piece in pieces if piece not in self.known})
        coded = [piece.encode() for piece in new]
        ranks = self.vocabulary.ranks
        apart = [k for k, piece in enumerate(coded) if piece not in ranks]
        found = {new[k]: ids for k, ids in zip(apart, self.vocabulary.merge([coded[k] for k in apart]))}
        for piece, body in zip(new, coded):
            self.known[piece] = found[piece] if piece in found else ranks[body].to_bytes(4, "little")
        rows = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        if len(self.known) > _KEPT_PIECES:
            self.known.clear()
        for piece in new:
            if len(piece) > _LONGEST_KEPT:
                self.known.pop(piece, None)
        return rows


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


@lru_cache(maxsize=2)
def _encoder(lines: bytes, pattern: str) -> Encoder:
    return Encoder(_vocabulary(lines), pattern)


def encode_texts(
    documents: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", pattern: str = PATTERN
) -> DataFrame:
    """The token ids of each text: doc_id and ids, as little-endian 32-bit numbers.

    ``ranks`` is the content of a rank file: a line for each token, its bytes in
    base64 and its rank.  All 256 single bytes must be among them.  Special tokens are ordinary text here.

    Null and empty texts have no ids.  Bytes that are not valid UTF-8 are encoded as
    U+FFFD.  Repeated rows are encoded each.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in batches:
            texts, size, start = [], 0, 0
            for k, body in enumerate(batch.column(1)):
                texts.append((body.as_py() or b"").decode(errors="replace"))
                size += len(texts[-1])
                if size > _BATCH_SIZE or k == batch.num_rows - 1:
                    found = pa.array(encoder.encode(texts), pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(found)), found], ["doc_id", "ids"])
                    texts, size, start = [], 0, k + 1

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("body"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_texts(encoded: DataFrame, ranks: bytes, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of token ids: doc_id, ids and decoded, the bytes of all tokens in order.

    Null ids are an empty text.  An id that ``ranks`` doesn't hold is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _vocabulary(ranks).tokens.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(row.as_py() or b"", "<u4").tolist())) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizer`` is the folder of the rank file; TOKENIZER_DIR names the usual one.
    """
    with open(os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    found = decode_texts(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
