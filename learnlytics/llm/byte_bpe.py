"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A pre-token starts as single bytes in a linked list. Every pair of neighbours
that the vocabulary can merge waits in the bucket of its merge rank. A bitmap
over the ranks, with a second bitmap over its words, finds the lowest waiting
rank with two find-first-set steps, whatever the length of the pre-token.
Entries whose pair has changed since are skipped when they come up. The cost
grows with the number of merges, so a pre-token of a million characters is
encoded in the time its merges take.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.columns import spare
from learnlytics.llm.pieces import PieceIds, binary, ragged
from learnlytics.llm.words import buffers, slices
from learnlytics.session import ship_package

#: Bits per bitmap word. Two levels cover WORD * WORD ranks.
WORD = 1024
SLICE_BYTES = 4 << 20


class RankQueue:
    """Positions waiting for a merge, lowest rank first, then leftmost."""

    def __init__(self, n_ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self.words = [0] * (n_ranks // WORD + 1)
        self.summary = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            word = rank // WORD
            self.words[word] |= 1 << rank % WORD
            self.summary |= 1 << word
        heapq.heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heapq.heappop(bucket)
        if not bucket:
            self.words[word] = bits & (bits - 1)
            if not self.words[word]:
                self.summary &= self.summary - 1
        return rank, position


class Vocabulary:
    """Token bytes by rank, as a ``.tiktoken`` file lists them."""

    def __init__(self, content: bytes):
        pairs = [line.split() for line in content.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        self.queue = RankQueue(size)
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.length = np.fromiter(map(len, tokens), np.int64, size)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.pieces = PieceIds(lambda pieces: [self.encode_piece(p) for p in pieces])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Merge the bytes of one pre-token, always the lowest rank first, leftmost among equals."""
        ranks, queue = self.ranks, self.queue
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        n = len(piece)
        after = list(range(1, n + 2))  # start of the next part; n ends the list
        before = list(range(-1, n))
        waiting = [-1] * (n + 1)  # rank at which each part merges with the next one
        for i in range(n - 1):
            if (rank := ranks.get(piece[i : i + 2])) is not None:
                waiting[i] = rank
                queue.push(rank, i)
        while queue.summary:
            rank, i = queue.pop()
            if waiting[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            waiting[gone] = waiting[i] = -1
            if end < n:
                before[end] = i
                if (rank := ranks.get(piece[i : after[end]])) is not None:
                    waiting[i] = rank
                    queue.push(rank, i)
            left = before[i]
            if left >= 0:
                rank = ranks.get(piece[left:end])
                waiting[left] = -1 if rank is None else rank
                if rank is not None:
                    queue.push(rank, left)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[ragged(self.start[ids], self.length[ids])]


@cache
def vocabulary(content: bytes) -> Vocabulary:
    """A worker keeps its vocabulary, and the pre-tokens it has met, from task to task."""
    return Vocabulary(content)


def encode_texts(texts: pa.Array, ranks: bytes) -> pa.Array:
    pieces = vocabulary(ranks).pieces
    parts = slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES)
    return joined([binary(*pieces.texts(part.column(0))) for part in parts])


def decode_ids(column: pa.Array, ranks: bytes) -> pa.Array:
    vocab, out = vocabulary(ranks), []
    for part in slices(pa.record_batch([column], ["ids"]), "ids", SLICE_BYTES):
        data, ends = buffers(part.column(0))
        flat = data.view(np.uint32)
        total = np.concatenate([[0], np.cumsum(vocab.length[flat])])
        out.append(binary(vocab.decode(flat), np.diff(total[ends // 4])))
    return joined(out)


def joined(parts: list[pa.Array]) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


# The functions below are marked as not deterministic so that Spark runs them
# once for each text, however often their columns are used.


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text, as little-endian unsigned 32-bit integers in one binary value.

    ``ranks`` is the content of a ``.tiktoken`` file. No special tokens are
    recognised. A null or empty text has an empty value. A column already
    named ``ids`` is replaced; all other columns and rows stay as they are.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, ranks)

    run = F.arrow_udf(encode_batch, "binary").asNondeterministic()
    return df.withColumn(ids, run(F.col(text)))


def decode(df: DataFrame, ranks: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for; null ids give an empty value."""

    def decode_batch(column: pa.Array) -> pa.Array:
        return decode_ids(column, ranks)

    run = F.arrow_udf(decode_batch, "binary").asNondeterministic()
    return df.withColumn(text, run(F.col(ids)))


def round_trip(df: DataFrame, ranks: bytes, text: str = "text", result: str = "coded") -> DataFrame:
    """Encode each text and decode its ids again, in one visit to a worker: a struct of ``ids`` and ``decoded``."""

    def run(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, ranks)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, ranks)], names=["ids", "decoded"])

    return df.withColumn(result, F.arrow_udf(run, "struct<ids binary, decoded binary>").asNondeterministic()(F.col(text)))


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file from a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded bytes."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    ranks = read_ranks()
    return round_trip(docs, ranks).select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def tokenise_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: every document with its token ids and their number, once they decode to its text."""
    ship_package(spark)
    (name,) = spare(docs, "coded")
    coded = round_trip(docs, read_ranks(), result=name)
    whole = F.col(name)["decoded"] == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.when(whole, F.col(name)["ids"]).otherwise(F.raise_error(F.lit("decoded ids differ from the text")).cast("binary"))
    return coded.withColumn("token_ids", ids).withColumn("n_tokens", (F.length(F.col(name)["ids"]) / 4).cast("long")).drop(name)
