"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece reads a blank as a mark in front of the next word. Where no piece
of the vocabulary has a mark behind another character, no piece can reach
from one marked word into the next, so every word is segmented on its own and
always in the same way. A worker therefore segments each distinct word once,
keeps its ids, and puts the ids of a text together by position.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from learnlytics.llm.pieces import PieceIds, ragged
from learnlytics.llm.words import buffers, slices
from learnlytics.session import ship_package

MARK, BLANK = "▁", 32
SLICE_BYTES = 4 << 20
#: Ids that a worker keeps at most; texts without blanks are one long word each.
KEPT_IDS = 8_000_000


class Model:
    """A SentencePiece model and the words that it has segmented."""

    def __init__(self, content: bytes):
        proto = ModelProto()
        proto.ParseFromString(content)
        rules, pieces = proto.normalizer_spec, [p.piece for p in proto.pieces]
        changes = rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces
        if changes or any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("words can't be segmented alone: the model rewrites texts, or a piece crosses a white-space mark")
        self.prefix = bool(rules.add_dummy_prefix)
        self.whole = SentencePieceProcessor(model_proto=content)
        rules.add_dummy_prefix = False  # a word carries its mark already
        self.word = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.ids = PieceIds(lambda words: self.word.encode([w.decode() for w in words], num_threads=1))
        # ASCII characters that no piece has, such as line ends, can't be joined with anything.
        known = set().union(*(piece for k, piece in enumerate(pieces) if not self.whole.is_byte(k)))
        self.alone = np.array([k < 128 and k != BLANK and chr(k) not in known for k in range(256)])
        self.spell(pieces)

    def spell(self, pieces: list[str]) -> None:
        """Keep the bytes that each ordinary piece stands for; a byte piece is named after its byte, as in <0x0A>."""
        whole = self.whole
        bytes_ = [bytes([int(p[3:5], 16)]) if whole.is_byte(k) else p.replace(MARK, " ").encode() for k, p in enumerate(pieces)]
        self.special = np.array([whole.is_control(k) or whole.is_unknown(k) or whole.is_unused(k) for k in range(len(pieces))])
        self.size = np.fromiter(map(len, bytes_), np.int64, len(bytes_))
        self.at = np.cumsum(self.size) - self.size
        self.mark, self.marked = whole.piece_to_id(MARK), np.array([p.startswith(MARK) for p in pieces])
        self.bytes = np.frombuffer(b"".join(bytes_), np.uint8)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of a block of texts, the bounds of its marked words, and the first word of each text."""
        raw, ends = buffers(pc.replace_substring(texts.cast(pa.large_string()), MARK, " "))
        if self.prefix:
            full = ends[1:] > ends[:-1]
            raw = np.insert(raw, ends[:-1][full], BLANK)
            ends = ends + np.concatenate([[0], np.cumsum(full)])
        data = np.zeros(len(raw) + 8, np.uint8)
        data[: len(raw)] = raw
        start, alone = raw == BLANK, self.alone[raw]
        start[1:] &= ~start[:-1]
        start[1:] |= alone[:-1]
        start |= alone
        start[ends[:-1][ends[:-1] < len(raw)]] = True
        bounds = np.append(np.flatnonzero(start), len(raw))
        return data, bounds, np.searchsorted(bounds[:-1], ends)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; nulls and empty texts have none."""
        out = []
        for part in slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES):
            if len(self.ids.flat) > KEPT_IDS:
                self.ids.clear()
            ids, counts = self.ids.spans(*self.words(part.column(0)))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            out.append(pa.ListArray.from_arrays(ends, ids.astype(np.int32)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of ids, as the library decodes it; null lists are empty texts.

        The library itself decodes lists with special ids, with bytes that are no text,
        or with a lone mark in front, behind which it drops another mark.
        """
        ids = ids.fill_null([]) if ids.null_count else ids
        flat, counts = ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy()
        first = np.concatenate([[0], np.cumsum(counts)])
        sizes = np.concatenate([[0], np.cumsum(self.size[flat])])[first]
        data = self.bytes[ragged(self.at[flat], self.size[flat])].tobytes()
        odd = np.concatenate([[0], np.cumsum(self.special[flat])])
        odd = odd[first[1:]] > odd[first[:-1]]
        full = np.flatnonzero(counts)
        odd[full] |= flat[first[full]] == self.mark
        marked = np.zeros(len(ids), bool)
        marked[full] = self.prefix & self.marked[flat[first[full]]]
        out = []
        for k, (start, end) in enumerate(zip(sizes[:-1].tolist(), sizes[1:].tolist())):
            try:
                text = None if odd[k] else data[start:end].decode()
            except UnicodeDecodeError:
                text = None
            if text is None:
                text = self.whole.decode(flat[first[k] : first[k + 1]].tolist())
            elif marked[k]:
                text = text[1:]
            out.append(text)
        return pa.array(out, pa.string())


@cache
def model(content: bytes) -> Model:
    """A worker keeps its model, and the words it has met, from task to task."""
    return Model(content)


# The functions below are marked as not deterministic so that Spark runs them
# once for each text, however often their columns are used.


def encode(df: DataFrame, content: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the piece ids of each text as an array, without begin and end ids.

    ``content`` is a ``.model`` file's. A null or empty text has an empty array.
    A column already named ``ids`` is replaced; all other columns stay.
    """

    def run(texts: pa.Array) -> pa.Array:
        return model(content).encode(texts)

    return df.withColumn(ids, F.arrow_udf(run, "array<int>").asNondeterministic()(F.col(text)))


def decode(df: DataFrame, content: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for; null ids give an empty text."""

    def run(column: pa.Array) -> pa.Array:
        return model(content).decode(column)

    return df.withColumn(text, F.arrow_udf(run, "string").asNondeterministic()(F.col(ids)))


def round_trip(df: DataFrame, content: bytes, text: str = "text", result: str = "coded") -> DataFrame:
    """Encode each text and decode its ids again, in one visit to a worker: a struct of ``ids`` and ``decoded``."""

    def run(texts: pa.Array) -> pa.Array:
        ids = model(content).encode(texts)
        return pa.StructArray.from_arrays([ids, model(content).decode(ids)], names=["ids", "decoded"])

    return df.withColumn(result, F.arrow_udf(run, "struct<ids array<int>, decoded string>").asNondeterministic()(F.col(text)))


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file from a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document: number of pieces, and digests of the ids and of the decoded text."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, read_model()).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
