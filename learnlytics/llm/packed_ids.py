"""Token ids as fixed-width bit-packed blocks.

Each id takes as many bits as the largest id of the vocabulary needs. A file
set is a Parquet table with one row per block: the packed ids, how many there
are, and where each of the block's documents ends. Any block can be read
alone, and any id in it is found from its position: id ``i`` starts at bit
``i * bits``. Storing the blocks through Spark's own writer keeps the output
whole when executors are lost, on every file system that Spark can write to.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from learnlytics.llm.pieces import PieceIds, binary
from learnlytics.llm.words import slices
from learnlytics.session import fresh_dir, ship_package

BLOCK = "part int, block int, bits int, n_ids long, doc_ids array<long>, doc_tokens array<long>, packed binary"
#: Text that goes into one block, and text that one task sorts, about.
BLOCK_BYTES, RANGE_BYTES = 4 << 20, 64 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids into ``bits`` bits each, lowest bit first. Eight ids fill ``bits`` bytes."""
    if not 1 <= bits <= 32:
        raise ValueError("ids take 1 to 32 bits")
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        moved = lanes[:, lane] << np.uint64(shift)
        for byte in range(first, (lane * bits + bits + 7) // 8):
            out[:, byte] |= (moved >> np.uint64(8 * (byte - first))).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, without reading those before them."""
    at = np.arange(start, stop, dtype=np.int64) * bits
    if not len(at):
        return np.empty(0, np.uint32)
    low, high = at[0] // 8, (at[-1] + bits + 7) // 8
    data = np.zeros(high - low + 8, np.uint8)
    data[: high - low] = np.frombuffer(packed, np.uint8, high - low, low)
    eight = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    return ((eight[at // 8 - low] >> (at % 8).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


class Encoder:
    """A byte-level BPE tokenizer of the ``tokenizers`` library, run on the pre-tokens it hasn't met before."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.bits = max(1, (tokenizer.get_vocab_size() - 1).bit_length())
        # Byte-level vocabularies spell bytes as characters: printable ones as themselves, the others from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.spelling = {byte: byte if byte in printable else next(others) for byte in range(256)}
        self.pieces = PieceIds(self.encode)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        return [[t.id for t in self.model.tokenize(p.decode("latin-1").translate(self.spelling))] for p in pieces]


@cache
def encoder(definition: str) -> Encoder:
    """A worker keeps its tokenizer, and the pre-tokens it has met, from task to task."""
    return Encoder(definition)


def write_ids(docs: DataFrame, definition: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id``, and write the ids in ascending order of ``key``.

    ``definition`` is the content of a byte-level BPE tokenizer file. Null
    texts are empty. Rows without a key come first, repeated keys stay
    neighbours, and an empty table gives a file set without blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, block = encoder(definition), 0
        for batch in batches:
            for rows in slices(batch, "text", BLOCK_BYTES):
                ids, counts = coder.pieces.texts(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([rows.column("part")[0].as_py()], pa.int32()),
                        pa.array([block], pa.int32()),
                        pa.array([coder.bits], pa.int32()),
                        pa.array([len(ids)], pa.int64()),
                        pa.ListArray.from_arrays([0, rows.num_rows], rows.column("key")),
                        pa.ListArray.from_arrays([0, rows.num_rows], pa.array(counts + 1)),
                        pa.array([pack(ids, coder.bits)], pa.binary()),
                    ],
                    names=["part", "block", "bits", "n_ids", "doc_ids", "doc_tokens", "packed"],
                )
                block += 1

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // RANGE_BYTES + 1)
    ordered = rows.repartitionByRange(n_ranges, "key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(run, BLOCK).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents before it) and its ids, 32 bits each."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    # One row per part, whatever the number of documents.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("part" if not keys else "block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before()), F.lit(0)).alias("part_start"))
    places = (
        blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(before("part")), F.lit(0)).alias("block_start"))
        .join(parts, "part")
        .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, bits, n, packed, tokens = (batch.column(c)[row].as_py() for c in ("start", "bits", "n_ids", "packed", "doc_tokens"))
                counts = np.asarray(tokens, np.int64)
                ids = unpack(packed, bits, 0, n)
                starts = pa.array(start + np.cumsum(counts) - counts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values, starts, binary(ids, counts)], names=["doc_id", "start", "ids"])

    return blocks.join(places, ["part", "block"]).mapInArrow(run, "doc_id long, start long, ids binary")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed ids and read them back: place, length and checksum of each document's ids."""
    ship_package(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = fresh_dir(spark, "packed-ids")
    write_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, path)
    return read_ids(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
