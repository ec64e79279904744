"""Document quality by nearest-neighbour voting among latent-semantic vectors.

A text becomes counts of its words, and of their forms: how each word begins
and ends, how long it is, and whether it repeats the word before it. Words tell
sense from nonsense; forms tell prose from shouting, tables, symbol noise and
word repetition in any language. The
strongest directions of these counts in a labelled sample span the latent
space. Every document is compared with every labelled vector, block by block,
and its nearest neighbours vote with their labels, the closer the heavier.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.columns import spare
from learnlytics.llm.words import mix, not_space, slices, split
from learnlytics.session import ship_package

#: Size of the hashed vocabulary, of the latent space, and of the vote.
FORMS, WORDS, DIRECTIONS, NEIGHBOURS = 1024, 1024, 64, 15
TERMS = FORMS + WORDS
#: Weight of words beside forms: most words of a short text are in no labelled one.
WORD_WEIGHT = 0.2
#: Labelled documents to learn from at most. This bounds what is broadcast, 3 MB, and the counts that the driver holds, 64 MB.
MAX_LABELLED = 8_000
#: Similarities are raised to this power before they weigh votes, and the share of
#: good labels votes too, with the weight of one identical neighbour.
SHARPNESS = 8
SLICE_BYTES, SLICE_ROWS = 4 << 20, 250
CODEC = "lz4_raw"


def character_classes() -> np.ndarray:
    """Lower-case and non-ASCII letters, capitals and digits each count as one character; others stay."""
    table = np.arange(256, dtype=np.uint8)
    for lo, hi, name in ((97, 123, "a"), (128, 256, "a"), (65, 91, "A"), (48, 58, "0")):
        table[lo:hi] = ord(name)
    return table


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of the hashed word forms of each text, and of its hashed words."""
    words = split(texts, not_space())
    doc, size = words.doc(), words.end - words.start
    form = character_classes()[words.data].astype(np.uint64)
    hashes = words.hashes()
    repeated = np.zeros(len(doc), np.uint64)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    code = np.minimum(size, 12).astype(np.uint64) // np.uint64(3) + repeated * np.uint64(8)
    for at in (words.start, np.minimum(words.start + 1, words.end - 1), words.end - 1, np.maximum(words.end - 2, words.start), np.maximum(words.end - 3, words.start)):
        code = code * np.uint64(256) + form[at]
    terms = (mix(code) % np.uint64(FORMS)).astype(np.int64), (hashes % np.uint64(WORDS)).astype(np.int64) + FORMS
    both = np.concatenate([doc * TERMS + term for term in terms])
    return np.bincount(both, minlength=len(texts) * TERMS).reshape(len(texts), TERMS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Labelled vectors and the way from term counts to them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        rarity = (1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))).astype(np.float32)
        rarity[FORMS:] *= WORD_WEIGHT
        model = cls(rarity, np.empty(0), np.empty(0), labels.astype(np.float32))
        # Block by block, since every step makes another copy of the counts.
        blocks = [counts[at : at + SLICE_ROWS] for at in range(0, len(counts), SLICE_ROWS)]
        products = np.zeros((TERMS, TERMS), np.float32)
        for block in blocks:
            weighted = model.weigh(block)
            products += weighted.T @ weighted
        model.directions = np.linalg.eigh(products)[1][:, -DIRECTIONS:].astype(np.float32)
        model.vectors = np.concatenate([model.place(block) for block in blocks] or [np.empty((0, DIRECTIONS), np.float32)])
        return model

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        share = counts.astype(np.float32) / np.maximum(counts.sum(1, keepdims=True, dtype=np.float32), 1)
        return unit(np.sqrt(share) * self.rarity)

    def place(self, counts: np.ndarray) -> np.ndarray:
        return unit(self.weigh(counts) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of good labels among the nearest neighbours of each row."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        empty = counts.sum(1) == 0
        if not len(self.labels):
            return np.where(empty, 0.0, prior)
        cosines = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(cosines, nearest, 1), 0, 1).astype(np.float64) ** SHARPNESS
        return np.where(empty, 0.0, ((weights * self.labels[nearest]).sum(1) + prior) / (weights.sum(1) + 1))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Voters:
    """Learn from at most ``MAX_LABELLED`` labelled documents, picked by a hash of their key.

    Rows without a key or label are left out. Without any labelled document,
    every score of a text with words will be 0.5.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("of")).agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("of"), "of").limit(MAX_LABELLED)

    def count(texts: pa.Array) -> pa.Array:
        rows = [term_counts(part.column(0)) for part in slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES, SLICE_ROWS)]
        # Most counts are 0, so packed rows are a small part of their size.
        return pa.array([pa.compress(row.tobytes(), CODEC, asbytes=True) for block in rows for row in block.astype(np.uint32)], pa.binary())

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("key") == F.col("of"))
    rows = texts.select("key", "label", F.arrow_udf(count, "binary")("text").alias("counts")).toArrow().sort_by("key")
    counts = np.zeros((len(rows), TERMS), np.uint32)
    for row, packed in zip(counts, rows["counts"]):
        row[:] = np.frombuffer(pa.decompress(packed.as_py(), row.nbytes, CODEC), np.uint32)
    return Voters.fit(counts, rows["label"].to_numpy())


def score(df: DataFrame, voters: Voters, text: str = "text", result: str = "score") -> DataFrame:
    """Add each text's score from 0 to 1; a text without words, or a null, has nothing to learn from and gets 0.

    A column already named ``result`` is replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(voters)

    def vote(texts: pa.Array) -> pa.Array:
        parts = slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES, SLICE_ROWS)
        scores = [shared.value.score(term_counts(part.column(0))) for part in parts]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return df.withColumn(result, F.arrow_udf(vote, "double").asNondeterministic()(F.col(text)))


def held_out(key: str = "doc_id"):
    """A quarter of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def learn(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Voters:
    return fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))


def score_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, and whether it passes the threshold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, learn(spark, docs, sf_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pipeline stage: drop the documents whose quality score is below the threshold.

    Without any labelled document there is no quality to tell, and this is an error.
    """
    (name,) = spare(docs, "score")
    voters = learn(spark, docs, sf_dir)
    if not len(voters.labels) and not docs.isEmpty():
        raise ValueError("no document has a usable quality label to learn from")
    return score(docs, voters, result=name).where(F.col(name) >= threshold).drop(name)
