"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingles gives two signature values, the smallest and
the largest shingle under it, so a signature costs half the hash evaluations
of one made of minima. Documents that agree in a whole band of values are
candidates. With 40 bands of 6 values, a pair whose sets overlap by 80 % is
missed with a probability of 5 in a million, a closer pair with less.

Candidates are confirmed on their full shingle sets. Texts with the same set
count once. Candidates that hang together form a group. The members of a small
group are all compared in one task, which only returns the smallest partner
found: no pairs leave it. One with very long texts takes several tasks.

Large groups are mostly form letters, and comparing all of them would take the
square of their number. Two steps avoid that without losing a link:

* Texts that differ only in shingles that no other text of the group has, and in
  equally many of them, link with the same texts. One of them stands for all.
* Sets that overlap by 80 % share one of their rarest shingles, of the rarest
  fifth and one more. Only texts that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from learnlytics.llm.columns import spare
from learnlytics.llm.components import components
from learnlytics.llm.shingles import min_max_bands, shingle_sets
from learnlytics.llm.words import mix, slices
from learnlytics.session import fresh_dir, ship_package

BANDS, ROWS = 40, 6
SLICE_BYTES = 4 << 20
#: What a task compares is dealt into blocks of about so many shingles and texts, two at a
#: time. A group with more texts than one block is large.
BLOCK_SHINGLES, BLOCK_TEXTS = 250_000, 5_000


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, a 128-bit digest of the set, and band hashes of each ``key`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(rows.column("text"), shingle_words)
                full = sets.sizes > 0
                digests = []
                for salt in (1, 2):
                    total = np.concatenate([[0], np.cumsum(mix(sets.values + np.uint64(salt << 60)))]).astype(np.uint64)
                    digests.append(pa.array((total[sets.first[1:]] - total[sets.first[:-1]]).view(np.int64)))
                bands = min_max_bands(sets, BANDS, ROWS).view(np.int64).reshape(-1)
                ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(sets.sizes.astype(np.int64)), *digests, pa.ListArray.from_arrays(ends, bands)],
                    names=["key", "n_shingles", "digest1", "digest2", "bands"],
                )

    return docs.mapInArrow(run, "key long, n_shingles long, digest1 long, digest2 long, bands array<long>")


def linked(keys: np.ndarray, texts: pa.Array, shingle_words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest key that each text of a block reaches over confirmed links, for the texts that have one."""
    sets = shingle_sets(texts, shingle_words)
    sizes, owner = sets.sizes, np.repeat(np.arange(len(keys)), sets.sizes)
    distinct, code = np.unique(sets.values, return_inverse=True)
    reached = keys.copy()
    marked = np.zeros(len(distinct), bool)
    left = np.ones(len(keys), bool)  # texts that no component has yet
    for seed in np.argsort(keys):
        if not left[seed]:
            continue
        left[seed], queue = False, [seed]
        while queue and left.any():
            one = queue.pop()
            mine = code[sets.first[one] : sets.first[one + 1]]
            marked[mine] = True
            open_ = left[owner]
            shared = np.bincount(owner[open_], marked[code[open_]], len(keys))
            marked[mine] = False
            partners = np.flatnonzero(left & (100 * shared >= percent * (sizes[one] + sizes - shared)))
            left[partners] = False
            reached[partners] = keys[seed]
            queue.extend(partners)
    found = reached != keys
    return keys[found], reached[found]


def shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Shingles that several texts of a ``component`` have: one row per ``node`` and ``shingle``, with their number ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(rows.column("text"), shingle_words)
                owner = pa.array(np.repeat(np.arange(rows.num_rows), sets.sizes))
                columns = [rows.column(c).take(owner) for c in ("component", "node")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sets.values.astype(np.int64))], names=["component", "node", "shingle"])

    found = texts.select("component", "node", "text").mapInArrow(run, "component long, node long, shingle long")
    counts = found.groupBy("component", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    return found.join(counts, ["component", "shingle"])


def twins(shared: DataFrame, sized: DataFrame, percent: int) -> DataFrame:
    """Texts with the same links: each ``node``, the ``head`` that stands for it, and if the two are linked themselves."""
    marks = [F.bit_xor(F.xxhash64("shingle", F.lit(salt))).alias(f"mark{salt}") for salt in (1, 2)]
    cores = shared.groupBy("component", "node").agg(F.count("*").alias("core"), *marks).join(sized.select("node", "size"), "node")
    same = ["component", "core", "size", "mark1", "mark2"]
    heads = cores.groupBy(*same).agg(F.min("node").alias("head"))
    close = 100 * F.col("core") >= percent * (2 * F.col("size") - F.col("core"))
    return cores.join(heads, same).select("component", "node", "head", "core", "size", close.alias("close"))


def rarest(shared: DataFrame, alike: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each head, one of which any text that it is linked with has among its own.

    Shingles that no other text has are rarer still and take up places.
    """
    place = F.row_number().over(Window.partitionBy("node").orderBy("n", "shingle"))
    needed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.col("core"))
    heads = alike.where("node = head").select("node", "size", needed.alias("needed")).where("needed > 0")
    return shared.join(heads, "node").withColumn("place", place).where("place <= needed").select("node", "component", "shingle", "size")


def blocks(listed: DataFrame) -> DataFrame:
    """Deal the texts that share a shingle into blocks, and let every two blocks meet: ``low`` and ``high``."""
    cell = ["component", "shingle"]
    needed = F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)
    counts = listed.groupBy(*cell).agg(F.count("*").alias("n"), F.ceil(needed).cast("int").alias("n_blocks")).where("n > 1")
    mine = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    dealt = listed.join(counts, cell).select(*listed.columns, mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
    return dealt.select(*listed.columns, F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more of their union.

    Returns one row per document: ``key``, ``n_shingles``, ``component_id`` (the
    smallest key it reaches over such links) and ``kept`` (it is that document).
    Texts without words, nulls among them, link with nothing. Rows without a
    key are kept and link with nothing. Rows that share a key are one document.
    """
    spark = df.sparkSession
    ship_package(spark)
    docs = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    folder = fresh_dir(spark, "near-duplicates")
    signatures(docs, shingle_words).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # Texts with equal sets are one node, named after the smallest key.
    digest = ["digest1", "digest2", "n_shingles"]
    nodes = signed.where("n_shingles > 0 and key is not null").groupBy(*digest).agg(F.min("key").alias("node"))
    bands = signed.join(nodes, [*digest]).where("key = node").dropDuplicates(["node", *digest]).select("node", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    groups = components(bands.join(lowest, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))

    sized = groups.join(nodes.groupBy("node").agg(F.max("n_shingles").alias("size")), "node")
    large = groups.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_TEXTS).select("component").checkpoint()
    together = sized.join(large, "component", "left_anti").select("node", "component", F.lit(0).cast("long").alias("shingle"), "size")
    cells, alike = blocks(together), None
    if not large.isEmpty():
        theirs = groups.join(large, "component").select(F.col("node").alias("key"), "component")
        shared_shingles(docs.join(theirs, "key").withColumnRenamed("key", "node"), shingle_words).write.parquet(f"{folder}/shared")
        shared = spark.read.parquet(f"{folder}/shared")
        twins(shared, sized, percent).write.parquet(f"{folder}/twins")
        alike = spark.read.parquet(f"{folder}/twins")
        cells = cells.unionByName(blocks(rarest(shared, alike, percent)))

    def compare(cell: pa.Table) -> pa.Table:
        a, b = linked(cell.column("node").to_numpy(), cell.column("text").combine_chunks(), shingle_words, percent)
        return pa.table({"a": a, "b": b})

    members = cells.drop("size").join(docs.withColumnRenamed("key", "node"), "node")
    members.groupBy("component", "shingle", "low", "high").applyInArrow(compare, "a long, b long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    if alike:  # whoever is linked with one of several alike is linked with all of them
        met = links.select(F.col("a").alias("head")).union(links.select("b")).distinct()
        copies = alike.where("node <> head")
        also = copies.where("close").unionByName(copies.where("not close").join(met, "head", "left_semi").select(*copies.columns))
        links = links.union(also.select("node", "head"))
    final = components(links)

    named = nodes.join(final, "node", "left").select(*digest, F.coalesce("component", "node").alias("component_id"))
    own = signed.select("key", *digest).join(named, [*digest], "left")
    group = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return own.select(F.col("key").alias(key), "n_shingles", group.alias("component_id"), F.coalesce(F.col("key") == group, F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles that overlap by 80 %."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: keep one document of each near-duplicate group, on five-word shingles."""
    (gone,) = spare(docs, "gone")
    repeats = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias(gone)).distinct()
    return docs.join(repeats, F.col("doc_id") == F.col(gone), "left_anti")
