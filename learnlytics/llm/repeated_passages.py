"""Remove passages that repeat an earlier document, with prefix-partitioned suffix trees.

A passage repeats if a run of ``WINDOW`` words starts in two documents. In a
suffix tree over all texts, such runs are the internal nodes that lie
``WINDOW`` words deep or deeper. The tree is never built as a whole:

1. Documents are dealt into slices, copies of a text into the same one. A run
   found in one slice only is settled there. To learn which runs occur in
   several slices, each slice sends out the smallest hashed word group of
   every run: repeated runs have it in common, and neighbouring runs mostly
   share it, so little is sent.
2. The suffixes that start with such a run are dealt by their first words.
   A prefix takes in words until one is rare enough for its suffixes to fit a
   task. Each task sorts its suffixes into a subtree and reads the deep nodes
   off the common prefixes of neighbours. Trees are cut at ``WINDOW`` words: a longer
   repeat is a chain of such nodes.
3. Each slice hears which of its runs a smaller document has, and cuts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.columns import spare
from learnlytics.llm.line_labels import among
from learnlytics.llm.pieces import ragged
from learnlytics.llm.words import GOLDEN, Words, buffers, mix, not_space, slices, split, windows
from learnlytics.session import ship_package

WINDOW = 13
#: Words of the groups that stand for a run; each run has WINDOW - GROUP + 1 of them.
GROUP = 8
#: Text in one slice, and occurrences of a word from which a prefix goes on to the next word.
SLICE_BYTES = 4 << 20
FREQUENT = 1_000_000
#: Runs that go to the subtrees take up a sixth less than at zstd's first level.
PACKED = pa.Codec("zstd", compression_level=7)
NO_KEY = np.iinfo(np.int64).max


class Slice:
    """The runs of a block of documents, which stand in ascending order of their keys."""

    def __init__(self, keys: pa.ChunkedArray, texts: pa.ChunkedArray):
        keys = keys.combine_chunks().fill_null(NO_KEY).to_numpy(zero_copy_only=False)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.texts = texts.combine_chunks().take(pa.array(self.order))
        self.words: Words = split(self.texts, not_space())
        self.doc = self.words.doc()
        self.symbols = self.words.hashes() >> np.uint64(32)
        n = max(len(self.doc) - WINDOW + 1, 0)
        self.start = np.flatnonzero(self.doc[:n] == self.doc[WINDOW - 1 :]) if n else np.empty(0, np.int64)

    def marks(self) -> np.ndarray:
        """The smallest hashed word group of each run."""
        groups = windows(self.symbols, GROUP)
        n = len(self.doc) - WINDOW + 1
        lowest = groups[: max(n, 0)].copy()
        for k in range(1, WINDOW - GROUP + 1):
            np.minimum(lowest, groups[k : k + n], out=lowest) if n > 0 else None
        return mix(lowest[self.start])

    def runs(self) -> np.ndarray:
        """A hash of each run."""
        return windows(self.symbols, WINDOW)[self.start]


def packed(array: np.ndarray) -> bytes:
    return PACKED.compress(np.ascontiguousarray(array).tobytes(), asbytes=True)


def unpacked(data: bytes, size: int, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


def parts(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers of each group that has any."""
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    return zip(group[order[first]].tolist(), np.split(order, first[1:]))


def prefix_group(runs: np.ndarray, frequent: np.ndarray, n_groups: int) -> np.ndarray:
    """Group of each suffix, by its first words up to one that isn't frequent."""
    code, going = np.zeros(len(runs), np.uint64), np.ones(len(runs), bool)
    for k in range(WINDOW):
        code = np.where(going, code * GOLDEN + runs[:, k] + np.uint64(1), code)
        going &= among(runs[:, k].astype(np.uint64), frequent)
    return (mix(code) % np.uint64(n_groups)).astype(np.int64)


def subtree(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes; return their order and the number of each one's node at full depth."""
    order = np.lexsort(suffixes.T[::-1])
    placed = suffixes[order]
    common = np.cumprod(placed[1:] == placed[:-1], axis=1).sum(1)  # words shared with the neighbour
    return order, np.concatenate([[0], np.cumsum(common < suffixes.shape[1])])


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Symbols of the words that occur ``FREQUENT`` times or more: at most one for so many words of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                ordered = np.sort(split(rows.column("text"), not_space()).hashes() >> np.uint64(32))
                first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)
                n = np.diff(np.append(first, len(ordered)))
                common = n * 2_000 >= len(ordered)
                yield pa.RecordBatch.from_arrays([pa.array(ordered[first[common]].astype(np.int64)), pa.array(n[common])], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= FREQUENT).select("word").toArrow()
    return np.sort(found["word"].to_numpy().astype(np.uint64))


def remove_repeats(
    df: DataFrame, key: str = "doc_id", text: str = "text", layout: bool = True, counts: tuple[str, str] = ("n_words", "n_removed")
) -> DataFrame:
    """Cut every word that lies in a run of ``WINDOW`` words which also starts in a document with a smaller key.

    Runs are judged on the texts as they came. Returns all columns, the text
    without the cut words, and its number of words and of cut words as ``counts``. With
    ``layout``, white space stays as it was before each kept word; without it, one
    space joins the kept words. Null texts have no words and stay null; rows
    without a key count as later than all others. Columns already named like
    the new ones are replaced.
    """
    ship_package(df.sparkSession)
    df = df.drop(*counts).withColumn(key, F.col(key).cast("long"))
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    # Copies of a text share a slice, unless together they are more than one slice holds.
    digest, size = F.xxhash64("text"), F.octet_length("text")
    copies = docs.groupBy(digest.alias("copy")).agg(F.sum(size).alias("bytes")).where("bytes is not null")
    total = copies.agg(F.sum("bytes")).first()[0] or 0
    n_slices = total // SLICE_BYTES + 1
    large = copies.where(F.col("bytes") > SLICE_BYTES).select("copy", F.ceil(F.col("bytes") / SLICE_BYTES).alias("shares"))
    (of,) = spare(df, "slice")
    spread, shares = spare(df.withColumn(of, F.lit(0)), "copy", "shares")
    dealt = df.join(large.toDF(spread, shares), F.xxhash64(F.col(text)) == F.col(spread), "left")
    share = F.pmod(F.xxhash64(F.col(key)), F.coalesce(F.col(shares), F.lit(1)))
    sliced = dealt.withColumn(of, F.pmod(F.xxhash64(F.xxhash64(F.col(text)), share), F.lit(n_slices))).drop(spread, shares)

    n_groups = n_slices // 4 + 1
    frequent = frequent_words(docs)

    def send_marks(rows: pa.Table) -> pa.Table:
        marks = np.unique(Slice(rows[key], rows[text]).marks())
        out = [(k, rows[of][0].as_py(), len(at), (marks[at] >> np.uint64(32)).astype(np.uint32).tobytes()) for k, at in parts((marks % np.uint64(n_groups)).astype(np.int64))]
        return table(out, ["bucket", "slice", "n", "marks"], [pa.int64()] * 3 + [pa.binary()])

    def shared_marks(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint32) for x in rows["marks"].to_pylist()]
        ordered = np.sort(np.concatenate(sent))
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        out = [(s, b, found.tobytes()) for s, b, x in zip(rows["slice"].to_pylist(), rows["bucket"].to_pylist(), sent) if len(found := np.unique(x[among(x, twice)]))]
        return table(out, ["slice", "bucket", "marks"], [pa.int64(), pa.int64(), pa.binary()])

    def send_suffixes(rows: pa.Table, shared: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and shared.num_rows:
            block = Slice(rows[key], rows[text])
            known = [np.frombuffer(m, np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(b) for b, m in zip(shared["bucket"].to_pylist(), shared["marks"].to_pylist())]
            marks = block.marks()
            marks = marks >> np.uint64(32) << np.uint64(32) | marks % np.uint64(n_groups)
            at = np.flatnonzero(among(marks, np.sort(np.concatenate(known))))
            # The first document with a run speaks for the slice.
            at = at[np.unique(block.runs()[at], return_index=True)[1]]
            start = block.start[at]
            runs = np.stack([block.symbols[start + k].astype(np.uint32) for k in range(WINDOW)], axis=1) if len(at) else np.empty((0, WINDOW), np.uint32)
            keys = block.keys[block.doc[start]]
            for k, own in parts(prefix_group(runs, frequent, n_groups)):
                own = own[subtree(runs[own])[0]]
                out.append((k, rows[of][0].as_py(), len(own), packed(runs[own].T), packed(keys[own])))
        return table(out, ["part", "slice", "n", "runs", "keys"], [pa.int64()] * 3 + [pa.binary()] * 2)

    def deep_nodes(rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_pylist()
        suffixes = np.concatenate([unpacked(x, n * WINDOW, np.uint32).reshape(WINDOW, n).T for x, n in zip(rows["runs"].to_pylist(), sizes)])
        keys = np.concatenate([unpacked(x, n, np.int64) for x, n in zip(rows["keys"].to_pylist(), sizes)])
        sender = np.repeat(np.arange(len(sizes)), sizes)
        order, node = subtree(suffixes)
        first = np.minimum.reduceat(keys[order], np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])))
        later = order[keys[order] > first[node]]
        code = np.zeros(len(later), np.uint64)
        for k in range(WINDOW):
            code = code * GOLDEN + suffixes[later, k]
        out = [(rows["slice"][k].as_py(), mix(code[own]).tobytes()) for k, own in parts(sender[later])]
        return table(out, ["slice", "runs"], [pa.int64(), pa.binary()])

    def cut(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return rows.drop_columns([of]).append_column(counts[0], pa.array([], pa.int64())).append_column(counts[1], pa.array([], pa.int64()))
        block = Slice(rows[key], rows[text])
        runs = block.runs()
        gone = among(runs, np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in earlier["runs"].to_pylist()] or [np.empty(0, np.uint64)])))
        ordered = np.sort(runs)
        again = np.flatnonzero(among(runs, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
        _, first, code = np.unique(runs[again], return_index=True, return_inverse=True)
        owner = block.keys[block.doc[block.start[again]]]
        gone[again] |= owner > owner[first[code]]
        step = np.zeros(len(block.doc) + 1, np.int64)
        np.add.at(step, block.start[gone], 1)
        np.add.at(step, block.start[gone] + WINDOW, -1)
        removed = np.cumsum(step[:-1]) > 0
        n_docs = rows.num_rows
        texts = kept_text(block, removed, layout)
        back = pa.array(np.argsort(block.order))
        out = rows.set_column(rows.column_names.index(text), text, texts.take(back)).drop_columns([of])
        found = np.diff(block.words.first), np.bincount(block.doc[removed], minlength=n_docs)
        for name, values in zip(counts, found):
            out = out.append_column(name, pa.array(values.astype(np.int64)).take(back))
        return out

    marks = sliced.groupBy(of).applyInArrow(send_marks, "bucket long, slice long, n long, marks binary")
    shared = marks.groupBy("bucket").applyInArrow(shared_marks, "slice long, bucket long, marks binary")
    suffixes = sliced.groupBy(of).cogroup(shared.groupBy("slice")).applyInArrow(send_suffixes, "part long, slice long, n long, runs binary, keys binary")
    earlier = suffixes.groupBy("part").applyInArrow(deep_nodes, "slice long, runs binary")
    schema = df.withColumns({name: F.lit(0).cast("long") for name in counts}).schema
    return sliced.groupBy(of).cogroup(earlier.groupBy("slice")).applyInArrow(cut, schema)


def table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)], names=names)


def kept_text(block: Slice, removed: np.ndarray, layout: bool) -> pa.Array:
    """The texts of a slice without the removed words."""
    raw, bounds = buffers(block.texts)
    raw = np.append(raw, np.uint8(32))
    start, end = block.words.start - block.doc - 1, block.words.end - block.doc - 1
    n_docs = len(bounds) - 1
    if layout:  # a removed word goes with the white space before it
        cut_from = np.where(np.isin(np.arange(len(start)), block.words.first), bounds[block.doc], np.append(0, end[:-1])[: len(end)])
        step = np.zeros(len(raw) + 1, np.int32)
        np.add.at(step, cut_from[removed], 1)
        np.add.at(step, end[removed], -1)
        keep = np.cumsum(step[:-2]) == 0
        ends, data = np.concatenate([[0], np.cumsum(keep)])[bounds], raw[:-1][keep]
    else:
        kept = np.flatnonzero(~removed)
        size = end[kept] - start[kept] + 1
        data = raw[ragged(start[kept], size)]
        at = np.cumsum(size)
        data[at - 1] = 32
        last = np.append(block.doc[kept][1:] != block.doc[kept][:-1], True) if len(kept) else np.empty(0, bool)
        data = np.delete(data, at[last] - 1)
        counts = np.bincount(block.doc[kept], size, n_docs).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(np.maximum(counts - 1, 0))])
    nulls = pa.py_buffer(np.packbits(block.texts.is_valid().to_numpy(zero_copy_only=False), bitorder="little"))
    return pa.Array.from_buffers(pa.large_string(), n_docs, [nulls, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.string())


def strip_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of smaller documents are cut."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return remove_repeats(docs, layout=False).select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: cut repeated passages, and drop documents of which nothing is left.

    A column ``n_chars`` is brought level with the texts that were cut.
    """
    words, removed = spare(docs, "n_words", "n_removed")
    left = remove_repeats(docs, counts=(words, removed)).where((F.col(removed) == 0) | (F.col(removed) < F.col(words)))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)
