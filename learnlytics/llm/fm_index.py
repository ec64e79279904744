"""Find test phrases in training documents with an FM-index per shard.

A shard is a block of documents as a sequence of word numbers. Its index is
the sorted order of its suffixes, stored as the word before each suffix (the
Burrows-Wheeler transform) in a wavelet matrix. A phrase is searched from its
last word to its first, with two rank queries a word, for all phrases at once.
Only every eighth suffix position is stored; the others are found by stepping
back through the transform.

Words that no phrase has are one symbol, and stretches of phrase words that
are too short for any phrase they could hold are left out: no occurrence can
lie there, and the index of a mostly clean shard stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.columns import spare
from learnlytics.llm.pieces import ragged
from learnlytics.llm.words import alphanumeric, buffers, slices, split
from learnlytics.session import fresh_dir, ship_package

SAMPLE = 8
SHARD_BYTES = 4 << 20
#: Phrases that are sent to every worker at a time, 64 bytes each; more items are searched group by group.
MAX_PHRASES = 2_000_000
#: The words of test items and documents, in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULT = "struct<n_words long, n_hit long, items array<string>, spans array<struct<start long, end long>>>"


class WaveletMatrix:
    """Rank queries on a sequence of small numbers: how often does one occur before a position?"""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.zeros = range(bits - 1, -1, -1), []
        for bit in self.bits:
            clear = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(clear, dtype=np.int64)]))
            values = np.concatenate([values[clear], values[~clear]])

    def rank(self, value: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Occurrences of ``value[i]`` in the first ``before[i]`` places, for all i."""
        start, end = np.zeros_like(before), before
        for bit, zeros in zip(self.bits, self.zeros):
            one = (value >> bit) & 1 == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start


class FMIndex:
    """Index of a sequence of numbers from 0 to ``top``, for phrases of numbers above 0."""

    def __init__(self, sequence: np.ndarray, top: int):
        # A last number below all others makes the suffixes sort like the rotations.
        sequence, top = np.append(sequence + 1, 0), top + 1
        n, sorted_to = len(sequence), 1
        order, rank = np.argsort(sequence, kind="stable"), sequence
        while True:  # prefix doubling: sort by twice as many numbers each time
            after = np.zeros(n, np.int64)
            after[: max(n - sorted_to, 0)] = rank[sorted_to:] + 1
            key = rank * (max(n, top) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            sorted_to *= 2
        self.before = sequence[order - 1]
        self.start = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=top + 1))])
        self.tree = WaveletMatrix(self.before, max(1, int(top).bit_length()))
        self.sampled = order % SAMPLE == 0
        self.position = order[self.sampled]
        self.sample_of = np.cumsum(self.sampled) - 1
        self.length = n

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that start with each phrase. Phrases end at the last column."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length, np.int64)
        live = np.arange(len(phrases))
        for k in range(phrases.shape[1]):
            live = live[(sizes[live] > k) & (low[live] < high[live])]
            word = phrases[live, -1 - k].astype(np.int64) + 1
            low[live] = self.start[word] + self.tree.rank(word, low[live])
            high[live] = self.start[word] + self.tree.rank(word, high[live])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of each row of the sorted suffixes."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            word = self.before[rows[open_]]
            rows[open_] = self.start[word] + self.tree.rank(word, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.position[self.sample_of[rows]] + steps


@dataclass
class Phrases:
    """Distinct test phrases as numbers of a common vocabulary, right-aligned."""

    vocabulary: np.ndarray  # sorted word hashes; number i + 1 is vocabulary[i]
    words: np.ndarray  # one phrase per row
    sizes: np.ndarray
    item: np.ndarray  # indices into names: those of phrase i are item[first[i]:first[i + 1]]
    first: np.ndarray
    names: list[str]
    needed: np.ndarray  # per word number: length of the shortest phrase with it

    @classmethod
    def of(cls, names: list[str], texts: pa.Array, window: int) -> Phrases:
        """All runs of ``window`` words of each item; an item with fewer words, but not none, is one phrase."""
        found = split(texts, alphanumeric())
        vocabulary, code = np.unique(found.hashes(), return_inverse=True)
        counts = np.diff(found.first)
        sizes = np.minimum(counts, window)
        n = np.where(counts > 0, counts - sizes + 1, 0)
        start, item = ragged(found.first[:-1], n), np.repeat(np.arange(len(counts)), n)
        sizes = sizes[item]
        at = start[:, None] + sizes[:, None] - window + np.arange(window)
        words = np.where(np.arange(window) >= window - sizes[:, None], code[np.clip(at, 0, max(len(code) - 1, 0))] + 1 if len(code) else 0, 0)
        needed = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(needed, words, sizes[:, None])
        # A phrase that several items share is searched once.
        words = np.ascontiguousarray(words, np.int32)
        _, example, phrase = np.unique(words.view(f"V{4 * window}").reshape(-1), return_index=True, return_inverse=True)
        order = np.argsort(phrase, kind="stable")
        first = np.searchsorted(phrase[order], np.arange(len(example) + 1))
        return cls(vocabulary, words[example], sizes[example].astype(np.int64), item[order], first, names, needed)


def search_shard(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None = None) -> pa.Array:
    """Search a block of documents: word count, hit words, items found and merged byte spans of each.

    Words inside the ``earlier`` spans of a document count as hit too.
    """
    words = split(texts, alphanumeric())
    hashes, doc, n_docs = words.hashes(), words.doc(), len(texts)
    number = np.zeros(len(hashes), np.int64)
    if len(phrases.vocabulary) and len(hashes):
        at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        number = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    # Stretches of phrase words within one document, long enough for one of their phrases.
    known = np.flatnonzero(number)
    opens = np.ones(len(known), bool)
    opens[1:] = (np.diff(known) > 1) | (doc[known[1:]] != doc[known[:-1]])
    first = np.flatnonzero(opens)
    length = np.diff(np.append(first, len(known)))
    long_enough = length >= np.minimum.reduceat(phrases.needed[number[known]], first) if len(first) else np.empty(0, bool)
    first, length = known[first[long_enough]], length[long_enough]

    hit = np.zeros(len(hashes) + 1, np.int64)
    pairs = np.empty((0, 2), np.int64)
    if len(first):
        # Each stretch ends with a 0, which no phrase has.
        origin = ragged(first, length + 1)
        sequence = number[np.minimum(origin, len(number) - 1)]
        sequence[np.cumsum(length + 1) - 1] = 0
        index = FMIndex(sequence, len(phrases.vocabulary))
        low, high = index.search(phrases.words, phrases.sizes)
        phrase = np.repeat(np.arange(len(low)), high - low)
        start = origin[index.locate(ragged(low, high - low))]
        np.add.at(hit, start, 1)
        np.add.at(hit, start + phrases.sizes[phrase], -1)
        met = np.unique(np.stack([doc[start], phrase], 1), axis=0)
        shared_by = np.diff(phrases.first)[met[:, 1]]
        of = phrases.item[ragged(phrases.first[met[:, 1]], shared_by)]
        pairs = np.unique(np.stack([np.repeat(met[:, 0], shared_by), of], 1), axis=0)
    # Texts lie in the split buffer one after the other, each after one gap byte.
    text_at = text_starts(texts)
    if earlier is not None:
        known_spans, at = earlier.flatten(), text_at[np.repeat(np.arange(n_docs), earlier.value_lengths().to_numpy())]
        np.add.at(hit, np.searchsorted(words.start, known_spans.field("start").to_numpy() + at), 1)
        np.add.at(hit, np.searchsorted(words.start, known_spans.field("end").to_numpy() + at), -1)
    covered = np.cumsum(hit[:-1]) > 0

    # Neighbouring hit words of one document make one span.
    same = np.zeros(len(covered) + 1, bool)
    same[1:-1] = covered[1:] & covered[:-1] & (doc[1:] == doc[:-1]) if len(covered) else False
    opening, closing = np.flatnonzero(covered & ~same[:-1]), np.flatnonzero(covered & ~same[1:])
    spans = pa.StructArray.from_arrays(
        [pa.array(words.start[opening] - text_at[doc[opening]]), pa.array(words.end[closing] - text_at[doc[closing]])], names=["start", "end"]
    )
    ends = lambda owner: pa.array(np.searchsorted(owner, np.arange(n_docs + 1)).astype(np.int32))
    items = pa.array([phrases.names[i] for i in pairs[:, 1]], pa.string())
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(words.first)),
            pa.array(np.bincount(doc[covered], minlength=n_docs).astype(np.int64)),
            pa.ListArray.from_arrays(ends(pairs[:, 0]), items),
            pa.ListArray.from_arrays(ends(doc[opening]), spans),
        ],
        names=["n_words", "n_hit", "items", "spans"],
    )


def text_starts(texts: pa.Array) -> np.ndarray:
    """Where each text starts in the buffer that ``split`` makes."""
    bounds = buffers(texts)[1]
    return bounds[:-1] + np.arange(len(texts)) + 1


def item_groups(tests: DataFrame) -> Iterator[tuple[list[str], pa.Array]]:
    """Names and texts of all items, in groups of at most ``MAX_PHRASES`` words or of one longer item."""
    names, texts, size = [], [], 0
    counted = tests.select("name", "text", F.regexp_count(F.lower("text"), F.lit(WORD)))
    for name, text, more in counted.orderBy("name", "text").toLocalIterator():
        if names and size + more > MAX_PHRASES:
            yield names, pa.array(texts, pa.string())
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += more
    yield names, pa.array(texts, pa.string())


def find_phrases(df: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 13, result: str = "found") -> DataFrame:
    """Search every text for all ``window``-word phrases of the test items.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z read as a-z. Adds a struct: ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (distinct ids of the items found, as strings, sorted)
    and ``spans`` (merged byte ranges to remove). Null texts have no words;
    items without words or id are never found. A column named ``result`` is replaced.
    """
    ship_package(df.sparkSession)
    tests = items.select(F.col(item).cast("string").alias("name"), F.col(item_text).alias("text")).where("name is not null and text is not null")
    found, folder = df, None
    for number, (names, texts) in enumerate(item_groups(tests)):
        if number:  # a run for each group, so that workers hold the phrases of one at a time
            folder = folder or fresh_dir(df.sparkSession, "phrases")
            found.write.parquet(f"{folder}/{number}")
            found = df.sparkSession.read.parquet(f"{folder}/{number}")
        found = search_group(found, Phrases.of(names, texts, window), text, result, number > 0)
    return found


def search_group(df: DataFrame, phrases: Phrases, text: str, result: str, more: bool) -> DataFrame:
    """Search every text for some phrases; with ``more``, add to what ``result`` already has."""
    shared = df.sparkSession.sparkContext.broadcast(phrases)

    def search(*columns: pa.Array) -> pa.Array:
        shards = slices(pa.record_batch(list(columns), ["text", "spans"][: len(columns)]), "text", SHARD_BYTES)
        return pa.concat_arrays([search_shard(shard.column(0), shared.value, *shard.columns[1:]) for shard in shards])

    (new,) = spare(df, "new")
    before = [F.col(result)["spans"]] if more else []
    found = df.withColumn(new if more else result, F.arrow_udf(search, RESULT).asNondeterministic()(F.col(text), *before))
    if not more:
        return found.withColumn(result, F.col(result).withField("items", F.array_sort(F.array_distinct(F.col(result)["items"]))))
    items = F.array_sort(F.array_union(F.col(new)["items"], F.col(result)["items"]))
    return found.withColumn(result, F.col(new).withField("items", items)).drop(new)


def contaminated(found: str = "found"):
    """A document is contaminated if a twentieth of its words or more are hit."""
    return (F.col(found)["n_hit"] > 0) & (20 * F.col(found)["n_hit"] >= F.col(found)["n_words"])


def find_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents: words hit, items found, and whether the document is contaminated."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_phrases(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: drop the documents that are contaminated with benchmark passages."""
    (name,) = spare(docs, "found")
    found = find_phrases(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), result=name)
    return found.where(~contaminated(name)).drop(name)
