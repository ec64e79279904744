"""Quality rules for documents, decided by labelling their lines.

A linear-chain conditional random field marks each line as content or
boilerplate: a line's own marks (capitals, symbols, repetition, length) speak
for one label, and neighbouring lines tend to share it. The Viterbi algorithm
finds the best labels of a whole document, and the share of words in content
lines decides whether the document stays. Two plain rules come first: a
document needs some words, and few of them may repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.pieces import ragged
from learnlytics.llm.words import GOLDEN, buffers, hash_spans, not_space, slices, split, windows
from learnlytics.session import ship_package

#: Labelled documents to learn from at most.
MAX_LABELLED = 4_000
#: Lines of one training sequence, and sequences from one text, at most.
PIECE, MAX_PIECES = 200, 20
SLICE_BYTES = 4 << 20
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
FEATURES = 10
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = "struct<" + ", ".join(f"{c} long" for c in COUNTS) + ", content_words long, content array<boolean>>"


@dataclass
class Block:
    """Counts of each text, and the lines with words of all texts."""

    counts: dict[str, np.ndarray]
    owner: np.ndarray  # text of each line
    line_words: np.ndarray
    features: np.ndarray  # one row per line


def among(values: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(few):
        return np.zeros(len(values), bool)
    return few[np.minimum(np.searchsorted(few, values), len(few) - 1)] == values


def repeated_words(hashes: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Words of each text that lie in a run of ``REPEAT_WINDOW`` words found twice or more in it."""
    runs = windows(hashes, REPEAT_WINDOW)
    own = doc[: len(runs)]
    keys = runs * np.uint64(3) + own.astype(np.uint64) * GOLDEN
    inside = own == doc[REPEAT_WINDOW - 1 :] if len(runs) else np.empty(0, bool)
    ordered = np.sort(keys[inside])
    twice = np.flatnonzero(inside & among(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
    step = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(step, twice, 1)
    np.add.at(step, twice + REPEAT_WINDOW, -1)
    return np.bincount(doc[np.cumsum(step[:-1]) > 0], minlength=n_docs)


def measure(texts: pa.Array) -> Block:
    """Count what the rules need and describe every line with words."""
    raw, bounds = buffers(texts)
    n_docs, words = len(texts), split(texts, not_space())
    hashes, doc = words.hashes(), words.doc()
    total = lambda mask: np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    lead = total((words.data & 0xC0) != 0x80)
    in_text = lambda mask: np.diff(total(mask)[bounds])
    symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))[raw]

    # Lines, as bounds in the raw text; only those with words count.
    breaks = np.flatnonzero(raw == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, bounds[1:]]))
    first = np.searchsorted(words.start - doc - 1, start)
    n_words = np.searchsorted(words.start - doc - 1, end) - first
    full = n_words > 0
    start, end, first, n_words = start[full], end[full], first[full], n_words[full]
    owner = doc[first]

    # A line's hash, made from its bytes and its text.
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    line = hash_spans(padded, start, end) * np.uint64(3) + owner.astype(np.uint64) * GOLDEN
    _, earliest, code, copies = np.unique(line, return_index=True, return_inverse=True, return_counts=True)
    earlier = earliest[code] < np.arange(len(line))

    def per_line(mask: np.ndarray) -> np.ndarray:
        sums = total(mask)
        return (sums[end] - sums[start]).astype(np.float64)

    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    again = total(same)
    upper = per_line((raw >= 65) & (raw < 91))
    letters = upper + per_line(((raw >= 97) & (raw < 123)) | (raw >= 128))
    features = np.stack(
        [
            np.ones(len(line)),
            np.log1p(n_words) / 4,
            per_line(symbol) / n_words,
            upper / np.maximum(letters, 1),
            (again[first + n_words] - again[np.minimum(first + 1, first + n_words)]) / n_words,
            per_line(raw == ord("!")) / n_words,
            per_line((raw >= 48) & (raw < 58)) / (end - start),
            copies[code] > 1,
            per_line(raw == ord("|")) / n_words,
            letters / n_words / 10,
        ],
        axis=1,
    )
    counts = {
        "n_words": np.diff(words.first),
        "word_chars": np.bincount(doc, lead[words.end] - lead[words.start], n_docs).astype(np.int64),
        "n_symbols": in_text(symbol),
        "n_dup_lines": np.bincount(owner[earlier], minlength=n_docs),
        "n_repeat_words": repeated_words(hashes, doc, n_docs),
    }
    return Block(counts, owner, n_words, np.minimum(features, 3))


def steps(owner: np.ndarray) -> list[np.ndarray]:
    """Lines by their place in their text: all first lines, all second ones and so on."""
    if not len(owner):
        return []
    opens = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    sizes = np.diff(np.append(opens, len(owner)))
    place = ragged(np.zeros(len(sizes), np.int64), sizes)
    order = np.argsort(place, kind="stable")
    return np.split(order, np.cumsum(np.bincount(place))[:-1])


@dataclass
class LineField:
    """A conditional random field with two labels, boilerplate (0) and content (1)."""

    weights: np.ndarray  # of the features, for content
    moves: np.ndarray  # score of label b after label a, at [a, b]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.zeros(len(features)), features @ self.weights], 1)

    def decode(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Viterbi: the best labels of every text, one line of all texts at a time."""
        own, came = self.scores(features), np.zeros((len(owner), 2), np.int64)
        levels = steps(owner)
        for lines in levels[1:]:
            options = own[lines - 1][:, :, None] + self.moves
            came[lines] = options.argmax(1)
            own[lines] += options.max(1)
        labels = np.zeros(len(owner), np.int64)
        last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.empty(0, bool)
        labels[last] = own[last].argmax(1)
        for lines in reversed(levels[1:]):
            labels[lines - 1] = came[lines, labels[lines]]
        return labels

    def expected(self, features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content for each line, and the expected number of each move."""
        own, levels = self.scores(features), steps(owner)
        ahead, back = own.copy(), np.zeros_like(own)
        add = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        for lines in levels[1:]:
            ahead[lines] += add(ahead[lines - 1][:, :, None] + self.moves, 1)
        for lines in reversed(levels[1:]):
            back[lines - 1] = add(self.moves + (own[lines] + back[lines])[:, None, :], 2)
        norm = add(ahead + back, 1)
        later = np.concatenate(levels[1:]) if len(levels) > 1 else np.empty(0, np.int64)
        pair = ahead[later - 1][:, :, None] + self.moves + (own[later] + back[later])[:, None, :] - norm[later][:, None, None]
        return np.exp(ahead[:, 1] + back[:, 1] - norm), np.exp(pair).sum(0)

    @classmethod
    def fit(cls, features: np.ndarray, owner: np.ndarray, good: np.ndarray, rounds: int = 150) -> LineField:
        """Learn from documents labelled good or bad.

        All lines of good documents are content. Bad documents mix both kinds,
        so their lines are first told apart by a logistic regression; the
        field then learns marks and moves from these labels.
        """
        weights = np.zeros(features.shape[1])
        balance = np.where(good, 1.0, good.sum() / max((~good).sum(), 1))
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            curve = (features * (balance * p * (1 - p))[:, None]).T @ features + np.eye(len(weights))
            weights += np.linalg.solve(curve, features.T @ (balance * (good - p)) - weights)
        labels = (good | (features @ weights > 0)).astype(np.int64)
        field, n = cls(weights, np.zeros((2, 2))), max(len(owner), 1)
        follows = np.flatnonzero(owner[1:] == owner[:-1]) + 1
        moved = np.zeros((2, 2))
        np.add.at(moved, (labels[follows - 1], labels[follows]), 1)
        speed = [np.zeros_like(field.weights), np.zeros_like(field.moves)]
        for _ in range(rounds):
            p, moves = field.expected(features, owner)
            slopes = (features.T @ (labels - p) - 0.1 * field.weights) / n, (moved - moves - 0.1 * field.moves) / n
            for k, slope in enumerate(slopes):
                speed[k] = 0.9 * speed[k] + slope
            field.weights, field.moves = field.weights + speed[0], field.moves + speed[1]
        return field


def pieces(lines: np.ndarray) -> np.ndarray:
    """What is learned from one text: all its lines, or of a very long one, pieces spread evenly over it."""
    n = -(-len(lines) // PIECE)
    if n <= MAX_PIECES:
        return lines
    return np.concatenate([lines[k * PIECE : (k + 1) * PIECE] for k in np.linspace(0, n - 1, MAX_PIECES).astype(int)])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> LineField:
    """Learn a line field from at most ``MAX_LABELLED`` labelled documents, picked by a hash of their key.

    Of a text with more than ``MAX_PIECES * PIECE`` lines, so many are learned from.

    Without both good and bad documents, every line counts as content.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("of")).agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("of"), "of").limit(MAX_LABELLED)

    def describe(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES):
            block = measure(part.column(0))
            ends = np.searchsorted(block.owner, np.arange(part.num_rows + 1))
            out += [pieces(block.features[a:b]).astype(np.float32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(out, pa.binary())

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("key") == F.col("of"))
    rows = texts.select("key", "label", F.arrow_udf(describe, "binary")("text").alias("lines")).toArrow().sort_by("key")
    lines = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["lines"].to_pylist()]
    owner = np.repeat(np.arange(len(lines)), [len(x) for x in lines]) if lines else np.empty(0, np.int64)
    good = rows["label"].to_numpy()[owner] > 0
    if good.all() or not good.any():
        return LineField(np.eye(FEATURES)[0], np.zeros((2, 2)))
    # The learner goes through all texts line by line, so long ones become several sequences.
    place = np.concatenate([np.arange(len(x)) for x in lines])
    piece = np.cumsum(place % PIECE == 0)
    return LineField.fit(np.concatenate(lines).astype(np.float64), piece, good)


def label_lines(df: DataFrame, field: LineField, text: str = "text", result: str = "lines") -> DataFrame:
    """Add a struct with each text's counts, its ``content_words``, and the label of each line that has words.

    A null or empty text has counts of 0 and no lines. A column already named
    ``result`` is replaced.
    """
    ship_package(df.sparkSession)

    def label(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES):
            block = measure(part.column(0))
            content = field.decode(block.features, block.owner).astype(bool)
            words = np.bincount(block.owner, block.line_words * content, part.num_rows).astype(np.int64)
            ends = pa.array(np.searchsorted(block.owner, np.arange(part.num_rows + 1)).astype(np.int32))
            columns = [pa.array(block.counts[c].astype(np.int64)) for c in COUNTS]
            out.append(pa.StructArray.from_arrays([*columns, pa.array(words), pa.ListArray.from_arrays(ends, pa.array(content))], names=[*COUNTS, "content_words", "content"]))
        return pa.concat_arrays(out)

    return df.withColumn(result, F.arrow_udf(label, RESULT).asNondeterministic()(F.col(text)))


def judge_documents(spark: SparkSession, sf_dir: str, min_words: int = 20, max_repeated: int = 30, min_content: float = 0.5) -> DataFrame:
    """Counts of every document, whether it fails the plain rules, and whether its lines let it stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    judged = label_lines(docs, fit(docs, labels)).select("doc_id", "lines.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("content_words") >= min_content * F.col("n_words"))).alias("kept"))
