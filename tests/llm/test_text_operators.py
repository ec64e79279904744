"""Each text operator against a plain version of itself, on odd rows and on none."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.llm import byte_bpe, fm_index, licence_rules, line_labels, near_duplicates, packed_ids, quality_votes, rendezvous, repeated_passages
from tests.llm.conftest import sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_shards_gain_only_what_a_new_shard_wins(spark):
    keys = spark.range(4000).withColumnRenamed("id", "doc_id")
    rows = rendezvous.assign(rendezvous.assign(keys, "doc_id", [1, 1, 2]), "doc_id", [1, 1, 2, 1], "grown").collect()
    assert all(r["grown"] in (r["shard"], 3) for r in rows)
    assert abs(sum(r["shard"] == 2 for r in rows) / 4000 - 0.5) < 0.05


def test_slots_have_no_gaps(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(rendezvous, "RUN_ROWS", 3)
    rows = rendezvous.number_slots(rendezvous.assign(odd_docs, "doc_id", [1.0, 1.0]), "doc_id").collect()
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert rendezvous.number_slots(rendezvous.assign(no_docs, "doc_id", [1.0]), "doc_id").count() == 0


def test_repeated_passages_are_cut(odd_docs, no_docs):
    rows = by_id(repeated_passages.remove_repeats(odd_docs, layout=False))
    first, kept, source = {}, {}, sorted((r["doc_id"], r["text"]) for r in odd_docs.where("doc_id is not null").select("doc_id", "text").distinct().collect())
    for key, text in source:
        found = words(text)
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k : k + 13]), key)
    for key, text in source:
        found = words(text)
        gone = {j for k in range(len(found) - 12) if first[tuple(found[k : k + 13])] < key for j in range(k, k + 13)}
        kept[key] = " ".join(w for k, w in enumerate(found) if k not in gone)
        assert (rows[key]["text"] or "") == kept[key] and rows[key]["n_removed"] == len(gone)
    assert kept[2] == "" and rows[4]["text"] is None and rows[None]["n_removed"] == 0
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_cut_texts_keep_their_layout(odd_docs):
    rows, before = by_id(repeated_passages.remove_repeats(odd_docs)), by_id(odd_docs)
    assert rows[3]["text"] == sentence(3, 40)
    assert all(rows[key]["text"] == before[key]["text"] for key in (1, 4, 5, 6, 7, 8, 10, 11, None))


def test_prefix_groups_hold_equal_suffixes_together():
    runs = np.array([[1, 2, 3] + [4] * 10, [1, 2, 3] + [4] * 10, [1, 2, 9] + [4] * 10], np.uint32)
    for frequent in ([], [1], [1, 2]):
        groups = repeated_passages.prefix_group(runs, np.array(frequent, np.uint64), 1000)
        assert groups[0] == groups[1] and (groups[0] == groups[2]) == (frequent != [1, 2])


def test_near_duplicates_match_full_comparison(spark, no_docs):
    base = words(sentence(1, 100))
    texts = [(k, " ".join(w if j != 10 + 9 * k % 80 else f"new{k}" for j, w in enumerate(base))) for k in range(40)]
    texts += [(50, sentence(50, 100)), (51, None), (52, ""), (53, "one two"), (54, "ONE two"), (55, "one two three")]
    sets = {}
    for key, text in texts:
        found = words((text or "").translate(LOWER))
        sets[key] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = by_id(near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {key: (r["component_id"], r["n_shingles"]) for key, r in rows.items()} == {key: (group[key], len(sets[key])) for key in sets}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_near_duplicates_across_blocks_of_one_group(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = words(sentence(2, 100))
    texts = [(k, " ".join([*base[:50], f"new{k}", *base[51:]])) for k in range(30)]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {0} and sum(r["kept"] for r in rows) == 1
    odd = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert {r["doc_id"]: r["component_id"] for r in odd} == {1: 1, 2: 1, **{k: k for k in (3, 4, 5, 6, 7, 8, 10, 11)}, None: None}


def test_phrases_are_found_where_a_plain_search_finds_them(spark, odd_docs, no_docs):
    items = [(1, sentence(1, 20)), (2, "wörds 漢字"), (3, None), (4, "..."), (5, "absent words"), (6, sentence(7, 30_000)[-150:])]
    tests = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    phrases = {(i, tuple(w[k : k + 13])) for i, text in items if (w := split(text)) for k in range(max(1, len(w) - 12))}
    for row in fm_index.find_phrases(odd_docs, tests, result="found").select("text", "found").collect():
        found, hit, names = split(row["text"]), set(), set()
        for i, phrase in phrases:
            for k in range(len(found) - len(phrase) + 1):
                if tuple(found[k : k + len(phrase)]) == phrase:
                    names.add(str(i))
                    hit |= {*range(k, k + len(phrase))}
        assert (row["found"]["n_words"], row["found"]["n_hit"], row["found"]["items"]) == (len(found), len(hit), sorted(names))
        raw = (row["text"] or "").encode()
        cut = b" ".join(raw[s["start"] : s["end"]] for s in row["found"]["spans"]).decode()
        assert split(cut) == [w for k, w in enumerate(found) if k in hit]
    assert fm_index.find_phrases(no_docs, tests).count() == 0
    assert fm_index.find_phrases(odd_docs, tests.where("false")).agg(F.sum("found.n_hit")).first()[0] == 0


def test_bits_unpack_from_any_position():
    ids = np.random.default_rng(1).integers(0, 1 << 17, 1003).astype(np.uint32)
    for bits in (17, 20, 32):
        packed = packed_ids.pack(ids, bits)
        assert len(packed) == -(-len(ids) // 8) * bits
        assert (packed_ids.unpack(packed, bits, 0, 1003) == ids).all() and (packed_ids.unpack(packed, bits, 501, 777) == ids[501:777]).all()
    with pytest.raises(ValueError):
        packed_ids.pack(ids, 10)


def test_packed_files_return_every_document(spark, odd_docs, no_docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    packed_ids.write_ids(odd_docs, definition, str(tmp_path / "some"))
    rows = sorted(packed_ids.read_ids(spark, str(tmp_path / "some")).collect(), key=lambda r: r["start"])
    tokenizer, texts, at = Tokenizer.from_str(definition), {r["doc_id"]: r["text"] for r in odd_docs.collect()}, 0
    for row in rows:
        ids = np.frombuffer(row["ids"], np.uint32)
        assert row["start"] == at and ids.tolist() == [*tokenizer.encode(texts[row["doc_id"]] or "").ids, 0]
        at += len(ids)
    assert [r["doc_id"] for r in rows] == sorted(texts, key=lambda k: -1 if k is None else k)[:-2] + [10, 10, 11]
    packed_ids.write_ids(no_docs, definition, str(tmp_path / "none"))
    assert packed_ids.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_bpe_equals_the_reference_encoder(odd_docs, no_docs, ranks):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_bpe.vocabulary(ranks).ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks).collect():
        assert np.frombuffer(row["token_ids"], np.uint32).tolist() == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    long = "abcab" * 40_000
    assert byte_bpe.vocabulary(ranks).encode_piece(long.encode()) == plain.encode_ordinary(long)
    assert byte_bpe.round_trip(no_docs, ranks).count() == 0


def test_quality_votes_learn_to_tell_noise_from_prose(spark, odd_docs, no_docs):
    """Made-up noise: the same words with symbols."""
    noisy = lambda k: sentence(k, 40).replace(" ", "### ")
    texts = [(k, sentence(k, 40) if k % 2 else noisy(k)) for k in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    voters = quality_votes.fit(docs, labels.where("doc_id < 100"))
    scores = {r["doc_id"]: r["score"] for r in quality_votes.score(docs, voters).collect()}
    assert all((scores[k] >= 0.7) == bool(k % 2) for k in range(100, 200))
    odd = [r["score"] for r in quality_votes.score(odd_docs, voters).collect()]
    assert len(odd) == odd_docs.count() and all(0 <= s <= 1 for s in odd)
    assert quality_votes.score(no_docs, voters).count() == 0
    nothing = quality_votes.fit(docs, labels.where("false"))
    assert {r["score"] for r in quality_votes.score(docs, nothing).collect()} == {0.5}
    assert {r["doc_id"] for r in quality_votes.score(odd_docs, voters).where("score = 0").collect()} == {4, 5, 6}


def test_quality_votes_know_words():
    """Made-up texts of the same shape: good ones draw on other words than bad ones."""
    import pyarrow as pa

    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary[200 * (k % 2) :][:200], 80)) for k in range(300)]
    counts, labels = quality_votes.term_counts(pa.array(texts)), np.arange(300) % 2
    scores = quality_votes.Voters.fit(counts[:200], labels[:200]).score(counts[200:])
    assert ((scores > 0.5) == labels[200:]).mean() > 0.95


def test_votes_are_those_of_the_nearest_labelled_vectors():
    """A plain comparison of each row with every labelled vector, on random counts."""
    rng = np.random.default_rng(2)
    counts, labels = rng.poisson(0.1, (60, quality_votes.TERMS)).astype(np.float32), rng.integers(0, 2, 60)
    voters, rows = quality_votes.Voters.fit(counts, labels), rng.poisson(0.1, (20, quality_votes.TERMS)).astype(np.float32)
    for row, got in zip(voters.place(rows), voters.score(rows)):
        near = sorted(((float(row @ v), k) for k, v in enumerate(voters.vectors)), reverse=True)[: quality_votes.NEIGHBOURS]
        weights = [max(cosine, 0) ** quality_votes.SHARPNESS for cosine, _ in near]
        want = (sum(w * labels[k] for w, (_, k) in zip(weights, near)) + labels.mean()) / (sum(weights) + 1)
        assert abs(got - want) < 1e-4


def test_line_labels_count_and_decode(spark, odd_docs, no_docs):
    field = line_labels.LineField(np.eye(line_labels.FEATURES)[0], np.zeros((2, 2)))
    for row in line_labels.label_lines(odd_docs, field).collect():
        text, found = row["text"] or "", words(row["text"])
        lines = [line for line in text.split("\n") if words(line)]
        got = row["lines"]
        assert (got["n_words"], got["word_chars"], got["n_dup_lines"]) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)))
        assert got["content"] == [True] * len(lines) and got["content_words"] == len(found)
    assert line_labels.label_lines(no_docs, field).count() == 0
    assert line_labels.fit(no_docs, spark.createDataFrame([], "doc_id long, quality int")).weights[0] == 1


def test_viterbi_finds_the_best_labels():
    from itertools import product

    rng = np.random.default_rng(3)
    field = line_labels.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features, owner = rng.normal(size=(12, 3)), np.repeat([0, 2, 3], [5, 1, 6])
    got = field.decode(features, owner)
    for text in (0, 2, 3):
        marks = features[owner == text] @ field.weights
        score = lambda y: sum(m * b for m, b in zip(marks, y)) + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
        assert tuple(got[owner == text]) == max(product((0, 1), repeat=len(marks)), key=score)


def test_licences_follow_from_their_sentences(spark, odd_docs, no_docs):
    mit = [licence_rules.SENTENCES[k].capitalize() + "." for k in ("mit-grant", "mit-notice", "as-is")]
    texts = [
        ("\n\n".join(mit).replace(" of ", " of\n"), ["MIT"]),
        ("words without an end\nReleased under the MIT License.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0. This work is licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        ("We wrote about the MIT License.", []),
        (None, []),
    ]
    rows = licence_rules.recognise(spark.createDataFrame([(t,) for t, _ in texts], "text string")).collect()
    assert [r["licences"] for r in rows] == [want for _, want in texts]
    assert licence_rules.recognise(odd_docs).where("size(licences) > 0").count() == 0
    assert licence_rules.recognise(no_docs).count() == 0


def test_counts_and_rules_of_documents(spark, tmp_path):
    """Made-up documents: good prose, too few words, the same sentence over and over, and symbols."""
    texts = [(1, sentence(1, 50)), (2, "only a few words #1"), (3, " ".join([sentence(2, 10)] * 9)), (4, f"{sentence(4, 30)} $ <b> & a|b\n*\n*"), (5, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for key, row in by_id(line_labels.judge_documents(spark, str(tmp_path))).items():
        text = dict(texts)[key] or ""
        found = words(text)
        runs = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
        repeated = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 8)}
        failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
        assert (row["n_symbols"], row["n_repeat_words"], row["base_failed"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(repeated), failed)
        assert row["kept"] == (not failed)  # without bad examples every line is content


def test_long_labelled_texts_are_learned_from_in_pieces(monkeypatch):
    lines = np.arange(5000)[:, None] * np.ones((1, 2))
    kept = line_labels.pieces(lines)
    assert len(kept) == line_labels.PIECE * line_labels.MAX_PIECES and kept[0, 0] == 0 and kept[-1, 0] == 4999
    assert line_labels.pieces(lines[:300]) is not None and len(line_labels.pieces(lines[:300])) == 300


def test_sizes_and_checksums_of_dealt_documents(spark, odd_docs, tmp_path):
    import zlib

    odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in odd_docs.collect()}
    for row in rendezvous.shard_documents(spark, str(tmp_path)).collect():
        assert (row["size"], row["text_crc32"]) == (len(texts[row["doc_id"]]) + 1, zlib.crc32(texts[row["doc_id"]]))
