"""Ids and texts from the word table are those of the library itself."""

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from learnlytics.llm import marked_words


@pytest.fixture(scope="module")
def content():
    return marked_words.read_model()


def test_equals_the_library(odd_docs, no_docs, content):
    library = SentencePieceProcessor(model_proto=content)
    for row in marked_words.round_trip(odd_docs, content, result="own").collect():
        ids = library.encode(row["text"] or "")
        assert row["own"]["ids"] == ids and row["own"]["decoded"] == (library.decode(ids) or "")
    assert marked_words.round_trip(no_docs, content).count() == 0
    coded = marked_words.decode(marked_words.encode(odd_docs, content), content)
    assert [r["decoded"] for r in coded.collect()] == [r["text"] or "" for r in odd_docs.collect()]


def test_marks_blanks_and_line_ends(content, monkeypatch):
    monkeypatch.setattr(marked_words, "SLICE_BYTES", 20)
    monkeypatch.setattr(marked_words, "KEPT_IDS", 10)
    texts = ["", None, " ", "   a  b ", "a▁b ▁▁c", "x\n\ny \n z\t", "<s> </s> <unk> <0x41>", "漢字 \x00\x7f", "nospace" * 99, "a", "a b a b"]
    library = SentencePieceProcessor(model_proto=content)
    assert marked_words.Model(content).encode(pa.array(texts)).to_pylist() == [library.encode(t or "") for t in texts]


def test_any_ids_decode_as_in_the_library(content):
    library, rng = SentencePieceProcessor(model_proto=content), np.random.default_rng(5)
    marks = [k for k in range(32_000) if not library.id_to_piece(k).strip("▁")]
    lists = [rng.choice(marks + [*range(300)], 4).tolist() for _ in range(2000)] + [[], None]
    lists += [library.encode(" " * k + "x" + " " * k) for k in range(40)]
    assert marked_words.Model(content).decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) if x else "" for x in lists]


def test_models_that_join_words_are_refused(content):
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto()
    proto.ParseFromString(content)
    proto.pieces.add(piece="of▁the", score=-1.0)
    with pytest.raises(ValueError):
        marked_words.Model(proto.SerializeToString())
