"""Piece encoding and its spans against the sentencepiece library."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm import aligned_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = st.text(st.sampled_from("aZ é'strevmld \n\t  １²9.,-_漢字🙂́<|>▁s/0x0A"), max_size=40)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    return aligned_pieces.PieceModel(MODEL)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(ODD, st.text(max_size=30)), max_size=5))
def test_ids_equal_the_library(library, model, texts):
    ids, first, _ = model.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [library.encode(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(ODD)
def test_spans_cover_the_text_and_hold_their_pieces(model, text):
    ids, _, aligned = model.encode(pa.array([text], pa.string()))
    begins, ends = model.spans(ids, aligned)
    data, texts = text.encode(), {i: piece for piece, i in model.ids.items()}
    assert not len(ids) or (begins[0], ends[-1]) == (0, len(data))
    for i, (number, a, b) in enumerate(zip(ids.tolist(), begins, ends)):
        if number in texts:
            piece = data[a:b].decode().replace("▁", " ")
            assert texts[number] == (" " if i == 0 else "") + piece
        else:
            assert len(data[a:b].decode()) == 1


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_character_map_equals_the_library(model, rule, tmp_path):
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    fields = dict(aligned_pieces.proto_fields(normalizer.serialized_model_proto()))
    settings_ = dict(aligned_pieces.proto_fields(fields[3]))
    other = aligned_pieces.PieceModel(MODEL)
    other.characters = aligned_pieces.CharacterMap(settings_[2])
    other.prefix_blank, other.single_blanks = bool(settings_.get(3, 1)), bool(settings_.get(4, 1))
    texts = ["ｱﾞ①  x ﬁ", "", "  ", " Ａ　Ｂ \t c  ", "é ﷺ ½", "한글 ㍿ end ▁", "plain text"]
    data, first = aligned_pieces.symbols_of(pa.array(texts))
    found = other.normalize(data, first)
    out = [found.data[a:b].tobytes().decode().replace(" ", "▁") for a, b in zip(found.first[:-1], found.first[1:])]
    assert out == [normalizer.normalize(t) for t in texts]
    assert (np.diff(found.begin) >= 0).all() and (found.begin <= found.end).all()


def test_digests_of_odd_rows(spark, library):
    texts = [None, "", "It's  here\n\nnow ", "x" * 5000, " " * 3000, "<s> </s> <0x0A>", "same", "same"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for row in aligned_pieces.encoding_digests(frame, MODEL).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    rows = aligned_pieces.encode_texts(frame, MODEL).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert rows[6].begins == [0] and rows[6].ends == [4]
    assert aligned_pieces.encoding_digests(frame.limit(0), MODEL).count() == 0
