"""Prefix encoding against the tiktoken library."""

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm import prefix_bpe
from clicktrail.llm.pretokens import PATTERN, encode_pieces, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return prefix_bpe.PrefixEncoder(read_ranks(RANKS))


ODD = st.text(st.sampled_from("aZ é'strevmld \n\t  １²9.,!-_漢字🙂́<|>"), max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(ODD, st.text(max_size=30)), max_size=5))
def test_ids_equal_the_library(library, encoder, texts):
    ids, first = encode_pieces(texts, encoder.encode)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [library.encode_ordinary(t) for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(ODD, max_size=6))
def test_appended_text_has_the_same_ids(library, encoder, parts):
    text = prefix_bpe.GrowingText(encoder)
    for part in parts:
        text.append(part)
    assert text.ids() == library.encode_ordinary("".join(parts))


def test_edited_piece_has_the_same_ids(encoder):
    rng = random.Random(1)
    for _ in range(200):
        piece = bytes(rng.choice(b"ethaonris") for _ in range(rng.randint(1, 30)))
        last = encoder.extend(piece, [])
        at = rng.randint(0, len(piece))
        piece, last = encoder.edit(piece, last, at, rng.randint(0, 3), rng.choice((b"", b"th", b"xyz")))
        assert encoder.ids(last) == encoder.merge(piece)


def test_digests_of_odd_rows(spark, library):
    texts = [None, "", "It's  here\n\nnow ", "x" * 5000, "<|endoftext|>", "same", "same"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for row in prefix_bpe.encoding_digests(frame, RANKS).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert [r.ids for r in prefix_bpe.encode_texts(frame, RANKS).orderBy("doc_id").collect()] == [library.encode_ordinary(t or "") for t in texts]
