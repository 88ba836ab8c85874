"""Packed pieces against the tokenizers library, and the laws of packing."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from clicktrail.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_every_token_is_packed_once(spark):
    rng = random.Random(2)
    texts = [None, "", "<|endoftext|>", "It's", "a b " * 3000, "a b " * 1024, "same", "same"]
    texts += [" ".join(rng.choice(("the", "naïve", "xq", "1,5")) for _ in range(rng.randint(1, 900))) for _ in range(300)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(frame, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        start, want = 0, []
        while start < len(ids):
            stop = start + ((len(ids) % 2048 or 2048) if start == 0 else 2048)
            want.append((len(want), start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            start = stop
        assert sorted(pieces[i]) == want
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.03 * total / 2048 + 1


def test_children_are_whole_and_no_worse(spark):
    rng = random.Random(1)
    lengths = [rng.randint(300, 1500) for _ in range(500)]
    first = packing.best_fit([], list(range(500)), lengths, 2048)
    best = packing.evolve(lengths, 2048, 1, [])
    assert sorted(i for group in best for i in group) == list(range(500))
    assert max(sum(lengths[i] for i in group) for group in best) <= 2048
    assert len(best) <= len(first)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect() == []
