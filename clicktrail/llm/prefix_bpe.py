"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece has exactly one valid encoding, so it is enough to keep
that encoding's last token for each prefix.  A token may follow another if BPE
leaves the two as they are when it encodes their joined bytes.  The last token
of a longer prefix then depends only on tokens stored before: bytes can be
appended, and an edit needs new work from the edited byte on only.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from clicktrail.llm.pretokens import PATTERN, encode_pieces, read_ranks
from clicktrail.llm.spans import chunks

# Most pairs of tokens remembered in a task before the memory is emptied.
REMEMBERED = 1_000_000
# Pieces remembered before a task forgets them, besides those of one chunk.
REMEMBERED_PIECES = 300_000
# Text bytes handled at once: more of them repeat more pieces.
TEXT_BYTES = 4 << 20


class PrefixEncoder:
    """Encodes pieces of bytes by the ranks of a byte-level BPE."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Lengths of the tokens with the same two last bytes, the longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-2:], {1}).add(len(token))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        self.pairs: dict[int, bool] = {}
        self.known = {token: [rank] for token, rank in ranks.items()}

    def merge(self, piece: bytes) -> list[int]:
        """BPE by its definition: join the neighbours of lowest rank, leftmost first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=joined.__getitem__)
            if joined[at] > len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Add the last tokens of the prefixes that ``last`` does not cover yet."""
        ranks, pairs, lengths = self.ranks, self.pairs, self.lengths
        if len(pairs) >= REMEMBERED:
            pairs.clear()
        for end in range(len(last) + 1, len(piece) + 1):
            for length in lengths.get(piece[max(0, end - 2) : end], (1,)):
                begin = end - length
                if begin < 0:
                    continue
                token = ranks.get(piece[begin:end])
                if token is None:
                    continue
                if begin:
                    pair = last[begin - 1] << 32 | token
                    valid = pairs.get(pair)
                    if valid is None:
                        valid = pairs[pair] = self.may_follow(last[begin - 1], token)
                    if not valid:
                        continue
                last.append(token)
                break
        return last

    def ids(self, last: list[int]) -> list[int]:
        """Follow the last tokens back from the end."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of every piece; neighbours in sorted order share their prefix's work."""
        known = self.known
        if len(known) >= REMEMBERED_PIECES:
            known = self.known = {token: [rank] for token, rank in self.ranks.items()}
        before, last = b"", []
        for piece in sorted({p for p in pieces if p not in known}):
            same = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                same += 1
            del last[same:]
            known[piece] = self.ids(self.extend(piece, last))
            before = piece
        return [known[p] for p in pieces]

    def edit(self, piece: bytes, last: list[int], at: int, removed: int, added: bytes) -> tuple[bytes, list[int]]:
        """Replace ``removed`` bytes at ``at``; prefixes before them keep their tokens."""
        piece = piece[:at] + added + piece[at + removed :]
        return piece, self.extend(piece, last[:at])


class GrowingText:
    """A text whose ids stay current while text is appended.

    An append can change the two last pieces only; all ids before them stay.
    """

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder
        self.settled: list[int] = []
        self.open = ""

    def append(self, text: str) -> None:
        pieces = regex.findall(PATTERN, self.open + text)
        self.settled += self.flat(pieces[:-2])
        self.open = "".join(pieces[-2:])

    def ids(self) -> list[int]:
        return self.settled + self.flat(regex.findall(PATTERN, self.open))

    def flat(self, pieces: list[str]) -> list[int]:
        return [i for ids in self.encoder.encode([p.encode() for p in pieces]) for i in ids]


@functools.lru_cache(maxsize=1)
def encoder_of(ranks_path: str) -> PrefixEncoder:
    """One encoder for all tasks of a Python worker."""
    return PrefixEncoder(read_ranks(ranks_path))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: token ids of every text, and the bytes they decode to.

    No special tokens.  A NULL or empty text has no ids.  ``ranks_path`` names a
    ``.tiktoken`` file that every executor can read.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, ranks_path), "doc_id long, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``encode_texts`` with ids and bytes reduced to their SHA-256.

    ``ids_sha256`` is taken over the decimal ids joined by one space.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _digests(batches, ranks_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _each(batches, ranks_path):
    encoder = encoder_of(ranks_path)
    for batch in chunks(batches, limit=TEXT_BYTES):
        texts = pc.fill_null(batch.column("text"), "").to_pylist()
        yield batch.column("doc_id"), *encode_pieces(texts, encoder.encode), encoder.tokens


def _encoded(batches, ranks_path):
    for doc_ids, ids, first, tokens in _each(batches, ranks_path):
        decoded = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in zip(first[:-1], first[1:])]
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])


def _digests(batches, ranks_path):
    for doc_ids, ids, first, tokens in _each(batches, ranks_path):
        texts = {i: b"%d" % i for i in tokens}
        marks, decoded = [], []
        for a, b in zip(first[:-1], first[1:]):
            own = ids[a:b].tolist()
            marks.append(hashlib.sha256(b" ".join(map(texts.__getitem__, own))).hexdigest())
            decoded.append(hashlib.sha256(b"".join(map(tokens.__getitem__, own))).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(np.diff(first)), pa.array(marks, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )
