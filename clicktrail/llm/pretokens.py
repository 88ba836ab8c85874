"""Text split into the pieces that byte-level BPE encodes one by one.

``split`` gives the pieces that the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

finds, for many texts at once.  ``encode_pieces`` encodes each different piece
of a chunk of texts once and puts the ids of all texts together.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable

import numpy as np
import regex
import tiktoken

from clicktrail.llm.spans import mix, running_hash, span_hash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            table[points[run.start()] : points[run.end() - 1] + 1] = kind
    return table


def split(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start in ``points``, the code points of texts that start at ``offsets``."""
    n = len(points)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = kinds()[points]
    head = np.zeros(n + 1, bool)
    head[offsets] = True
    start = head.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white space before something else: a blank joins what follows,
    # any other stands alone.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~head[1:n])
    start[last] = True
    start[last[points[last] == ord(" ")] + 1] = False
    # An apostrophe that starts a piece takes certain letters with it.
    padded = np.append(points, np.zeros(3, points.dtype))
    quotes = np.flatnonzero(start[:n] & (points == ord("'")))
    for letters in CONTRACTIONS:
        fits = np.ones(len(quotes), bool)
        for i, letter in enumerate(letters, 1):
            fits &= (padded[quotes + i] == ord(letter)) & ~head[np.minimum(quotes + i, n)]
        at = quotes[fits]
        start[at + 1] = False
        start[at + 1 + len(letters)] = True
    return np.flatnonzero(start[:n])


def encode_pieces(texts: list[str], encode: Callable[[list[bytes]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, joined, and where each text's ids start.

    ``encode`` gives the ids of each of a list of pieces.  Equal pieces are found by a 64-bit
    hash together with their length.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = split(points, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    ends = np.append(starts[1:], len(points))
    marks = span_hash(running_hash(mix(points.astype(np.uint64) + np.uint64(1))), starts, ends) + (ends - starts).astype(np.uint64)
    _, sample, which = np.unique(marks, return_index=True, return_inverse=True)
    ids = encode([joined[a:b].encode() for a, b in zip(starts[sample].tolist(), ends[sample].tolist())])
    counts = np.array([len(x) for x in ids], np.int64)
    flat = np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))
    first = np.cumsum(counts) - counts
    n_ids = counts[which]
    total = np.concatenate(([0], np.cumsum(n_ids)))
    out = flat[np.arange(total[-1]) + np.repeat(first[which] - total[:-1], n_ids)]
    return out, total[np.searchsorted(starts, offsets)]


class LibraryEncoder:
    """The tiktoken library's ids of pieces, with frequent pieces remembered."""

    def __init__(self, ranks_path: str, remembered: int = 100_000):
        ranks = read_ranks(ranks_path)
        self.library = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.remembered = remembered
        self.known: dict[bytes, list[int]] = {}

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        known = self.known
        if len(known) >= self.remembered:
            known.clear()
        for piece in pieces:
            if piece not in known:
                known[piece] = self.library.encode_ordinary(piece.decode())
        return [known[p] for p in pieces]


@functools.lru_cache(maxsize=1)
def library_encoder(ranks_path: str) -> LibraryEncoder:
    """One encoder for all tasks of a Python worker."""
    return LibraryEncoder(ranks_path)
