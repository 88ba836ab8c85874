"""SentencePiece encoding that knows where in the text every piece comes from.

Text is normalised by the longest prefixes that the model's compiled character
map holds.  Each normalised byte keeps the span of original bytes that it came
from, so every piece can be traced back to the text as it was given.

The normalised text is cut before each run of blanks, as no piece goes on across
such a place.  Each different word of a chunk of texts is then encoded once, by
byte-pair merges in the order of the model's scores, many words at a time.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from clicktrail.llm.spans import chunks, mix, ranges, running_hash, span_hash, symbols_of

BLANK = "▁"
# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BPE_MODEL = 2
# Text bytes handled at once: more of them repeat more words.
TEXT_BYTES = 2 << 20
# Longest word, in characters, that is encoded together with others.
LONG_WORD = 64


def proto_fields(data: bytes):
    """``(number, value)`` of every field of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 0x7F) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 0x80:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


@dataclass
class CharacterMap:
    """Replacements of text prefixes, kept as a double-array trie and the texts it leads to."""

    compiled: bytes

    def __post_init__(self):
        size = struct.unpack_from("<I", self.compiled)[0] if self.compiled else 0
        self.units = np.frombuffer(self.compiled, "<u4", size // 4, 4) if size else np.zeros(0, np.uint32)
        self.texts = np.frombuffer(self.compiled, np.uint8, offset=4 + size) if size else np.zeros(0, np.uint8)
        self.text_ends = np.flatnonzero(self.texts == 0)

    def longest(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start, the length of the longest known prefix (0: none) and where its replacement begins."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.units):
            return length, value
        child = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        alive = np.arange(len(starts))
        node = np.full(len(starts), child(self.units[0]), np.uint32)
        depth = 0
        while len(alive):
            inside = starts[alive] + depth < ends[alive]
            alive, node = alive[inside], node[inside]
            byte = data[starts[alive] + depth].astype(np.uint32)
            node = node ^ byte
            unit = self.units[node]
            fits = (unit & 0x800000FF) == byte
            alive, unit, node = alive[fits], unit[fits], node[fits]
            node, depth = node ^ child(unit), depth + 1
            leaf = (unit & 0x100) > 0
            length[alive[leaf]] = depth
            value[alive[leaf]] = self.units[node[leaf]] & 0x7FFFFFFF
        return length, value


@dataclass
class Aligned:
    """Normalised bytes of several texts, with the original span behind each byte.

    Blanks are 0x20.  Text ``i`` has the bytes ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def kept(self, keep: np.ndarray) -> Aligned:
        first = np.concatenate(([0], np.cumsum(keep)))[self.first]
        return Aligned(self.data[keep], first, self.begin[keep], self.end[keep])


class PieceModel:
    """A byte-pair model with byte pieces, read from a ``.model`` file."""

    def __init__(self, path: str):
        with open(path, "rb") as model:
            fields = list(proto_fields(model.read()))
        settings = {n: dict(proto_fields(v)) for n, v in fields if n in (2, 3)}
        normalizer = settings.get(3, {})
        self.prefix_blank, self.single_blanks = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
        self.characters = CharacterMap(normalizer.get(2, b""))
        self.ids, self.scores, self.bytes = {}, {}, {}
        pieces = [dict(proto_fields(v)) for n, v in fields if n == 1]
        for i, piece in enumerate(pieces):
            text, kind = piece[1].decode().replace(BLANK, " "), piece.get(3, NORMAL)
            if kind == BYTE:
                self.bytes[int(text[1:-1], 16)] = i
            elif kind not in (UNKNOWN, CONTROL):
                self.ids[text], self.scores[text] = i, struct.unpack("<f", piece.get(2, bytes(4)))[0]
            if kind == USER_DEFINED:
                raise ValueError(f"{path} defines pieces of its own, which are not supported")
        if settings.get(2, {}).get(3, 1) != BPE_MODEL or len(self.bytes) < 256:
            raise ValueError(f"{path} is not a byte-pair model with byte pieces")
        # How many normalised bytes a piece covers.
        self.sizes = np.ones(len(pieces), np.int64)
        for text, i in self.ids.items():
            self.sizes[i] = len(text.encode())
        # A piece that goes on across a blank forbids cutting texts into words there.
        self.cut_words = not any(" " in text.lstrip(" ") for text in self.ids)
        self._list_merges()

    def _list_merges(self):
        """Number all symbols, and list every pair of them that joins into a piece.

        Symbols are pieces by their ids and, after them, characters without a piece.
        """
        self.symbols = np.arange(0x110000) + len(self.sizes)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        symbol = lambda text: self.ids.get(text, int(self.symbols[ord(text)]) if len(text) == 1 else None)
        merges = []
        for text, i in self.ids.items():
            for at in range(1, len(text)):
                left, right = symbol(text[:at]), symbol(text[at:])
                if left is not None and right is not None:
                    merges.append((left << 32 | right, -self.scores[text], i))
        merges.sort()
        pairs, costs, joined = zip(*merges)
        # The last entry stands for pairs that do not join.
        self.pairs = np.array([*pairs, 1 << 62])
        self.ranks = np.append(np.unique(costs, return_inverse=True)[1], len(pairs)).astype(np.int32)
        self.joined = np.array([*joined, 0])

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, at, len(self.pairs) - 1)

    def normalize(self, data: np.ndarray, first: np.ndarray) -> Aligned:
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        text = np.searchsorted(first, starts, side="right") - 1
        length, value = self.characters.longest(data, starts, first[text + 1])
        plain = np.diff(np.append(starts, len(data)))
        taken = np.ones(len(starts), bool)
        reached = 0
        for i in np.flatnonzero(length > plain):
            # A prefix of several characters uses up those after its first.
            if starts[i] >= reached:
                reached = starts[i] + length[i]
                taken[i + 1 : np.searchsorted(starts, reached)] = False
        starts, text, length, value, plain = (x[taken] for x in (starts, text, length, value, plain))
        replaced = length > 0
        consumed = np.where(replaced, length, plain)
        counts, origin = plain.copy(), starts.copy()
        if replaced.any():
            ends = self.characters.text_ends
            counts[replaced] = ends[np.searchsorted(ends, value[replaced])] - value[replaced]
            origin[replaced] = len(data) + value[replaced]
            data = np.concatenate((data, self.characters.texts))
        edges = np.concatenate(([0], np.cumsum(counts)))
        out = Aligned(data[ranges(origin, counts)], edges[np.searchsorted(text, np.arange(len(first)))], np.repeat(starts, counts), np.repeat(starts + consumed, counts))
        return self._with_blanks(out)

    def _with_blanks(self, texts: Aligned) -> Aligned:
        """Settle blanks: single ones if the model wants them, one before each text, one sign for all."""
        if self.single_blanks:
            blank = texts.data == 0x20
            opening = np.zeros(len(blank) + 1, bool)
            opening[texts.first] = True
            texts = texts.kept(~(blank & (opening[:-1] | np.append(False, blank[:-1]))))
        # The sign for a blank counts as one where the text itself holds it.
        sign = np.frombuffer(BLANK.encode(), np.uint8)
        at = np.flatnonzero(texts.data == sign[0])
        at = at[at + 2 < len(texts.data)]
        at = at[(texts.data[at + 1] == sign[1]) & (texts.data[at + 2] == sign[2])]
        if len(at):
            texts.data = texts.data.copy()
            texts.data[at] = 0x20
            keep = np.ones(len(texts.data), bool)
            keep[at + 1] = keep[at + 2] = False
            texts = texts.kept(keep)
        filled = np.diff(texts.first) > 0
        if self.single_blanks:
            keep, last = np.ones(len(texts.data), bool), texts.first[1:][filled] - 1
            floor = texts.first[:-1][filled]
            while len(last):
                trailing = (texts.data[last] == 0x20) & (last >= floor)
                last, floor = last[trailing], floor[trailing]
                keep[last] = False
                last, floor = last[last > floor] - 1, floor[last > floor]
            texts = texts.kept(keep)
            filled = np.diff(texts.first) > 0
        if self.prefix_blank:
            at = texts.first[:-1][filled]
            place = texts.begin[at]
            first = texts.first + np.concatenate(([0], np.cumsum(filled)))
            texts = Aligned(np.insert(texts.data, at, 0x20), first, np.insert(texts.begin, at, place), np.insert(texts.end, at, place))
        return texts

    def merge(self, word: str) -> list[int]:
        """Ids of a word: join the neighbours whose piece scores highest, leftmost first."""
        scores, parts = self.scores, list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = []
        for i in range(len(parts) - 1):
            joined = parts[i] + parts[i + 1]
            if joined in scores:
                waiting.append((-scores[joined], i, joined))
        heapq.heapify(waiting)
        while waiting:
            _, i, joined = heapq.heappop(waiting)
            j = after[i]
            if j >= len(parts) or not parts[i] or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and parts[a] + parts[b] in scores:
                    heapq.heappush(waiting, (-scores[parts[a] + parts[b]], a, parts[a] + parts[b]))
        out = []
        for part in parts:
            if part in self.ids:
                out.append(self.ids[part])
            else:
                out += [self.bytes[b] for b in part.encode()]
        return out

    def merge_together(self, words: np.ndarray) -> np.ndarray:
        """What ``merge`` does, for words given as rows of symbols that -1 fills up.

        Each turn joins one pair of every word that still has one.
        """
        words, open_rows = words.copy(), np.arange(len(words))
        merges = self._merge_of(words[:, :-1], words[:, 1:])
        merges[words[:, 1:] < 0] = len(self.pairs) - 1
        place = np.arange(words.shape[1])
        while len(open_rows):
            at = self.ranks[merges].argmin(1)
            best = merges[np.arange(len(at)), at]
            some = best < len(self.pairs) - 1
            open_rows, merges, at, best = open_rows[some], merges[some], at[some], best[some]
            if not len(open_rows):
                break
            rows = np.arange(len(at))
            symbols = np.column_stack((words[open_rows], np.full(len(at), -1)))
            symbols = np.take_along_axis(symbols, place + (place > at[:, None]), 1)
            symbols[rows, at] = self.joined[best]
            words[open_rows] = symbols
            merges = np.column_stack((merges, np.full(len(at), len(self.pairs) - 1)))
            merges = np.take_along_axis(merges, place[:-1] + (place[:-1] > at[:, None]), 1)
            for first in (at - 1, at):
                near = (first >= 0) & (first < merges.shape[1])
                left, right = symbols[rows[near], first[near]], symbols[rows[near], first[near] + 1]
                merges[rows[near], first[near]] = np.where(right < 0, len(self.pairs) - 1, self._merge_of(left, right))
        return words

    def encode_words(self, points: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of ``points``, joined, and how many each has."""
        symbols, order = self.symbols[points], np.argsort(sizes, kind="stable")
        found, owners = [], []
        edges = np.searchsorted(sizes[order], [0, 4, 6, 8, 10, 12, 16, 24, LONG_WORD], side="right")
        for a, b in zip(edges[:-1], edges[1:]):
            if a < b:
                own = order[a:b]
                width = max(2, int(sizes[own].max()))
                inside = np.arange(width) < sizes[own][:, None]
                words = np.full(inside.shape, -1)
                words[inside] = symbols[ranges(starts[own], sizes[own])]
                words = self.merge_together(words)
                found.append(words[words >= 0])
                owners.append(np.repeat(own, (words >= 0).sum(1)))
        for word in order[edges[-1] :]:
            ids = self.merge("".join(map(chr, points[starts[word] : starts[word] + sizes[word]])))
            found.append(np.array(ids))
            owners.append(np.full(len(ids), word))
        found, owners = np.concatenate(found), np.concatenate(owners)
        plain = np.flatnonzero(found >= len(self.sizes))
        if len(plain):
            # Characters without a piece become pieces of one byte each.
            spelled = [[self.bytes[b] for b in chr(c).encode()] for c in (found[plain] - len(self.sizes)).tolist()]
            counts = np.ones(len(found), np.int64)
            counts[plain] = [len(ids) for ids in spelled]
            at = np.cumsum(counts) - counts
            found, owners = np.repeat(found, counts), np.repeat(owners, counts)
            found[ranges(at[plain], counts[plain])] = [i for ids in spelled for i in ids]
        return found[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(starts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Aligned]:
        """Ids of all texts, joined, where each text's ids start, and the normalised texts."""
        aligned = self.normalize(*symbols_of(texts))
        points = np.frombuffer(aligned.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64), aligned
        first = np.searchsorted(np.flatnonzero((aligned.data & 0xC0) != 0x80), aligned.first)
        head = np.zeros(len(points) + 1, bool)
        head[first] = True
        if self.cut_words:
            head[1:-1] |= (points[1:] == 0x20) & (points[:-1] != 0x20)
        starts = np.flatnonzero(head[:-1])
        sizes = np.diff(np.append(starts, len(points)))
        marks = span_hash(running_hash(mix(points.astype(np.uint64) + np.uint64(1))), starts, starts + sizes) + sizes.astype(np.uint64)
        _, sample, which = np.unique(marks, return_index=True, return_inverse=True)
        ids, counts = self.encode_words(points, starts[sample], sizes[sample])
        total = np.concatenate(([0], np.cumsum(counts[which])))
        return ids[ranges((np.cumsum(counts) - counts)[which], counts[which])], total[np.searchsorted(starts, first)], aligned

    def spans(self, ids: np.ndarray, aligned: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Original bytes ``[begin, end)`` behind each id, counted over all texts joined."""
        stop = np.cumsum(self.sizes[ids])
        return aligned.begin[stop - self.sizes[ids]], aligned.end[stop - 1]


@functools.lru_cache(maxsize=1)
def model_of(path: str) -> tuple[PieceModel, sentencepiece.SentencePieceProcessor]:
    """One model for all tasks of a Python worker, and the library's decoder."""
    return PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids, begins, ends, decoded)`` for every text.

    Piece ``i`` stands for the original UTF-8 bytes ``begins[i]`` up to
    ``ends[i]``: none for a blank that the model puts before the text, the whole
    character for a piece that is one of its bytes.  No begin or end ids are
    added.  A NULL or empty text has no pieces.  Other columns are ignored, rows
    that repeat a doc_id are encoded each.  ``model_path`` names a ``.model``
    file that every executor can read.
    """
    schema = "doc_id long, ids array<int>, begins array<int>, ends array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, model_path), schema)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """``encode_texts`` with ids and decoded text reduced to their SHA-256.

    ``ids_sha256`` is taken over the decimal ids joined by commas.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _digests(batches, model_path), schema)


def _encoded(batches, model_path):
    model, library = model_of(model_path)
    for batch in chunks(batches, limit=TEXT_BYTES):
        ids, first, aligned = model.encode(batch.column("text"))
        begin, end = model.spans(ids, aligned)
        shift = np.repeat(symbols_of(batch.column("text"))[1][:-1], np.diff(first))
        decoded = [library.decode(ids[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
        lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x.astype(np.int32))) for x in (ids, begin - shift, end - shift)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "begins", "ends", "decoded"])


def _digests(batches, model_path):
    model, library = model_of(model_path)
    numbers = [b"%d" % i for i in range(len(model.sizes))]
    for batch in chunks(batches, limit=TEXT_BYTES):
        ids, first, _ = model.encode(batch.column("text"))
        marks, decoded = [], []
        for a, b in zip(first[:-1], first[1:]):
            own = ids[a:b].tolist()
            marks.append(hashlib.sha256(b",".join([numbers[i] for i in own])).hexdigest())
            decoded.append(hashlib.sha256(library.decode(own).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(marks, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )
