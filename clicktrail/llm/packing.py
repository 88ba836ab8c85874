"""Packing of tokenized documents into as few sequences as possible.

Documents are cut only if they are longer than a sequence.  The pieces are dealt
at random into blocks of some thousand, and each block is packed by a grouping
genetic algorithm: a solution is a set of whole sequences, and a child takes
well-filled sequences from one parent, drops the other parent's sequences that
hold the same pieces, and best-fits what this displaces.  Several islands work
on each block and hand their best solution to the next island between epochs.
"""

from __future__ import annotations

import bisect
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.pretokens import encode_pieces, library_encoder
from clicktrail.llm.spans import chunks
from clicktrail.llm.store import saved

CAPACITY = 2048
BLOCK_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 10

Solution = list[list[int]]


def best_fit(solution: Solution, pieces: list[int], lengths: list[int], capacity: int) -> Solution:
    """Put pieces, longest first, where the least room stays; open sequences as needed."""
    rooms = sorted((capacity - sum(lengths[i] for i in group), n) for n, group in enumerate(solution))
    for piece in sorted(pieces, key=lambda i: -lengths[i]):
        at = bisect.bisect_left(rooms, (lengths[piece], -1))
        if at < len(rooms):
            room, n = rooms.pop(at)
            solution[n].append(piece)
        else:
            room, n = capacity, len(solution)
            solution.append([piece])
        bisect.insort(rooms, (room - lengths[piece], n))
    return solution


def fitness(solution: Solution, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then fuller ones beside emptier ones."""
    return -len(solution), sum((sum(lengths[i] for i in group) / capacity) ** 2 for group in solution)


def cross(one: Solution, two: Solution, lengths: list[int], capacity: int, rng: random.Random) -> Solution:
    """Whole well-filled sequences of ``two`` go into ``one``."""
    full = [group for group in two if sum(lengths[i] for i in group) >= 0.99 * capacity]
    taken = [group for group in full if rng.random() < 0.5]
    inside = {i for group in taken for i in group}
    child, displaced = [list(group) for group in taken], []
    for group in one:
        # Give up some poor sequences too, so that their pieces can move.
        poor = sum(lengths[i] for i in group) < 0.97 * capacity and rng.random() < 0.5
        if poor or not inside.isdisjoint(group):
            displaced += [i for i in group if i not in inside]
        else:
            child.append(list(group))
    return best_fit(child, displaced, lengths, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, immigrants: list[Solution]) -> Solution:
    """The best solution of one island after ``CHILDREN`` children."""
    rng = random.Random(seed)
    score = lambda s: fitness(s, lengths, capacity)
    everything = list(range(len(lengths)))
    people = [*immigrants, best_fit([], everything, lengths, capacity)]
    least = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))
    while len(people) < POPULATION and min(map(len, people)) > least:
        # Other parents start from a random order of part of the pieces.
        some = rng.sample(everything, len(everything) // 3)
        people.append(best_fit(best_fit([], some, lengths, capacity), list(set(everything) - set(some)), lengths, capacity))
    people.sort(key=score, reverse=True)
    for _ in range(CHILDREN):
        if len(people[0]) <= least:
            break
        one, two = rng.sample(people, 2)
        people.append(cross(one, two, lengths, capacity, rng))
        people = sorted(people, key=score, reverse=True)[:POPULATION]
    return people[0]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for all documents' tokens.

    A document is its text's ids and ``end_id``; NULL counts as empty text.  A
    longer one than ``capacity`` is cut so that only its first piece is shorter.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, ranks_path, capacity, end_id), schema)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``token_pieces`` with each piece's ``sequence_id`` and ``offset`` there.

    Offsets of a sequence start at 0 without gaps.  Every row of ``docs`` is
    packed, also rows that repeat a doc_id.  An empty table gives no rows.
    """
    pieces = token_pieces(docs, ranks_path, capacity, end_id)
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    whole = pieces.where(F.col("length") == capacity).select("doc_id", "piece", "start", "length", "ids_crc32", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    rest = pieces.where(F.col("length") < capacity)
    n_blocks = -(-rest.count() // BLOCK_PIECES)
    block = F.pmod(F.xxhash64("row"), F.lit(max(n_blocks, 1))).alias("block")
    item = F.struct("length", "row", "doc_id", "piece", "start", "ids_crc32")
    blocks = saved(rest.groupBy(block).agg(F.sort_array(F.collect_list(item), asc=False).alias("items")).repartition(max(n_blocks, 1), "block"), "pack-blocks")

    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    work = blocks.select("block", F.col("items.length").alias("lengths"), islands)
    best = None
    for epoch in range(EPOCHS):
        if best is None:
            ready = work.withColumn("elites", F.lit(None).cast("array<array<int>>"))
        else:
            moved = best.select("block", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island"), "places")
            ready = work.join(moved.groupBy("block", "island").agg(F.collect_list("places").alias("elites")), ["block", "island"])
        ready = ready.repartition(max(n_blocks, 1) * ISLANDS, "block", "island")
        best = saved(ready.mapInPandas(lambda frames, e=epoch: _epoch(frames, capacity, e), "block long, island int, places array<int>, used int"), "pack-epoch")
    best = best.groupBy("block").agg(F.min_by("places", F.struct("used", "island")).alias("places"))
    placed = blocks.join(best, "block").select("block", F.posexplode("items").alias("at", "item"), "places")
    placed = placed.select("item.*", (F.col("block") * (BLOCK_PIECES * 1024) + F.get("places", "at")).alias("sequence_id"))
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("row")) - F.col("length")
    return whole.unionByName(placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", before.alias("offset")))


def _pieces(batches, ranks_path, capacity, end_id):
    encoder = library_encoder(ranks_path)
    for batch in chunks(batches):
        ids, first = encode_pieces(pc.fill_null(batch.column("text"), "").to_pylist(), encoder.encode)
        rows: list[tuple] = []
        for doc, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
            start, stop = 0, len(own) % capacity or capacity
            while start < len(own):
                rows.append((doc, len(rows), start, stop - start, zlib.crc32(own[start:stop].tobytes())))
                start, stop = stop, stop + capacity
        doc, row, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
        number = row - np.searchsorted(doc, doc)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(number, pa.int32()), *map(pa.array, (start, length, crc))],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def _epoch(frames, capacity, epoch):
    for frame in frames:
        out = []
        for row in frame.itertuples():
            elites = []
            for places in row.elites if row.elites is not None else ():
                groups: dict[int, list[int]] = {}
                for piece, place in enumerate(places.tolist()):
                    groups.setdefault(place, []).append(piece)
                elites.append(list(groups.values()))
            best = evolve(row.lengths.tolist(), capacity, hash((int(row.block), int(row.island), epoch)), elites)
            places = np.zeros(len(row.lengths), np.int32)
            for place, group in enumerate(best):
                places[group] = place
            out.append((row.block, row.island, places, len(best)))
        yield pd.DataFrame(out, columns=["block", "island", "places", "used"])
