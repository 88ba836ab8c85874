"""Approximate nearest neighbours by cosine, with balanced posting lists.

Vectors are grouped around centroids that are trained for lists of even length.
A vector near the border between lists is stored in several.  A query finds the
centroids around it on a graph that links each centroid to its nearest ones, and
reads every list whose centroid is at most ``ratio`` times as far as the
nearest.  The ratio is fitted on the training sample so that the lists hold the
wanted share of true neighbours; nothing caps how many lists a query reads.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.store import saved

# Vectors that train the centroids; all others are only indexed.
SAMPLE = 12_000
LIST_LENGTH = 400
MOST_LISTS = 4096
# A vector is stored in each list whose centroid is this close to the nearest.
BORDER = 1.03
LINKS = 16
RECALL = 0.96
# Most vectors and queries that are compared in one task's group.
GROUP_VECTORS = 4000
GROUP_QUERIES = 2000


@dataclass
class Centroids:
    """Unit-length centroids, the graph between them, and the fitted ratio."""

    points: np.ndarray
    links: np.ndarray
    ratio: float = 1.0
    first: int = 0  # number of the first centroid's list

    def near(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, centroid) pairs whose distance is within ``ratio`` of the nearest's.

        Walks the graph from a few spread centroids: whatever lies within the
        ratio of the best so far is expanded, until nothing new does.
        """
        n, k = len(vectors), len(self.points)
        distance = np.full((n, k), np.inf)
        expanded = np.zeros((n, k), bool)
        rows, nodes = np.divmod(np.arange(n * len(self.entries)), len(self.entries))
        nodes = self.entries[nodes]
        while len(rows):
            distance[rows, nodes] = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", vectors[rows], self.points[nodes])))
            reach = distance <= distance.min(1, keepdims=True) * ratio + 1e-12
            grow, at = np.nonzero(reach & ~expanded)
            expanded[grow, at] = True
            fresh = np.zeros((n, k), bool)
            fresh[np.repeat(grow, self.links.shape[1]), self.links[at].ravel()] = True
            rows, nodes = np.nonzero(fresh & np.isinf(distance))
        return np.nonzero(distance <= distance.min(1, keepdims=True) * ratio + 1e-12)

    @property
    def entries(self) -> np.ndarray:
        return np.arange(0, len(self.points), max(1, int(len(self.points) ** 0.5)))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def train(sample: np.ndarray, lists: int, neighbours: int, seed: int = 7) -> Centroids:
    """Centroids for lists of even length, and the ratio that reaches ``RECALL``."""
    rng = np.random.default_rng(seed)
    points = sample[rng.choice(len(sample), lists, replace=False)].copy()
    handicap = np.zeros(lists)
    for _ in range(12):
        owner = (sample @ points.T - handicap).argmax(1)
        sizes = np.bincount(owner, minlength=lists)
        # Long lists become less attractive, so that their neighbours take over.
        handicap += 0.02 * (sizes * lists / len(sample) - 1)
        sums = np.zeros_like(points)
        np.add.at(sums, owner, sample)
        points = np.where((sizes > 0)[:, None] & (np.abs(sums).max(1) > 0)[:, None], sums, points)
        points = unit(points)
    nearest = np.argsort(-(points @ points.T), axis=1, kind="stable")[:, : LINKS + 1]
    ring = (np.arange(lists)[:, None] + 1) % lists
    found = Centroids(points, np.hstack([nearest, ring]))

    asked = sample[:500]
    alike = asked @ sample.T
    alike[np.arange(len(asked)), np.arange(len(asked))] = -2
    true = np.argsort(-alike, axis=1)[:, :neighbours]
    away = np.sqrt(np.maximum(0, 2 - 2 * asked @ points.T))
    away /= np.maximum(away.min(1, keepdims=True), 1e-12)
    row, at = found.near(sample, BORDER)
    stored = np.zeros((len(sample), lists), bool)
    stored[row, at] = True
    needed = np.where(stored[true], away[:, None, :], np.inf).min(2)
    found.ratio = float(np.quantile(needed, RECALL))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's nearest vectors by cosine.

    Both tables have ``vec_id`` and ``embedding``; a query's own vec_id is not
    among its results.  Scores are exact cosines in double precision, ties go to
    the smaller vec_id, and a query gets all there are if fewer than
    ``neighbours``.  Vectors that are NULL, zero, or hold NULL or non-finite
    components take no part; the others are compared with those of their own
    length.  Rows may repeat, and a vec_id with several vectors counts with the
    nearest one.
    """
    sound = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    pick = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(sound).distinct()
    # Of equal vectors only the first few ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    held = saved(pick(vectors).withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).drop("copy"), "vectors")
    queries = pick(queries)
    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return held.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    centroids, lists = {}, 0
    known = dict(list(sample.embedding.groupby(sample.embedding.map(len))))
    size = F.size("embedding").alias("length")
    for length, n in sorted(held.where(size.isin(list(known))).groupBy(size).count().collect()):
        points = unit(np.stack(known[length]))
        own = int(min(MOST_LISTS, max(1, n // LIST_LENGTH), max(1, len(points) // 20)))
        centroids[length] = train(points, own, neighbours)
        centroids[length].first = lists
        lists += own

    index = saved(_place(held, centroids, BORDER), "posting-lists")
    found = saved(_search(index, _place(queries, centroids), neighbours), "neighbours")
    # Lists with too few vectors: ask all lists, which is exact.
    enough = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= neighbours)
    short = saved(queries.join(enough.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    rest = _search(index, _place(short, centroids, float("inf")), neighbours)
    return found.join(enough, "query_id", "left_semi").unionByName(rest)


def _place(vectors: DataFrame, centroids: dict[int, Centroids], ratio: float | None = None) -> DataFrame:
    """One row for each list near a vector, by default within the fitted ratio.

    Lists hold vectors of one length.  A length so rare that the sample has none
    of it has no centroids, but one list.
    """

    def place(frames):
        for frame in frames:
            for length, same in frame.groupby(frame.embedding.map(len)):
                if length not in centroids:
                    yield same.assign(list=np.int32(-length))
                    continue
                near = centroids[length]
                for start in range(0, len(same), 1000):
                    part = same.iloc[start : start + 1000]
                    within = near.ratio if ratio is None else ratio
                    row, at = np.nonzero(np.ones((len(part), len(near.points)))) if np.isinf(within) else near.near(unit(np.stack(part.embedding)), within)
                    yield part.iloc[row].assign(list=(near.first + at).astype(np.int32))

    return vectors.mapInPandas(place, "vec_id long, embedding array<double>, list int")


def _search(index: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """Compare queries with the lists they chose, in groups of bounded size."""
    queries = saved(queries, "list-queries")
    # One row for each list: at most SAMPLE / 20, and one for each further length.
    parts = index.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP_VECTORS).cast("int").alias("parts"))
    blocks = queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP_QUERIES).cast("int").alias("blocks"))
    groups = F.broadcast(parts.join(blocks, "list"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    left = index.join(groups, "list").select("list", one_of("parts").alias("part"), each("blocks").alias("block"), "vec_id", "embedding")
    right = queries.join(groups, "list").select("list", each("parts").alias("part"), one_of("blocks").alias("block"), "vec_id", "embedding")

    def compare(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, a, b = vectors.vec_id.to_numpy(), unit(np.stack(asked.embedding)), unit(np.stack(vectors.embedding))
        alike = a @ b.T
        alike[asked.vec_id.to_numpy()[:, None] == ids] = -np.inf
        # The cut counts different ids, each by its nearest vector.
        order = np.argsort(ids, kind="stable")
        begin = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
        best = alike if len(begin) == len(ids) else np.maximum.reduceat(alike[:, order], begin, axis=1)
        last = max(0, best.shape[1] - neighbours)
        edge = np.partition(best, last, axis=1)[:, last]
        row, at = np.nonzero((alike >= edge[:, None] - 1e-9) & (alike > -np.inf))
        score = np.einsum("ij,ij->i", a[row], b[at])
        return pd.DataFrame({"query_id": asked.vec_id.to_numpy()[row], "vec_id": ids[at], "score": score})

    keys = ["list", "part", "block"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
