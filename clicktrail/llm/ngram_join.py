"""Near-duplicate join on word shingles with part signatures.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``threshold``.  Similar sets differ in few features, so when the
feature domain is cut into more groups of parts, some group holds few of the differences.  All subsets of a group that
leave out so few parts are enumerated as signatures, and the two sets share the
subset without the differences.  Only documents that share a signature are
compared, exactly, on their whole sets; no link is missed.

The number of differences depends on the sizes of the two sets, so sets are
signed within bands of similar size.  A set near the border of two bands is
signed in both.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.spans import LOWER, chunks, mix, ranges, running_hash, span_hash, symbols_of, word_hashes, word_spans
from clicktrail.llm.store import saved, with_row_ids, with_rows
from clicktrail.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Parts in a group of the feature domain, and how many a signature leaves out.
SCHEME = (2, 1)
# Documents with one signature that are still compared pair by pair.
CROWD = 10
# Each size band reaches from one bound to this many times that bound.
BAND_GROWTH = 1.35
# Partitions of the domain to try for a set with too many empty parts.
PARTITIONS = 6
# Counters that tell rare features from common ones, and features ranked at a time.
COUNTERS = 1 << 17
RANKED = 1 << 18


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, joined, and the size of each set.

    A text with fewer than ``words`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    data, offsets = symbols_of(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    running = running_hash(word_hashes(data, starts, ends))
    n_words = np.diff(first)
    counts = np.where(n_words == 0, 0, np.maximum(n_words - words + 1, 1))
    begin = ranges(first[:-1], counts)
    hashes = span_hash(running, begin, begin + np.repeat(np.minimum(n_words, words), counts))
    edges = np.concatenate(([0], np.cumsum(counts)))
    for a, b in zip(edges[:-1], edges[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[edges[:-1][counts > 0]] = True
    kept = np.concatenate(([0], np.cumsum(new)))[edges]
    return hashes[new], np.diff(kept)


class Bands:
    """Size bands, and the groups of parts that each needs."""

    def __init__(self, threshold: float, scheme: tuple[int, int] = SCHEME):
        self.ratio = Fraction(str(threshold))
        self.parts, self.omitted = scheme
        self.bounds = [1]

    def groups(self, band: int) -> tuple[int, int]:
        """Number of groups in a band, and how many of them are spare.

        The smaller set of a pair lies in the band and the larger one has at
        most ``small / ratio`` features, which bounds their differences.  One
        group more than can hold too many differences is enough.  Where similar
        sets must be equal there are none, as equal sets need no signature.
        """
        small = self.bounds[band + 1] - 1
        differences = math.floor((1 - self.ratio) / (1 + self.ratio) * (small + math.floor(small / self.ratio)))
        if differences == 0:
            return 0, 0
        needed = differences // (self.omitted + 1) + 1
        # Spare groups make up for those where a small set has empty parts: as
        # many as chance leaves empty, and some more.
        chosen, spare = self.parts - self.omitted, 0
        for _ in range(4):
            features = self.bounds[band] * chosen / (self.parts * (needed + spare))
            bare = math.comb(self.parts, chosen) * math.exp(-features) * (needed + spare)
            spare = min(needed, round(bare + 2 * bare**0.5))
        return needed + spare, spare

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, band) pairs: each set's own band, and the bands of smaller partners."""
        while self.bounds[-1] <= sizes.max(initial=1):
            self.bounds.append(max(self.bounds[-1] + 1, math.floor(self.bounds[-1] * BAND_GROWTH)))
        bounds = np.array(self.bounds)
        least = np.array([math.ceil(self.ratio * int(s)) for s in sizes], dtype=np.int64)
        own = np.searchsorted(bounds, sizes, side="right") - 1
        low = np.searchsorted(bounds, least, side="right") - 1
        counts = np.where(sizes > 0, own - low + 1, 0)
        return np.repeat(np.arange(len(sizes)), counts), ranges(low, counts)


def signatures(hashes: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) pairs of all sets.

    A signature of parts without features says nothing, so it is left out.  A
    set with more such groups than are spare is signed again with another
    partition of the domain: whoever meets it only in empty parts does the same.
    The last partition's signatures all count, which settles the few sets left.
    """
    first = np.concatenate(([0], np.cumsum(sizes)))
    rows, band = bands.of(sizes)
    needs = np.zeros((int(band.max(initial=0)) + 1, 2), np.int64)
    for b in np.unique(band):
        needs[b] = bands.groups(int(b))
    rows, band = rows[needs[band, 0] > 0], band[needs[band, 0] > 0]
    parts, omitted = bands.parts, list(itertools.combinations(range(bands.parts), bands.omitted))
    out_rows, out_marks, turn = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while len(rows):
        turn += 1
        size, (groups, spare) = sizes[rows], needs[band].T
        base = np.concatenate(([0], np.cumsum(groups)))
        feature = mix(hashes[ranges(first[rows], size)] + np.uint64(turn))
        part = (feature >> np.uint64(16)).astype(np.int64) % np.repeat(groups * parts, size) + np.repeat(base[:-1] * parts, size)
        counts = np.bincount(part, minlength=base[-1] * parts).reshape(-1, parts)
        sums = np.zeros(base[-1] * parts, np.uint64)
        np.add.at(sums, part, mix(feature))
        sums = sums.reshape(-1, parts)
        counts = np.stack([counts.sum(1) - counts[:, o].sum(1) for o in omitted], 1)
        sums = np.stack([sums.sum(1, dtype=np.uint64) - sums[:, o].sum(1, dtype=np.uint64) for o in omitted], 1)
        filled = (counts > 0) | (turn == PARTITIONS)
        place = (np.repeat(band << 8 | turn, groups) << 32 | ranges(np.zeros(len(groups), np.int64), groups)) * len(omitted)
        marks = mix(sums + mix((place[:, None] + np.arange(len(omitted))).astype(np.uint64)))
        out_rows.append(np.repeat(np.repeat(rows, groups), len(omitted))[filled.ravel()])
        out_marks.append(marks[filled])
        bare = np.add.reduceat((~filled).any(1).astype(np.int64), base[:-1])
        rows, band = rows[bare > spare], band[bare > spare]
    return np.concatenate(out_rows), np.concatenate(out_marks)


def link_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Words are what stands between ASCII white space, with A-Z lower-cased.  A
    document's features are its distinct runs of ``words`` words.  Two documents
    link when their sets' Jaccard similarity is at least ``threshold``;
    ``component_id`` is the smallest doc_id reachable by links.

    A document without words (or with a NULL text) has no features, links with
    nothing and is its own component.  Documents with equal sets count as one
    set from the start, so any number of copies costs one comparison.  Rows that
    repeat a doc_id are judged each by its own text.  Other columns are ignored.
    """
    rows = with_row_ids(docs.select("doc_id", "text"))
    groups = _groups(rows.select(F.col("_row").alias("doc_id"), "text"), threshold, words)
    groups = saved(groups.withColumnsRenamed({"doc_id": "_row", "component_id": "group"}).join(rows.select("_row", "doc_id"), "_row"), "row-groups")
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "group").select("doc_id", "n_shingles", "component_id")


def _groups(docs: DataFrame, threshold: float, words: int) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of documents whose doc_id does not repeat."""
    sets = saved(docs.mapInArrow(lambda batches: _set_keys(batches, words), "doc_id long, n_shingles long, key_a long, key_b long"), "shingle-sets")
    same = sets.where("n_shingles > 0").groupBy("n_shingles", "key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    sets = saved(sets.join(same, ["n_shingles", "key_a", "key_b"], "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "set-copies")
    copies = sets.where("first_id < doc_id or n_shingles = 0").select("doc_id").distinct()
    marks = with_rows(docs, copies, "doc_id", "left_anti").mapInArrow(lambda batches: _marks(batches, words, threshold), "mark long, doc_id long, size int")

    # Most marks belong to one document alone.  Marks are dealt out once, and only
    # shared ones are written.  Similar documents share many marks, and those of the
    # same documents find the same pairs, so all of these count as one.
    sharing = Window.partitionBy("mark")
    marks = marks.withColumns({"n": F.count(F.lit(1)).over(sharing), "sharers": F.bit_xor(F.xxhash64("doc_id")).over(sharing)})
    members = saved(marks.where("n > 1").select(F.col("sharers").alias("mark"), "doc_id", "size", "n").distinct(), "shared-marks")

    features = with_rows(docs, saved(members.select("doc_id").distinct(), "compared-ids"), "doc_id", "left_semi")
    features = saved(features.mapInArrow(lambda batches: _features(batches, words), "doc_id long, features array<long>"), "compared-sets")

    # First compare each member with the centre of its mark: the one that shares
    # most marks, as the original of many edited copies does.  What that has
    # joined needs no more comparison.  Where few documents share the mark, the rest
    # is compared pair by pair.  In a crowd, those near the centre are compared by
    # their differences from it, and those far from it by their rarest features.
    # Crowded marks whose centres share marks with a better one take that instead,
    # so that a document has few centres to differ from.
    popular = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centers = members.join(popular, "doc_id").groupBy("mark").agg(F.max(F.struct("weight", "doc_id", "size")).alias("best"))
    centers = saved(centers.select("mark", "best.weight", F.col("best.doc_id").alias("center"), F.col("best.size").alias("center_size")), "mark-centres")
    near = members.join(centers, "mark")
    crowds = _around_few(near.where(F.col("n") > CROWD))
    stars = near.where(_fits("size", "center_size", threshold)).select("doc_id", "center").unionByName(crowds.select("doc_id", "center")).where("doc_id <> center")
    stars = saved(stars.select(F.least("doc_id", "center").alias("a"), F.greatest("doc_id", "center").alias("b")).distinct(), "star-pairs")
    starred = saved(_in_quarters(stars, features), "star-quarters")
    links = saved(_similar(starred, features, threshold), "star-links")
    groups = saved(connected_components(links), "star-components").withColumnRenamed("id", "doc_id")
    apart = saved(_apart(members.where("n > 2"), groups), "open-marks")
    crowded = apart.where(F.col("n") > CROWD).join(crowds, ["mark", "doc_id"]).where("doc_id <> center").select("center", "doc_id", "component").distinct()
    crowded = saved(_with_distance(crowded, starred, threshold), "crowded-documents")
    near, far = _pairs_around_centers(crowded.where("not far"), groups, features, threshold), _pairs_by_rare_features(crowded, features, threshold)
    rest = _pairs(apart.where(F.col("n") <= CROWD), threshold).unionByName(near).unionByName(far).distinct()
    rest = saved(rest.join(stars, ["a", "b"], "left_anti"), "other-pairs")
    links = saved(links.unionByName(_similar(_in_quarters(rest, features), features, threshold)), "links")

    found = connected_components(links).withColumnRenamed("id", "first_id")
    return sets.join(found, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def _around_few(crowded: DataFrame) -> DataFrame:
    """``(mark, doc_id, center)`` of crowded marks, with few centres for each document.

    A centre that shares a mark with a heavier one gives way to the heaviest such,
    until none does.  Weights grow along the way, so this ends.
    """
    centers = crowded.select("center").distinct()
    steps = crowded.select(F.col("doc_id").alias("center"), F.col("center").alias("other"), "weight").join(centers, "center", "left_semi")
    steps = saved(steps.groupBy("center").agg(F.max(F.struct("weight", "other"))["other"].alias("next")), "centre-steps")
    while True:
        further = steps.select(F.col("center").alias("next"), F.col("next").alias("last"))
        ahead = saved(steps.join(further, "next").select("center", F.col("last").alias("next"), (F.col("last") != F.col("next")).alias("moved")), "centre-steps")
        steps = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            break
    return saved(crowded.select("mark", "doc_id", "center").join(steps, "center").select("mark", "doc_id", F.col("next").alias("center")), "crowded-marks")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their component, of the marks that more than one component shares."""
    placed = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("mark").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("mark")
    return placed.join(mixed, "mark")


def _fits(one: str, two: str, threshold: float) -> Column:
    """Whether sets of these sizes can be similar, which at best one of them inside the other is."""
    ratio = Fraction(str(threshold))
    return F.least(one, two) * F.lit(ratio.denominator) >= F.greatest(one, two) * F.lit(ratio.numerator)


def _pairs(apart: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different components that share a mark and can be similar."""
    one, two = (apart.select("mark", F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("component", "size"))) for end in "ab")
    met = one.join(two, "mark").where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & _fits("size_a", "size_b", threshold))
    return met.select("a", "b")


def _with_distance(crowd: DataFrame, starred: DataFrame, threshold: float) -> DataFrame:
    """``crowd`` with ``far``: whether a document seems more than twice as far from its centre as links reach.

    The distance is estimated from a quarter of the features.  It only decides how
    a document is compared, so an error costs time and no link.
    """
    ratio = Fraction(str(threshold))
    up, down = ratio.numerator, ratio.denominator
    far = starred.where(4 * (F.col("found") - 2 * F.col("shared")) * up > F.col("total") * (down - up)).select("a", "b", F.lit(True).alias("far"))
    placed = crowd.withColumns({"a": F.least("doc_id", "center"), "b": F.greatest("doc_id", "center")}).join(far, ["a", "b"], "left")
    return placed.select("center", "doc_id", "component", F.coalesce("far", F.lit(False)).alias("far"))


def _pairs_by_rare_features(crowd: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different components around one centre, at least one of them far from it, that can be similar.

    A set can lack ``(1 - threshold)`` of its features in a similar one.  Of one
    more than these, taken in an order that holds for all sets, both have at least
    one in common.  The order begins with the rarest features, which few share.
    All that two sets share comes at or after the first feature they share, so that
    one must leave enough ``left`` in both.
    """
    crowd = crowd.join(crowd.where("far").select("center").distinct(), "center", "left_semi")
    sets = with_rows(features, saved(crowd.select("doc_id").distinct(), "crowded-ids"), "doc_id", "left_semi")
    counted = sets.mapInArrow(_feature_counts, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    shared, ratio = features.sparkSession.sparkContext.broadcast(counts), Fraction(str(threshold))
    rarest = sets.mapInArrow(lambda batches: _rarest(batches, shared.value, ratio), "doc_id long, size int, left int, feature long")

    # As with marks, most of these belong to one component alone and are not written.
    around = Window.partitionBy("center", "feature")
    rows = crowd.join(rarest, "doc_id").withColumns({"low": F.min("component").over(around), "high": F.max("component").over(around), "sought": F.max("far").over(around)})
    rows = saved(rows.where("low < high and sought").drop("low", "high", "sought"), "rare-features")
    one, two = (rows.select("center", "feature", *(F.col(c).alias(f"{c}_{end}") for c in ("doc_id", "component", "size", "left", "far"))) for end in "ab")
    enough = F.least("left_a", "left_b") * F.lit(ratio.numerator + ratio.denominator) >= (F.col("size_a") + F.col("size_b")) * F.lit(ratio.numerator)
    met = one.where("far_a").join(two, ["center", "feature"]).where((F.col("component_a") != F.col("component_b")) & enough)
    return met.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def _pairs_around_centers(crowd: DataFrame, groups: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different components around one centre that can be similar.

    Write D for the features that only one of a set S and its centre C has, and
    c for (1 - threshold) / (1 + threshold).  Two sets link if they differ in at
    most c (|S1| + |S2|) features, so D1 and D2 share at least half of
    ``gap1 + gap2``, where gap = |D| - c |S|.  One of the two is not linked with
    the centre, gap1 > c |C|, so they share more than ``half`` = (gap2 + c |C|) / 2.

    Each D is ranked by how many sets share a feature, the rarest first: edited
    copies of one text differ from it in places of their own.  All that two sets
    share comes at or after the first feature they share, so that feature must
    leave enough ``left`` in both.  Other features need not find the pair.  As D2
    holds what they share and |S2| <= |C| + |D2|, that is at least
    (gap1 - c |C|) / (1 + c), whatever the second set is.
    """
    ratio = Fraction(str(threshold))
    c = (1 - ratio) / (1 + ratio)
    own, middle = (with_rows(features, saved(crowd.select(F.col(c).alias("doc_id")).distinct(), "crowded-ids"), "doc_id", "left_semi") for c in ("doc_id", "center"))
    own = own.withColumnRenamed("features", "own")
    middle = middle.select(F.col("doc_id").alias("center"), F.col("features").alias("middle"))
    home = groups.select(F.col("doc_id").alias("center"), F.col("component").alias("home"))
    sets = crowd.join(own, "doc_id").join(middle, "center").join(home, "center", "left")
    sets = sets.withColumn("differing", F.concat(F.array_except("own", "middle"), F.array_except("middle", "own")))
    # Gaps are whole numbers in units of 1 / c.denominator.
    sets = sets.withColumn("gap", F.size("differing") * F.lit(c.denominator) - F.size("own") * F.lit(c.numerator))
    half = F.floor((F.col("gap") + F.size("middle") * F.lit(c.numerator)) / (2 * c.denominator)).cast("int")
    excess = F.col("gap") - F.size("middle") * F.lit(c.numerator)
    away = F.col("component") != F.coalesce("home", "center")
    rows = saved(sets.select("center", "doc_id", "component", away.alias("away"), "gap", half.alias("half"), excess.alias("excess"), F.explode("differing").alias("feature")), "differences")

    # A feature that one document alone has is among the rarest, but finds nothing.
    common = rows.groupBy("center", "feature").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("sought")).where("n > 1 and sought")
    rows = with_rows(rows, saved(common.drop("sought"), "common-differences"), ["center", "feature"])
    ranked = rows.groupBy("center", "doc_id", "component", "away", "gap", "half", "excess").agg(F.array_sort(F.collect_list(F.struct("n", "feature"))).alias("ranked"))
    placed = ranked.select("*", F.posexplode("ranked.feature").alias("place", "feature")).withColumn("left", F.size("ranked") - F.col("place"))
    placed = saved(placed.drop("ranked", "place"), "ranked-differences")

    def side(rows: DataFrame, end: str) -> DataFrame:
        return rows.select("center", "feature", *(F.col(name).alias(f"{name}_{end}") for name in ("doc_id", "component", "gap", "left")))

    enough = F.least("left_a", "left_b") * F.lit(2 * c.denominator) >= F.col("gap_a") + F.col("gap_b")
    seekers = placed.where(F.col("away") & (F.col("left") * F.lit(c.denominator + c.numerator) >= F.col("excess")))
    met = side(seekers, "a").join(side(placed.where("left > half"), "b"), ["center", "feature"])
    met = met.where((F.col("component_a") != F.col("component_b")) & enough)
    return met.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def _in_quarters(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Pairs compared on a quarter of the feature domain."""
    return _compared(pairs, features.select("doc_id", F.size("features").alias("size"), F.filter("features", lambda x: x % 4 == 0).alias("features")))


def _similar(quarters: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """The pairs, compared in quarters, whose whole feature sets are similar enough.

    Similar sets differ in few features anywhere, so also in a quarter of the
    domain.  Most pairs already differ too much there, which saves moving whole
    sets for them.
    """
    ratio = Fraction(str(threshold))
    up, down = ratio.numerator, ratio.denominator
    close = quarters.where((F.col("found") - 2 * F.col("shared")) * (down + up) <= F.col("total") * (down - up))
    close = saved(close.select("a", "b"), "close-pairs")
    whole = _compared(close, features.withColumn("size", F.size("features")))
    return whole.where(F.col("shared") * down >= (F.col("total") - F.col("shared")) * up).select("a", "b")


def _compared(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Pairs with ``shared`` features, the sum ``found`` of those given, and the sets' sizes' ``total``."""

    def sets(end: str) -> DataFrame:
        needed = saved(pairs.select(F.col(end).alias("doc_id")).distinct(), "pair-ids")
        return with_rows(features, needed, "doc_id", "left_semi").select(F.col("doc_id").alias(end), F.col("features").alias(f"f{end}"), F.col("size").alias(f"n{end}"))

    # Hashing the second side spares sorting a copy of the first set for each pair.
    joined = pairs.join(sets("a"), "a").join(sets("b").hint("shuffle_hash"), "b")
    shared = F.size(F.array_intersect("fa", "fb")).cast("long").alias("shared")
    return joined.select("a", "b", shared, (F.size("fa") + F.size("fb")).cast("long").alias("found"), (F.col("na") + F.col("nb")).cast("long").alias("total"))


def _set_keys(batches, words):
    for batch in chunks(batches):
        hashes, sizes = shingle_sets(batch.column("text"), words)
        first = np.concatenate(([0], np.cumsum(sizes)))
        keys = []
        for salt in (1, 2):
            total = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64, out=total[1:])
            keys.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *map(pa.array, keys)], ["doc_id", "n_shingles", "key_a", "key_b"])


def _marks(batches, words, threshold):
    bands = Bands(threshold)
    for batch in chunks(batches):
        hashes, sizes = shingle_sets(batch.column("text"), words)
        rows, marks = signatures(hashes, sizes, bands)
        yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), batch.column("doc_id").take(pa.array(rows)), pa.array(sizes[rows], pa.int32())], ["mark", "doc_id", "size"])


def _features(batches, words):
    for batch in chunks(batches):
        hashes, sizes = shingle_sets(batch.column("text"), words)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "features"])


def _listed(batches):
    """Ids, list lengths and joined values of feature lists, some lists at a time."""
    for batch in batches:
        ends = np.cumsum(batch.column("features").value_lengths().to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + RANKED, side="right")), start + 1)
            part = batch.slice(start, stop - start)
            lists = part.column("features")
            yield part.column("doc_id"), lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            start = stop


def _counter(features):
    return (mix(features.view(np.uint64)) % np.uint64(COUNTERS)).astype(np.int64)


def _feature_counts(batches):
    counts = np.zeros(COUNTERS, np.int64)
    for _, _, features in _listed(batches):
        np.add.at(counts, _counter(features), 1)
    used = np.flatnonzero(counts)
    for start in range(0, len(used), RANKED):
        part = used[start : start + RANKED]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["counter", "n"])


def _rarest(batches, counts, ratio):
    """As many of each set's features, the rarest first, as a similar set can lack, and one more."""
    for ids, sizes, features in _listed(batches):
        row = np.repeat(np.arange(len(sizes)), sizes)
        features = features[np.lexsort((features, counts[_counter(features)], row))]
        taken = sizes + (-sizes.astype(np.int64) * ratio.numerator // ratio.denominator) + 1
        chosen = ranges(np.cumsum(sizes) - sizes, taken)
        owner = np.repeat(np.arange(len(sizes)), taken)
        left = sizes[owner] - ranges(np.zeros(len(sizes), np.int64), taken)
        columns = [ids.take(pa.array(owner)), pa.array(sizes[owner], pa.int32()), pa.array(left, pa.int32()), pa.array(features[chosen])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "left", "feature"])
