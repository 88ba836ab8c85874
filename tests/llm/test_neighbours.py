"""Nearest vectors against a comparison with all vectors."""

import numpy as np

from clicktrail.llm import neighbours


def brute_force(vectors, asked, n):
    usable = {i: np.array(v, float) for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(usable))
    unit = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    out = {}
    for i in asked:
        if i in usable:
            score = np.round(unit @ unit[np.searchsorted(ids, i)], 12)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:n]
            out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def search(spark, vectors, every):
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<float>, rank string")
    rows = neighbours.nearest_neighbours(frame, frame.where(f"vec_id % {every} = 0")).collect()
    out = {}
    for r in sorted(rows):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(out[r.query_id])
    return out


def test_odd_vectors_and_copies(spark):
    one = [1.0, 2.0, 0.5]
    vectors = [(0, one), (1, None), (2, [0.0] * 3), (3, [1.0, None, 1.0]), (4, [float("nan"), 1.0, 1.0]), (5, []), (6, [float("inf"), 1.0, 1.0])]
    vectors += [(i, one) for i in range(10, 30)] + [(40, [-1.0, 0.25, 2.0]), (50, [0.5, 0.5, 0.5])]
    want = brute_force(vectors, range(0, 60, 2), 5)
    assert search(spark, vectors, 2) == want
    assert search(spark, vectors[:7], 2) == {}


def test_repeated_rows_take_no_places(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, [float(x) for x in np.float32(rng.normal(size=3))]) for i in range(40)] + [(i, [1.0, 2.0, 0.5]) for i in range(40, 50)]
    assert search(spark, [v for v in vectors for _ in range(7)], 2) == brute_force(vectors, range(0, 50, 2), 5)


def test_an_id_with_several_vectors_takes_one_place(spark):
    vectors = [(0, [1.0, 0.0])] + [(1, [1.0, i / 1000]) for i in range(1, 9)] + [(i, [1.0, i / 10]) for i in range(3, 13, 2)]
    assert [v for v, _ in search(spark, vectors, 2)[0]] == [1, 3, 5, 7, 9]


def test_each_length_is_searched_by_itself(spark):
    rng = np.random.default_rng(5)
    made = lambda ids, size: [(i, [float(x) for x in np.float32(rng.normal(size=size))]) for i in ids]
    parts = [made(range(0, 60), 4), made(range(60, 90), 3), made(range(90, 93), 7)]
    want = {}
    for part in parts:
        want |= brute_force(part, [i for i, _ in part if i % 2 == 0], 5)
    assert search(spark, sum(parts, []), 2) == want


def test_a_length_outside_the_sample_is_searched_too(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 1)
    vectors = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0, 2.0, 3.0]), (3, [3.0, 2.0, 1.0])]
    assert search(spark, vectors, 2) == brute_force(vectors[:2], [0], 5) | brute_force(vectors[2:], [2], 5)


def test_recall(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = [(i, [float(x) for x in np.float32(centres[i % 30] + rng.normal(size=16))]) for i in range(6000)]
    got, want = search(spark, vectors, 50), brute_force(vectors, range(0, 6000, 50), 5)
    assert all(len(got[i]) == 5 for i in want)
    hits = sum(len({v for v, _ in got[i]} & {v for v, _ in want[i]}) for i in want)
    assert hits >= 0.9 * 5 * len(want)


def test_empty_table(spark):
    assert search(spark, [], 1) == {}
