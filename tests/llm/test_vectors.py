"""Vector codes and metric trees against plain searches of all entries."""

from __future__ import annotations

import math

import numpy as np

from panelyze.llm import balls, codes


def test_trees_find_the_nearest_entry_of_every_point():
    random = np.random.default_rng(1)
    for count in (1, 2, 47, 500, 3000):
        for reach in (1, 3, 200):  # small reaches give many equal points and equal entries
            points, entries = random.integers(-reach, reach + 1, (count, 4)), random.integers(-reach, reach + 1, (64, 4))
            tree = balls.grow(points)
            square = ((points[:, None] - entries[None]) ** 2).sum(axis=-1)
            nearest, away = balls.assign(tree, entries)
            assert (nearest == square.argmin(axis=1)).all() and (away == square.min(axis=1)).all()
            number, sums = balls.totals(tree, entries)
            assert (number == np.bincount(nearest, minlength=64)).all()
            assert all((sums[e] == points[nearest == e].sum(axis=0)).all() for e in range(64))


def test_balls_hold_their_points_and_own_some_entries_alone():
    points = np.random.default_rng(2).integers(-200, 200, (2000, 2))
    tree = balls.grow(points)
    for ball in range(len(tree.start)):
        inside = tree.points[tree.start[ball] : tree.end[ball]]
        assert (inside.sum(axis=0) == tree.sums[ball]).all()
        assert (balls.distances(inside, inside.mean(axis=0)) <= tree.radius[ball] + 1e-9).all()
    owned, _, small, _ = balls.owners(tree, np.array([[-100, 0], [100, 0], [0, 500]]))
    assert (tree.end - tree.start)[owned].sum() > 1500 and len(small)


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, [math.floor(256 * x) for x in r[1]]))
    steps = np.array([[math.floor(256 * x) for x in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    books = steps[:entries].swapaxes(0, 1).copy()
    square = lambda: ((steps[:, :, None] - books[None]) ** 2).sum(axis=-1)
    for _ in range(rounds):
        best = square().argmin(axis=-1)
        for part in range(parts):
            for entry in range(books.shape[1]):
                if len(own := steps[best[:, part] == entry, part]):
                    books[part, entry] = own.sum(axis=0) // len(own)
    best, error = square().argmin(axis=-1), square().min(axis=-1).sum(axis=1)
    labels = {r[2]: sum(int(e) for q, e in zip(kept, error, strict=True) if q[2] == r[2]) for r in kept}
    return books, [(r[0], "".join(f"{n:02x}" for n in c), int(e), labels[r[2]]) for r, c, e in zip(kept, best, error, strict=True)]


def test_codes_match_a_plain_version(spark):
    random = np.random.default_rng(3)
    rows = [(int(i), random.normal(0, 0.3, 8).tolist(), int(i) % 3 or None, "x") for i in random.permutation(300)]
    rows += rows[:5] + [(7, [0.5] * 8, 1, "x"), (None, [0.0] * 8, None, "x"), (None, None, 1, "x"), (400, [0.1] * 7 + [None], 1, "x"),
                        (401, [math.nan] * 8, 1, "x"), (402, [math.inf] + [0.0] * 7, 2, "x"), (403, [-0.001] * 8, 2, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got, books = codes.compress(table.repartition(3), parts=4, entries=10)
    want_books, want = plain_codes(rows, 4, 10, codes.ROUNDS)
    assert (books == want_books).all()
    assert sorted(map(str, codes.with_label_error(got).select("vec_id", "code", "error", "label_error").toPandas().itertuples(index=False, name=None))) \
        == sorted(map(str, spark.createDataFrame(want, "vec_id long, code string, error long, label_error long").toPandas().itertuples(index=False, name=None)))


def test_vectors_of_unlike_length_and_empty_tables(spark):
    """Both entries start alike; the large vector draws the first one away, the others keep the second."""
    schema = "vec_id long, embedding array<float>, label string"
    got, books = codes.compress(spark.createDataFrame([(1, [1.0], "a"), (2, [1.0, 0.0, 0.0], "a"), (3, [9e9], None)], schema), parts=2, entries=2)
    found = {r.vec_id: r for r in got.collect()}
    assert books.shape == (2, 2, 2) and found[1].code == found[2].code == "0100" and found[3].code == "0000"
    got, _ = codes.compress(spark.createDataFrame([], schema))
    assert codes.with_label_error(got).count() == 0
