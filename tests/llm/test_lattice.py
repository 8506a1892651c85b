"""Near-duplicate vectors against all pairs by cosine."""

from __future__ import annotations

import numpy as np

from estatelake.llm import lattice

SCHEMA = "vec_id bigint, embedding array<float>, label int, cell string, links int"


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    vectors = [centres[i % 12] + rng.normal(size=32) * 0.12 for i in range(700)] + list(rng.normal(size=(200, 32)))
    rows = [(i, [float(np.float32(x)) for x in v], i % 2, "x", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[5][1], 1, None, None) for i in range(600)]            # exact copies
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32]
    rows += [(2000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(3000, rows[0][1], None, None, None)]
    found = {r["vec_id"]: r for r in lattice.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)

    usable = [r for r in rows if r[0] < 2000]
    matrix = np.array([r[1] for r in usable])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (matrix @ matrix.T >= lattice.COSINE) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    counts = np.array([found[r[0]]["n_links"] for r in usable])
    assert (counts <= linked.sum(axis=1)).all()                    # nothing below the limit
    assert counts.sum() >= 0.97 * linked.sum()                     # recall
    root = np.arange(len(usable))
    for _ in range(len(usable)):
        new = np.minimum(root, np.where(linked, root[None, :], len(usable)).min(axis=1))
        if (new == root).all():
            break
        root = new
    groups = np.array([found[r[0]]["component_id"] for r in usable])
    ids = np.array([r[0] for r in usable])
    assert (groups == ids[root]).mean() >= 0.99
    for r in rows[-7:]:
        assert found[r[0]]["n_links"] == 0 and found[r[0]]["kept"]


def test_vectors_of_another_width_cost_no_links(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=32)
    narrow = [(i, (centre + rng.normal(size=32) * 0.25).tolist(), 1, None, None) for i in range(100)]
    wide = [(1000 + i, rng.normal(size=64).tolist(), 1, None, None) for i in range(2000)]
    links = lambda rows: {r["vec_id"]: r["n_links"] for r in lattice.near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA)).filter("vec_id < 1000").collect()}
    alone = links(narrow)
    assert sum(alone.values()) > 1000
    assert links(narrow + wide) == alone


def test_no_vectors(spark):
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_lattice_point_beats_its_neighbours():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 8)) * 3
    nearest = lattice.nearest_e8(points)
    assert ((2 * nearest) % 1 == 0).all() and (nearest.sum(axis=1) % 2 == 0).all()
    other = lattice.nearest_e8(points + rng.normal(size=(200, 8)))
    assert (((points - nearest) ** 2).sum(axis=1) <= ((points - other) ** 2).sum(axis=1) + 1e-9).all()
