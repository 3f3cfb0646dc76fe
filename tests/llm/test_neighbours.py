import random

import numpy as np

from tidewell.llm import neighbours
from tidewell.llm.neighbours import BASE, LEAF, Tree, cover_tree, nearest_by_product, search_trees


def clusters(n, seed=2):
    """Whole numbers around 40 centres."""
    rng = np.random.default_rng(seed)
    return np.rint(rng.normal(size=(40, 12))[rng.integers(0, 40, n)] * 300 + rng.normal(size=(n, 12)) * 5)


def test_children_cover_their_node_and_lie_apart():
    ids, vectors = np.arange(3000), np.vstack([clusters(2500), np.tile(clusters(1), (500, 1))])
    tree = cover_tree(ids, vectors)
    assert (tree.vectors == vectors[tree.ids]).all() and sorted(tree.ids) == ids.tolist()
    for (start, end, centre, first, children), radius in zip(tree.nodes, tree.radii):
        away = np.linalg.norm(tree.vectors[start:end] - tree.vectors[centre], axis=1)
        assert start <= centre < end and away.max() == radius
        if children:
            below = tree.nodes[first : first + children]
            assert below[0, 0] == start and below[-1, 1] == end and (below[1:, 0] == below[:-1, 1]).all()
            assert tree.radii[first : first + children].max() <= radius / BASE
            apart = np.linalg.norm(tree.vectors[below[:, 2]][:, None] - tree.vectors[below[:, 2]], axis=2)
            assert apart[~np.eye(children, dtype=bool)].min() > radius / BASE
        else:
            assert end - start <= LEAF or radius == 0 or radius < tree.radii[0]


def test_most_pairs_are_never_compared(monkeypatch):
    data, asked = cover_tree(np.arange(8000), clusters(8000)), cover_tree(np.arange(0, 8000, 20), clusters(8000)[::20])
    monkeypatch.setattr(neighbours, "AT_ONCE", 256)
    compared, products = [], neighbours.products
    monkeypatch.setattr(neighbours, "products", lambda a, b: compared.append(len(a) * len(b)) or products(a, b))
    who, what, scores = search_trees(Tree.unpack(asked.pack()), data, 5, float("-inf"))
    assert sum(compared) < 400 * 8000 / 5
    every = products(asked.vectors, data.vectors)
    every[asked.ids[:, None] == data.ids] = np.iinfo(np.int64).min
    for row in range(0, 400, 37):
        assert sorted(scores[who == row]) == sorted(every[row])[-5:]


def test_a_row_without_neighbours_in_the_first_block(spark):
    """The first block held against vec_id 1 holds only itself."""
    vectors = spark.createDataFrame([(1, [9.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, vector array<double>")
    with_one_per_block = neighbours.BLOCK
    try:
        neighbours.BLOCK = 1
        got = sorted((r.query_id, r.vec_id) for r in nearest_by_product(vectors, vectors, k=1).collect())
    finally:
        neighbours.BLOCK = with_one_per_block
    assert got == [(1, 2), (2, 1), (3, 1)]


def test_search_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    monkeypatch.setattr(neighbours, "LEAF", 16)
    rng = random.Random(1)
    point = lambda centre: [rng.gauss(c, 0.2) for c in centre]
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, point(rng.choice(centres))) for i in range(500)]
    rows += [(i, rows[0][1]) for i in range(500, 800)]  # many equal vectors: ties
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [9.0] * 8)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<double>, score string")
    whole = {i: [int(64 * x // 1) for x in v] for i, v in rows}
    want = {}
    for q in range(0, 800, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    got = nearest_by_product(vectors.where("vec_id % 20 = 0"), vectors).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want


def test_few_and_no_vectors(spark):
    schema = "vec_id long, vector array<float>"
    few = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.5, 0.5]), (3, [0.25, 1.0])], schema)
    got = sorted(map(tuple, nearest_by_product(few, few, k=5).collect()))
    assert [r[:3] for r in got] == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert nearest_by_product(few.limit(0), few.limit(0)).collect() == []


def test_each_row_of_a_repeated_query_has_all_its_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(10)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    queries = spark.createDataFrame([(3, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [-1.0, 0.0])], vectors.schema)
    got = sorted((r.rank, r.vec_id) for r in nearest_by_product(queries, vectors, k=4).collect())
    assert got == sorted([*enumerate([9, 8, 7, 6], 1)] * 2 + [*enumerate([0, 1, 2, 4], 1)])
