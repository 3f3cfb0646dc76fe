"""Merkle manifests against a tree that is built and checked plainly. All rows are made up."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewell.llm.manifest import fold, merkle_manifest, row_digest

ROWS = "part string, id long, text string"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root, and for every leaf the runs of siblings above it."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = level[i // 8 * 8 : i // 8 * 8 + 8]
            paths[leaf].append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
        level = [h(*level[i : i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], paths


def plainly(rows):
    parts = defaultdict(list)
    for part, i, text in rows:
        leaf = h("-" if i is None else f"{len(str(i))}:{i}", "-" if text is None else f"{len(text.encode())}:{text}")
        parts[part].append((i is not None, i or 0, leaf, text))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    built = {p: tree([leaf for _, _, leaf, _ in sorted(parts[p], key=lambda x: x[:3])]) for p in order}
    root, tops = tree([built[p][0] for p in order])
    out = []
    for p, top in zip(order, tops):
        for (known, i, leaf, text), path in zip(sorted(parts[p], key=lambda x: x[:3]), built[p][1]):
            proof = h(*[x for level in path + top for x in level])
            out.append((i if known else None, leaf, built[p][0], root, proof, text is None or text == text.lower()))
    return sorted(out, key=str)


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    digests = [row_digest(F.col("id"), text).alias(name) for text, name in ((F.col("text"), "leaf"), (F.lower("text"), "shown"))]
    return merkle_manifest(docs.select("part", "id", *digests)).collect()


SMALL = [("b", 1, "one"), ("b", 2, None), (None, 3, "Three"), ("", 4, ""), ("é", 5, "é"), ("z", 6, "a\nb" * 99_999)]


@pytest.mark.parametrize(
    "rows",
    [
        SMALL[:1],
        SMALL[:2],
        SMALL,
        SMALL + [(f"p{i}", i, "x") for i in range(70)],
        # more rows than a task holds of one tree, with an odd one over, repeated rows and missing ids
        [("big", 3 * i, f"T{i}" if i % 5 else "t") for i in range(4097)] + [("big", 3, "t")] * 2 + [("big", None, "n"), ("c", 1, "C")],
    ],
    ids=["one row", "one part", "odd parts", "many parts", "large part"],
)
def test_proofs(spark, rows):
    got = manifest(spark, rows)
    assert sorted([(r.id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got], key=str) == plainly(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_no_rows(spark):
    assert manifest(spark, []) == []


def test_a_proof_fits_one_leaf():
    leaves = [h(str(i)) for i in range(75)]
    root, paths = tree(leaves)
    assert [fold(leaf, path) for leaf, path in zip(leaves, paths)] == [root] * 75
    assert fold(h("other"), paths[3]) != root and fold(leaves[4], paths[3]) != root
