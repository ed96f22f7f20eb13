"""The Merkle manifest against a tree built in plain Python. All texts are
made up for these tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from eventflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, place int, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    values = [None if v is None else str(v) for v in (*row[:4], text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of the tree, and each node's siblings on the way to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for proof, i in zip(proofs, at):
            proof += ["".join(runs[i // 16][: i % 16]), "".join(runs[i // 16][i % 16 + 1 :])]
        at = [i // 16 for i in at]
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple], received) -> list[tuple]:
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, received(row)), row[0]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(sources[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    result = []
    for source, over in zip(order, above):
        for (_, _, own, node, doc_id), inside in zip(sorted(sources[source]), trees[source][1]):
            proof = inside + over
            for before, after in zip(proof[::2], proof[1::2]):
                node = digest(before, node, after)
            result.append((doc_id, own, trees[source][0], root, proof, node, node == root))
    return result


def documents(sizes: dict[str | None, int]) -> list[tuple]:
    return [(i * 7 % 10_007, s, ("en", None)[i % 2], i, f"Text {i}", 1, 2, "x") for s, n in sizes.items() for i in range(n)]


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    audit = merkle.audited(docs, F.when(F.col("n_chars") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    changed = lambda r: r[4].lower() if r[4] is not None and r[3] is not None and r[3] % 3 == 0 else r[4]
    assert sorted(map(repr, (tuple(r) for r in audit.collect()))) == sorted(map(repr, expected(rows, changed)))


def test_trees_of_all_heights(spark):
    """One leaf, full and started runs, and more leaves than a superblock or
    than 16 superblocks hold; more than 16 sources."""
    sizes = {None: 1, "a": 16, "B": 17, "é": 256, "z": 257, "": 4100}
    check(spark, documents(sizes | {f"s{i}": 2 for i in range(13)}))


def test_odd_rows(spark):
    one = (5, "a", "en", 3, "Odd", 1, 2, "x")
    rows = [one, one, one, (None, None, None, None, None, None, None, None), (None, "a", None, 6, "Other", 1, 2, "x")]
    rows += [(None, "a", None, 6, "Another", 1, 2, "x"), (9, "a", "en", 0, "", 1, 2, "x"), (10, "a", "en", 9, "Long " * 100_000, 1, 2, "x")]
    check(spark, rows)
    check(spark, [one])
    assert merkle.audited(spark.createDataFrame([], SCHEMA)).collect() == []
