"""Manifests of small tables against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from countersign.llm import merkle

SCHEMA = "id long, `host.name` string, text string, now string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each node, the siblings to its left and right on every level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i: i + merkle.ARITY] for i in range(0, len(nodes), merkle.ARITY)]
        for path, i in zip(paths, places):
            run, slot = runs[i // merkle.ARITY], i % merkle.ARITY
            path.append(("".join(run[:slot]), "".join(run[slot + 1:])))
        places, nodes = [i // merkle.ARITY for i in places], [sha(*run) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    held = {}
    for i, host, text, now in rows:
        held.setdefault(host, []).append((order(i), leaf(i, text), leaf(i, now), i))
    hosts = sorted(held, key=order)
    trees = [tree([r[1] for r in sorted(held[h])]) for h in hosts]
    root, tops = tree([t[0] for t in trees])
    want = []
    for host, (subroot, paths), top in zip(hosts, trees, tops):
        for (_, recorded, found, i), path in zip(sorted(held[host]), paths):
            for left, right in path + top:
                found = sha(left, found, right)
            want.append((i, recorded, subroot, root, sha(*(a + b for a, b in path + top)), found, found == root))
    return sorted(map(str, want))


def proven(df) -> list[str]:
    leaves = df.select("id", "`host.name`", merkle.leaf_digest("id", "text").alias("leaf"), merkle.leaf_digest("id", "now").alias("found"))
    return sorted(str(tuple(r)) for r in merkle.prove(leaves, "host.name", "id").collect())


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, None: 17, "é": 16, "Z": 1, "b": 33}, {f"host{i}": 1 + i % 2 for i in range(40)}])
def test_every_row_leads_to_the_root_unless_it_changed(spark, sizes):
    rows = [(i, host, f"text {i}", f"text {i}" if i % 7 else "changed") for host, n in sizes.items() for i in range(n)]
    rows += [(None, None, None, None), (5, "a", "", ""), (5, "a", "", "")]  # no id, no text, an id twice, a row twice
    assert proven(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected(rows)


def test_no_two_rows_hash_the_same_bytes(spark):
    rows = [("1", "23"), ("12", "3"), (None, "-"), ("-", None), ("", None), (None, ""), ("é", ""), ("2:a", "")]
    found = spark.createDataFrame(rows, "a string, b string").select("a", "b", merkle.leaf_digest("a", "b").alias("digest")).collect()
    assert {r.digest for r in found} == {leaf(*r) for r in rows} and len({r.digest for r in found}) == len(rows)


def test_an_empty_table_has_no_manifest(spark):
    assert proven(spark.createDataFrame([], SCHEMA)) == []
