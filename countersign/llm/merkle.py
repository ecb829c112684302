"""A manifest of a dataset as Merkle trees: one over each group of rows, and one over the groups.

Rows are the leaves, in order.  Up to ``ARITY`` consecutive nodes form a run,
whose digest is their parent.  A row that changes later no longer leads to the
recorded root, and its siblings on the way there are enough to see that.

Every level is one equijoin: the first node of a run computes the positions of
its siblings by their offsets, meets them there, and emits the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countersign.llm.tables import few, in_order, stored

ARITY = 16
_BYTES = 32


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of some values as lowercase hex.

    Each value goes in as its length in bytes, a colon and its text; a null is
    ``-``.  So no two different rows hash the same bytes.
    """
    def framed(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(framed((F.col(v) if isinstance(v, str) else v).cast("string")) for v in values)), 256)


def _hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _runs(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """The runs of one level: ``tree``, ``at`` (among the tree's runs), ``size`` (the tree's nodes), ``members`` and their ``joined`` digests.

    ``nodes`` have ``tree``, ``at``, ``size``, ``digest`` and the ``carried`` columns.
    """
    siblings = F.sequence("at", F.least(F.col("at") + ARITY, F.col("size")) - 1)
    wanted = nodes.where(F.col("at") % ARITY == 0).select("tree", F.floor(F.col("at") / ARITY).alias("run"), F.explode(siblings).alias("at"))
    members = F.array_sort(F.collect_list(F.struct("at", "digest", *carried)))
    runs = wanted.join(nodes, ["tree", "at"]).groupBy("tree", F.col("run").alias("at"), "size").agg(members.alias("members"))
    return runs.withColumn("joined", F.unhex(F.array_join(F.transform("members", lambda m: F.hex(m["digest"])), "")))


def _grown(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, and the root of each tree (``tree``, ``digest``).

    A tree that is down to one node passes it on unchanged.
    """
    left, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while not levels or left > 1:
        levels.append(stored(_runs(nodes, carried), "tree-level"))
        parent = F.when(F.col("size") > 1, F.unhex(F.sha2(_hex("joined"), 256))).otherwise(F.col("joined"))
        nodes = levels[-1].select("tree", "at", F.ceil(F.col("size") / ARITY).alias("size"), parent.alias("digest"))
        left, carried = -(-left // ARITY), []
    return levels, nodes.select("tree", "digest")


def _descended(levels: list[DataFrame], roots: DataFrame, carried: list[str]) -> DataFrame:
    """The leaves with their ``path``, given the path of each root: from the leaf up, the siblings to the left and right.

    Other columns of ``roots`` come along.  The bytes of siblings are joined.
    """
    paths, passed = roots.withColumn("at", F.lit(0).cast("long")), [c for c in roots.columns if c not in ("tree", "path")]
    for level in reversed(levels):
        own = ["digest", *carried] if level is levels[0] else []
        nodes = level.join(paths, ["tree", "at"]).select("tree", "size", "joined", "path", *passed, F.explode("members").alias("member"))
        slot = (F.col("member.at") % ARITY).cast("int")
        step = F.struct(F.substr("joined", F.lit(1), slot * _BYTES).alias("left"),
                        F.substr("joined", (slot + 1) * _BYTES + 1, F.lit(ARITY * _BYTES)).alias("right"))
        path = F.when(F.col("size") > 1, F.concat(F.array(step), F.col("path"))).otherwise(F.col("path"))
        paths = nodes.select("tree", "member.at", path.alias("path"), *passed, *(f"member.{c}" for c in own))
    return paths


def prove(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Place every row in the manifest and check its present digest against the root.

    ``leaves`` have a ``group`` and a ``key`` column, the recorded digest
    ``leaf`` and the digest ``found`` now, both as :func:`leaf_digest` gives
    them.  Rows of a group ascend by key, nulls first; those with equal keys
    ascend by digest.  Groups ascend by name, null first.

    Returns ``key``, ``leaf``, ``subroot`` (of the group), ``root``,
    ``proof_sha256`` (of all siblings on the row's path, as hex), the
    ``folded_root`` to which ``found`` and these siblings lead, and whether it
    is the root (``verified``).  An empty table has no root and no rows.
    """
    rows = stored(leaves.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"),
                                F.unhex("leaf").alias("digest"), F.unhex("found").alias("found")), "leaf-digests")
    rows = in_order(rows, "group", "key", "digest")
    # A group may hold many rows, so they meet its first position and size by their part of the order.
    parts = stored(rows.groupBy("group", "part").agg(F.min("position").alias("first"), F.count("*").alias("n")), "group-parts")
    groups = parts.groupBy("group").agg(F.min("first").alias("tree"), F.sum("n").alias("size"))
    spans = stored(parts.alias("p").join(groups.alias("g"), F.col("p.group").eqNullSafe(F.col("g.group")))
                   .select(F.col("p.group").alias("of"), F.col("part").alias("in"), "tree", "size"), "group-spans")
    placed = rows.join(few(spans), F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    levels, subroots = _grown(placed.select("tree", (F.col("position") - F.col("tree")).alias("at"), "size", "digest", "key", "found"), ["key", "found"])

    # Trees are numbered by their first row, so their order is that of the groups.
    tops = in_order(stored(subroots, "subroots"), "tree")
    top_nodes = tops.select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("at"), F.lit(tops.count()).cast("long").alias("size"),
                            "digest", F.col("tree").alias("group_tree"))
    top_levels, roots = _grown(top_nodes, ["group_tree"])
    found = roots.first()
    root = F.lit(bytes(found["digest"]).hex() if found else None).cast("string")
    none = F.array().cast("array<struct<left:binary,right:binary>>")
    above = _descended(top_levels, roots.select("tree", none.alias("path")), ["group_tree"])
    above = stored(above.select(F.col("group_tree").alias("tree"), "path", F.col("digest").alias("subroot")), "group-paths")

    proofs = _descended(levels, above, ["key", "found"])
    text = F.transform("path", lambda s: F.struct(_hex(s["left"]).alias("left"), _hex(s["right"]).alias("right")))
    proofs = proofs.select("key", _hex("digest").alias("leaf"), _hex("subroot").alias("subroot"), _hex("found").alias("found"), text.alias("path"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("found"), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))
    proofs = proofs.select(F.col("key").alias(key), "leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
