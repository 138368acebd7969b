"""Merkle manifest of a dataset: one hash for all rows, and a proof for each of them.

The rows of every source form a tree of their own, and the sources' hashes form one
more above them.  A node's hash covers the hashes of up to three children.  A proof
is the hashes beside a row's path to the root: whoever has the root can check a
single row with it.  Proofs are collected by pointer jumping: every node knows the
hashes beside the way to an ancestor, and joining the table with itself doubles the
distance until the top is reached.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.storage import stored
from starmetrics.operators.surrogate_keys import with_surrogate_key

_WIDTH = 3
_STEPS = "array<struct<left: binary, right: binary>>"


def row_digest(*columns: str | F.Column) -> F.Column:
    """SHA-256 of a row: each value after its length in UTF-8 bytes, or a dash for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def folded(digest: str | F.Column, proof: str | F.Column) -> F.Column:
    """The root that a row's digest and its proof lead to."""
    text = lambda side: F.lower(F.hex(side))
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda h, step: F.sha2(F.concat(text(step["left"]), h, text(step["right"])), 256))


def proof_digest(proof: str | F.Column) -> F.Column:
    """SHA-256 of all hashes of a proof, from the row up and from left to right."""
    beside = F.transform(proof, lambda step: F.lower(F.concat(F.hex(step["left"]), F.hex(step["right"]))))
    return F.sha2(F.array_join(beside, ""), 256)


def _step(run: F.Column, at: F.Column) -> F.Column:
    """The hashes before and after one child of a run."""
    join = lambda hashes: F.unhex(F.array_join(hashes, ""))
    return F.struct(join(F.slice(run, F.lit(1), at)).alias("left"), join(F.slice(run, at + 2, F.lit(_WIDTH))).alias("right"))


def _with_paths(leaves: DataFrame) -> DataFrame:
    """Add ``top`` and ``path`` to leaves that have tree, position (from 0), width (leaves of the tree) and digest."""
    below, levels, widest = leaves.select("tree", "position", "width", "digest"), [], leaves.agg(F.max("width")).first()[0] or 1
    tops = [below.where("width = 1").select("tree", F.col("digest").alias("top"))]
    while widest > 1:
        runs = below.where("width > 1").groupBy(
            "tree", F.floor(F.col("position") / _WIDTH).alias("position"), F.ceil(F.col("width") / _WIDTH).alias("width")
        ).agg(F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"].alias("run"))
        below = stored(runs.select("*", F.sha2(F.array_join("run", ""), 256).alias("digest"),
                                   F.lit(len(levels) + 1).alias("level")))
        levels.append(below)
        tops.append(below.where("width = 1").select("tree", F.col("digest").alias("top")))
        widest = -(-widest // _WIDTH)
    topped = leaves.join(reduce(DataFrame.union, tops), "tree")
    if not levels:
        return topped.withColumn("path", F.array().cast(_STEPS))

    # The way from each inner node to an ancestor; nodes that no later round starts from or passes are left behind.
    ways = reduce(DataFrame.union, levels).select("tree", "level", "position", "run", F.posexplode("run").alias("at", "_")).where(
        "level > 1").select("tree", (F.col("level") - 1).alias("level"), (F.col("position") * _WIDTH + F.col("at")).alias("position"),
                            F.col("level").alias("upto"), F.array(_step(F.col("run"), F.col("at"))).cast(_STEPS).alias("path"))
    ways, distance = stored(ways), 1
    while distance < len(levels):
        turn = (F.col("level") - 1) % (2 * distance)
        further = ways.where(turn == distance).select(
            "tree", F.col("level").alias("upto"), F.col("position").alias("above"), F.col("upto").alias("end"),
            F.col("path").alias("rest"))
        near = ways.where(turn == 0).withColumn("above", F.floor(F.col("position") / _WIDTH ** distance))
        ways = stored(near.join(further, ["tree", "upto", "above"], "left").select(
            "tree", "level", "position", F.coalesce("end", "upto").alias("upto"),
            F.concat("path", F.coalesce("rest", F.array().cast(_STEPS))).alias("path")))
        distance *= 2
    parents = levels[0].select("tree", F.col("position").alias("above"), "run").join(
        ways.select("tree", F.col("position").alias("above"), F.col("path").alias("rest")), ["tree", "above"], "left")
    own = F.array(_step(F.col("run"), (F.col("position") % _WIDTH).cast("int"))).cast(_STEPS)
    path = F.when(F.col("run").isNull(), F.array().cast(_STEPS)).otherwise(
        F.concat(own, F.coalesce("rest", F.array().cast(_STEPS))))
    return topped.withColumn("above", F.floor(F.col("position") / _WIDTH)).join(parents, ["tree", "above"], "left").select(
        *topped.columns, path.alias("path"))


def with_proofs(rows: DataFrame) -> DataFrame:
    """Prove every row of ``rows``: doc_id, source, leaf (see ``row_digest``) and any further columns.

    Adds ``subroot`` (the hash of the row's source), ``root`` and ``proof``.  Rows
    are ordered by doc_id within their source, nulls first; rows with equal ids
    follow each other by their leaf, so the root does not depend on how the table
    is stored.  Sources are ordered by their bytes, null first.  A column with the
    name of an added one is replaced.  An empty table has no root.
    """
    kept = rows.select("source", "doc_id", "leaf", F.struct("*").alias("row"))
    ranked = stored(with_surrogate_key(kept, "rank", ["source", "doc_id", "leaf"], start=0))
    trees = stored(ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count("*").alias("width")))
    leaves = stored(_with_paths(ranked.alias("r").join(trees.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "tree", (F.col("rank") - F.col("tree")).alias("position"), "width", F.col("leaf").alias("digest"), "row")))

    sources = with_surrogate_key(leaves.groupBy("tree").agg(F.first("top").alias("digest")), "position", ["tree"], start=0)
    sources = stored(sources.select(F.lit(0).alias("tree"), "position", "digest", F.col("tree").alias("of"),
                                    F.lit(trees.count()).cast("bigint").alias("width")))
    above = _with_paths(sources).select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    added = ("subroot", "root", "proof")
    return leaves.join(above, "tree").select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in added],
        F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("proof"))


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every document.

    A leaf covers doc_id, source, lang, n_chars and text.  To check a row later,
    compare ``folded(row_digest(...), proof)`` with the root.
    """
    return with_proofs(docs.select("doc_id", "source", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf")))
