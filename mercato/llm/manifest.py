"""A Merkle manifest of a table: one digest for all of its rows, and short proofs that a row belongs to it.

Rows of a group (a language, for example) are the leaves of its tree, in order. Every ``ARITY`` neighbours, the last ones of a level may be
fewer, become the digest of their digests, until one is left. The groups' roots are in turn the leaves of the tree above.

The manifest stores content-addressed records: a node's digest and those of its children. Requested leaves descend from the root by the
digits of their rank in base ``ARITY`` and collect the children that they pass by. Requests with the same digits so far descend as one, so
the upper levels cost little and no record is asked for by many rows. The collected segments, last one first, are the proof.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

ARITY = 8

SEGMENTS = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256, in hex, of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value as text."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's neighbours to the root's children, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


@dataclass
class Tree:
    """Trees with their leaves (tree, rank, n, digest and other columns) and the records (digest, children) of each level above them.

    ``n`` is the number of nodes of a tree's level; ``roots`` has (tree, digest, height).
    """

    leaves: DataFrame
    levels: list[DataFrame]
    roots: DataFrame


@dataclass
class Manifest:
    """The groups' trees, the tree of their roots, and the digest of all; null for an empty table."""

    groups: Tree
    top: Tree
    root: str | None


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their rank from 0 in their ``tree``, and ``n``, the number of its rows.

    Rows are sorted by range, so a tree may span many tasks; the first rank of each tree and task comes from counts.
    """
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal rows are told apart by their place in the input, so that many of them don't end in one task.
    keys = [F.col("tree"), *order, F.col("_source")]
    placed = rows.withColumn("_source", F.monotonically_increasing_id()).repartitionByRange(spread, *keys).sortWithinPartitions(*keys).drop("_source")
    placed = materialize(placed.withColumn("_at", F.monotonically_increasing_id()), "leaves").withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy("tree", "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = materialize(runs.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("n")), "runs")
    return placed.join(runs, ["tree", "_task"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _above(column: str) -> Column:
    return F.floor(F.col(column) / ARITY)


def _grow(leaves: DataFrame) -> Tree:
    """Build all trees level by level. A level has an eighth of the nodes of the one below."""
    nodes, levels = leaves.select("tree", "rank", "n", "digest"), []
    roots = nodes.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda child: child["digest"])
        nodes = nodes.where("n > 1").groupBy("tree", _above("rank").alias("rank"), F.ceil(F.col("n") / ARITY).alias("n")).agg(children.alias("children"))
        nodes = materialize(nodes.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "nodes")
        levels.append(nodes.select("digest", "children"))
        roots = roots.union(nodes.where("n = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        most = -(-most // ARITY)
    return Tree(leaves, levels, roots)


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> Manifest:
    """The manifest of ``rows``, whose ``digest`` column holds each row's own digest.

    A group's rows go by the columns of ``order``, nulls first, then by digest. Groups go by their name's UTF-8 bytes, null first.
    Other columns are kept with the leaves, but for those named tree, rank, n and digest.
    """
    named = rows.withColumn("_digest", F.col(digest)).withColumn("_tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    keys = [F.col(f"_order{i}").asc_nulls_first() for i in range(len(order))]
    named = named.withColumns({f"_order{i}": F.col(name) for i, name in enumerate(order)}).drop("tree", "rank", "n", "digest")
    leaves = _ranked(named.withColumnsRenamed({"_digest": "digest", "_tree": "tree"}), [*keys, F.col("digest")]).drop(*[f"_order{i}" for i in range(len(order))])
    groups = _grow(leaves)
    above = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.col("height").alias("below"))
    top = _grow(_ranked(above, [F.col("group")]))
    root = top.roots.first()
    return Manifest(groups, top, root and root["digest"])


def _descend(tree: Tree, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, rank, n and other columns) with ``path``, the segments from the root down, and the columns of their start.

    ``starts`` has (tree, digest, height, path) of each root and any further columns.
    """
    carried = [c for c in starts.columns if c not in ("tree", "height")]
    wanted = {1: materialize(requests.where("n > 1").select("tree", _above("rank").alias("rank")).distinct(), "requests")} if tree.levels else {}
    for level in range(2, len(tree.levels) + 1):
        wanted[level] = wanted[1].select("tree", F.floor(F.col("rank") / ARITY ** (level - 1)).alias("rank")).distinct()

    def step(asked: DataFrame, above: DataFrame, level: int) -> DataFrame:
        """One digit further: ``asked`` nodes are children of those ``above``, whose records name them."""
        # Equal nodes have one record.
        records = tree.levels[level].groupBy("digest").agg(F.first("children").alias("children"))
        parents = above.join(records, "digest").withColumnRenamed("rank", "_parent").drop("digest")
        digit = (F.col("rank") % ARITY).cast("int")
        joined = asked.withColumn("_parent", _above("rank")).join(parents, ["tree", "_parent"])
        beside = F.struct(F.array_join(F.slice("children", 1, digit), "").alias("left"), F.array_join(F.slice("children", digit + 2, ARITY), "").alias("right"))
        return joined.withColumn("path", F.concat("path", F.array(beside))).withColumn("digest", F.get("children", digit)).drop("children", "_parent")

    at = lambda height: starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("rank"), *carried)
    reached = at(len(tree.levels))
    for level in range(len(tree.levels) - 1, 0, -1):
        reached = step(wanted[level], reached, level).select(reached.columns).union(at(level))
    lone = requests.where("n = 1").drop("digest").join(at(0).drop("rank"), "tree")
    if not tree.levels:
        return lone
    return step(requests.where("n > 1").drop("digest"), reached, 0).unionByName(lone)


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Leaves with ``digest``, ``subroot`` (their group's root), ``root`` and ``proof``, the digests beside their way to the root.

    ``requests`` are rows of ``manifest.groups.leaves``; the default is all of them. The proof goes from the leaf up.
    """
    nothing = F.array().cast(SEGMENTS)
    start = manifest.top.roots.withColumn("path", nothing)
    subroots = _descend(manifest.top, start, manifest.top.leaves)
    subroots = materialize(subroots.select(F.col("group").alias("tree"), "digest", F.col("below").alias("height"), "path", F.col("digest").alias("subroot")), "subroots")
    proved = _descend(manifest.groups, subroots, manifest.groups.leaves if requests is None else requests)
    return proved.withColumn("root", F.lit(manifest.root)).withColumn("proof", F.reverse("path")).drop("tree", "rank", "n", "path")


def verify_rows(manifest: Manifest, received: str, requests: DataFrame | None = None) -> DataFrame:
    """``prove`` with ``folded_root``, where the digest in column ``received`` leads, and ``verified``, whether that is the manifest's root.

    A row that was changed since the manifest was built leads elsewhere.
    """
    proved = prove(manifest, requests).withColumn("folded_root", fold_proof(F.col(received), F.col("proof")))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
