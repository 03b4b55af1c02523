"""Mixing document sources to target weights under a token budget.

Sources are leaves of a tree, for example domain, language, source. A node's budget is shared among its children
by weight. A child that has too few tokens gets all of them, and its shortage goes to its siblings. As no node gets
more than lies below it, only a shortage of a whole branch reaches that branch's own siblings.

A leaf with a budget of 2.3 times its tokens gives every document twice and then a prefix of a third, seeded order. The
prefix ends at a hash value per leaf, found from token sums by hash range, so no leaf is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

#: Documents of one hash range of a leaf, on average.
RANGE = 50_000
#: A leaf table of up to this many rows is broadcast.
BROADCAST_ROWS = 100_000


def word_count(text: str = "text") -> Column:
    """Number of words of a text, 0 for null and blank ones."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]++(?!\z)"))).cast("long")


def _share_among_siblings(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` over its children (``weight``, ``room``): in proportion, no child beyond its room."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(F.col("room") / F.col("weight"), name)
    before = F.coalesce(F.sum("room").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_on = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    full = nodes.withColumn("full", before + F.col("room") / F.col("weight") * weight_on <= F.col("budget"))
    used = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    part = (F.col("budget") - used) * F.col("weight") / open_weight
    return full.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.greatest(part, F.lit(0.0)))).drop("full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: Column, max_epochs: int) -> DataFrame:
    """Token budget of each leaf of ``leaves`` (the level columns and ``tokens``).

    ``weights`` gives a node's weight among its siblings by its path; the default is 1. Weights of 0 or less leave a branch out.
    """
    nodes = leaves.withColumn("room", F.col("tokens").cast("double") * max_epochs)
    root = nodes.agg(F.sum("room").alias("all"), F.sum("tokens").alias("tokens"))
    given = root.select(F.least(budget, F.col("all")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        weight = F.lit(1.0)
        for node, value in weights.items():
            if len(node) == depth:
                weight = F.when(F.array(*path) == F.array(*map(F.lit, node)), float(value)).otherwise(weight)
        level = nodes.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight).where("weight > 0 AND room > 0")
        level = level.crossJoin(F.broadcast(given)) if depth == 1 else level.join(given, levels[:depth - 1])
        given = _share_among_siblings(level, levels[:depth - 1], levels[depth - 1]).select(*path, "budget")
    return leaves.join(given, levels)


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float], share: float = 0.5,
                max_epochs: int = 1, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Rows of ``documents`` that the mix takes, with ``epochs``, the number of times each is taken.

    The total is ``share`` of all tokens (words by default), so far as the weighted sources have them with
    ``max_epochs`` repeats. ``levels`` names the tree's levels from the root; null counts as ``''``. Documents without tokens
    are left out. Rows with equal ids in one leaf share their place in the order and are taken together. A column named
    ``epochs`` is replaced.
    """
    names = [f"_level_{name}" for name in levels]
    place = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit(2 ** 62 - 1))
    keyed = documents.drop("epochs").withColumns({name: F.coalesce(of.cast("string"), F.lit("")) for name, of in zip(names, levels.values(), strict=True)})
    keyed = keyed.withColumn("_place", place)
    sizes = materialize(keyed.select(*names, "_place", (word_count() if tokens is None else tokens).alias("tokens")).where("tokens > 0"), "sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, names, weights, F.lit(float(total) * share), max_epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = materialize(plan.withColumn("whole", whole).withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
                       .withColumn("width", F.floor(F.lit(float(2 ** 62)) / F.ceil(F.col("n") / RANGE))).drop("tokens", "n"), "plan")

    small = plan.count() <= BROADCAST_ROWS
    leaf = lambda table: F.broadcast(table) if small else table
    ranged = sizes.join(leaf(plan), names).withColumn("range", F.floor(F.col("_place") / F.col("width")))
    sums = ranged.groupBy(*names, "range").agg(F.sum("tokens").alias("t"), F.first("rest").alias("rest"))
    upto = F.sum("t").over(Window.partitionBy(*names).orderBy("range"))
    last = sums.withColumn("before", upto - F.col("t")).where("before <= rest AND before + t > rest").select(*names, "range", "before")
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("_place"))
    inside = (ranged.join(leaf(last), [*names, "range"]).withColumn("taken", F.col("before") + running)
              .groupBy(*names).agg(F.max(F.when(F.col("taken") <= F.col("rest"), F.col("_place"))).alias("at"), F.min("_place").alias("first")))
    ends = plan.join(inside, names, "left").select(*names, "whole", F.coalesce("at", F.col("first") - 1, F.lit(-1)).alias("end"))
    taken = keyed.join(leaf(ends), names).withColumn("epochs", (F.col("whole") + (F.col("_place") <= F.col("end")).cast("int")).cast("int"))
    return taken.where((F.col("epochs") > 0) & F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*documents.drop("epochs").columns, "epochs")


def repeat_epochs(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``epochs`` say, with ``epoch`` from 0 in place of that count."""
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))).drop("epochs")
