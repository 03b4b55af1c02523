"""Products bought together.

Orders are split into blocks of products, and every pair of an order's blocks is one join key, so an order with very many products is shared
out over tasks. Pairs are counted in the map tasks first, and each task keeps a product's best companions before they are gathered,
so neither the pairs nor the companions of a best seller meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.sales import selling_lines
from mercato.sources.store import Store

#: Products of one order that one task pairs with as many others.
BLOCK = 200


def baskets(store: Store) -> DataFrame:
    """Distinct (order_id, product_id) of paid orders that are not cancelled or returned, for products of the catalog."""
    known = store.products.select(F.col("id").alias("product_id"))
    return selling_lines(store).select("order_id", "product_id").distinct().join(known, "product_id", "left_semi")


def pair_counts(held: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, b, n): in how many orders of ``held`` (order_id, product_id; distinct) products a < b occur together."""
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    sized = held.join(sizes, "order_id").withColumn("_blocks", F.ceil(F.col("_size") / block))
    sized = sized.withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))
    left = sized.select("order_id", F.col("product_id").alias("a"), F.col("_own").alias("_row"), others.alias("_column"))
    right = sized.select("order_id", F.col("product_id").alias("b"), F.col("_own").alias("_column"), others.alias("_row"))
    return left.join(right, ["order_id", "_row", "_column"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def also_bought(store: Store, companions: int = 8, block: int = BLOCK) -> DataFrame:
    """Each product's companions, those in most orders with it first, then by id: product_id, rank, companion_id, orders_together."""
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"))))
    pairs = pair_counts(baskets(store), block).select(both.alias("p"), F.col("n").alias("orders_together")).select("p.*", "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    return ranked.select("product_id", "rank", "companion_id", "orders_together")


# DuckDB SQL stating the same result over the raw tables.
ALSO_BOUGHT_SQL = """
WITH held AS (
  SELECT DISTINCT i.order_id, i.product_id
  FROM order_items i JOIN store_orders o ON o.id = i.order_id JOIN store_products p ON p.id = i.product_id
  WHERE o.order_status NOT IN ('Cancelled', 'Returned')
    AND o.id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid')),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INT) AS rank,
       companion_id, orders_together
FROM pairs QUALIFY rank <= 8
"""
