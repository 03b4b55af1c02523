"""Checkout as a continuous job over a stream of carts.

Spark's keyed state remembers the first submission of each cart_id, so a later one is a duplicate in any batch. Each micro-batch is validated, priced and
placed against the catalog snapshot read at start, and its tables are written into folders named by the batch, which a repeated batch
overwrites. Order ids derive from each cart's seq, so a repeated batch creates the same ids.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from mercato.operators import checkout as K
from mercato.sources.schema import RAW_SCHEMAS, REQUEST_SCHEMAS
from mercato.streaming.orders import GROUPED, STATE_STORE

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("cart_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("order_id", T.LongType()),
    *[T.StructField(c, T.DecimalType(20, 2)) for c in ("subtotal", "tax_price", "shipping_price", "total_price")]])
MARKED_SCHEMA = T.StructType([*REQUEST_SCHEMAS["carts"], T.StructField("_duplicate", T.BooleanType())])
MarkedCart = Row(*MARKED_SCHEMA.names)
TABLES = ("outcomes", "store_orders", "order_items", "shipping_info", "payments")


class FirstSubmissions(StatefulProcessor):
    """Marks every submission of a cart_id after its first. A call handles up to ``GROUPED`` consecutive cart_ids, whose seen ones are one value."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "cart_ids array<long>")

    def handleInputRows(self, key, rows: Iterator[Row], timers) -> Iterator[Row]:
        seen = set(self.seen.get()[0]) if self.seen.exists() else set()
        before = len(seen)
        for cart in sorted(rows, key=lambda c: c["seq"]):
            # The group, which comes last, makes way for the mark.
            yield MarkedCart(*cart[:-1], cart["cart_id"] in seen)
            seen.add(cart["cart_id"])
        if len(seen) > before:
            self.seen.update((list(seen),))


def place_arriving(spark: SparkSession, carts: DataFrame, products: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Place all streamed ``carts`` available now and return the tables of this and all earlier runs in ``folder``, by name.

    A later run continues where the last one stopped, from its checkpoint.
    """
    spark.conf.set(*STATE_STORE)
    columns = REQUEST_SCHEMAS["carts"].names
    marked = carts.select(*columns, F.expr(f"cart_id DIV {GROUPED}").alias("group")).groupBy("group").transformWithState(
        FirstSubmissions(), MARKED_SCHEMA, "Append", "None")

    def place(batch: DataFrame, batch_id: int) -> None:
        write = lambda df, table: df.write.mode("overwrite").parquet(f"{folder}/{table}/batch={batch_id}")
        # Written first, so that the keyed state is read once.
        write(batch, "carts")
        placed = K.place_marked(spark.read.parquet(f"{folder}/carts/batch={batch_id}"), products)
        for table, rows in zip(TABLES, (placed.outcomes, placed.orders, placed.lines, placed.shipping, placed.payments), strict=True):
            write(rows, table)

    query = marked.writeStream.foreachBatch(place).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    schemas = {"outcomes": OUTCOME_SCHEMA, **RAW_SCHEMAS}
    return {table: spark.read.parquet(f"{folder}/{table}").select(schemas[table].names) for table in TABLES}
