"""Inserting rows under the store's rules: defaults, constraints, references and unique values.

Rows come with ids of their own, those of the extract or file they were read from. Each accepted row gets a new id, its old one moved
above the ids that the store holds. References move by the same distance as the ids they name, so no table of old and new ids is needed,
and a repeated run gives the same ids.

A refused row blocks no value, so whether a row is accepted may depend on the rows before it. Rows that hold a value first are accepted
together, then those that share a value with them are refused, and only the rest goes on to another pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import exprs as X
from mercato.operators.integrity import table_rules
from mercato.session import materialize
from mercato.sources.schema import FOREIGN_KEYS, RAW_SCHEMAS, UNIQUE_COLUMNS
from mercato.sources.snapshot import run_concurrently
from mercato.sources.store import Store

#: Values that the store gives to columns left null.
DEFAULTS: dict[str, dict[str, object]] = {
    "store_users": {"role": "User", "is_verified": False},
    "store_products": {"discount_price": 0, "ratings": 0, "images": "[]", "sizes": "[]"},
    "store_orders": {"order_status": "Processing"},
    "return_requests": {"status": "Pending"},
    "contact_messages": {"is_read": False},
}
TIME_COLUMNS = ("created_at", "subscribed_at")
#: Tables by level: each refers to tables of earlier levels only.
LEVELS = (("store_users",), ("store_products", "store_orders"),
          ("order_items", "payments", "shipping_info", "product_reviews", "return_requests", "contact_messages", "newsletter_subscribers"))


def with_defaults(table: str, rows: DataFrame, as_of) -> DataFrame:
    """The rows in the table's schema; columns that are missing or null take their default, times the time of insertion."""
    columns = []
    for field in RAW_SCHEMAS[table]:
        value = F.col(field.name) if field.name in rows.columns else F.lit(None)
        default = X.ts_lit(as_of) if field.name in TIME_COLUMNS else F.lit(DEFAULTS.get(table, {}).get(field.name))
        columns.append(F.coalesce(value.cast(field.dataType), default.cast(field.dataType)).alias(field.name))
    return rows.select(*columns)


def _once(rows: DataFrame) -> DataFrame:
    """One row per id: copies count once, and of different rows with one id the smallest is taken."""
    return rows.groupBy("id").agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")


def id_shifts(store: Store, rows: Mapping[str, DataFrame]) -> dict[str, int]:
    """How far each table's new ids lie above those that its rows came with."""
    bounds = [rows[table].agg(F.lit(table).alias("table_name"), F.min("id").alias("least")).crossJoin(store[table].agg(F.max("id").alias("most")))
              for table in rows]
    return {r.table_name: max(r.most or 0, 0) + 1 - r.least if r.least is not None else 0 for r in reduce(DataFrame.union, bounds).collect()}


def refused_holders(values: DataFrame) -> DataFrame:
    """Ids of the rows that hold a value of an earlier accepted row; ``values`` has (id, column, value), smaller ids come first."""
    refused = []
    while True:
        first = values.groupBy("column", "value").agg(F.min("id").alias("first"))
        later = materialize(values.join(first, ["column", "value"]).where("id > first").select("id").distinct(), "later-holders")
        if later.isEmpty():
            return reduce(DataFrame.union, refused, later)
        taken = values.join(later, "id", "left_anti").select("column", "value")
        rest = values.join(later, "id", "left_semi")
        refused.append(materialize(rest.join(taken, ["column", "value"], "left_semi").select("id").distinct(), "refused"))
        values = materialize(rest.join(refused[-1], "id", "left_anti"), "undecided")


def _unique_values(table: str, rows: DataFrame) -> DataFrame | None:
    columns = [column for name, column in UNIQUE_COLUMNS if name == table]
    if not columns:
        return None
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return rows.select("id", F.explode(pairs).alias("v")).select("id", "v.*").where("value IS NOT NULL")


def insert_rows(store: Store, rows: Mapping[str, DataFrame], as_of) -> tuple[Store, DataFrame]:
    """(the store with the accepted rows, the outcome of each row) for rows given by table.

    References point to rows inserted together if the parent table is among ``rows``, else to stored rows. The outcome
    (table_name, source_id, outcome, new_id) names the first rule that a row fails: 'constraint' for a broken column rule,
    'no_parent' for a missing or refused parent, 'duplicate' for a unique value that a stored row or one with a smaller id
    holds; else 'ok'. Rows without an id are refused.
    """
    shifts = id_shifts(store, rows)
    judged: dict[str, DataFrame] = {}

    def judge(table: str) -> DataFrame:
        new = _once(with_defaults(table, rows[table], as_of))
        broken = reduce(Column.__or__, [F.coalesce(rule, F.lit(False)) for rule, _ in table_rules(table, as_of)])
        new = new.withColumn("_outcome", F.when(broken, "constraint"))
        for child, column, parent in FOREIGN_KEYS:
            if child == table:
                known = judged[parent].where("_outcome = 'ok'") if parent in rows else store[parent]
                known = known.select(F.col("id").alias(column), F.lit(True).alias("_known")).distinct()
                missing = F.col(column).isNotNull() & F.col("_known").isNull()
                new = new.join(known, column, "left").withColumn("_outcome", F.coalesce("_outcome", F.when(missing, "no_parent"))).drop("_known")
                new = new.withColumn(column, F.col(column) + F.lit(shifts.get(parent, 0)))
        new = materialize(new, f"judged-{table}")
        values = _unique_values(table, new.where("_outcome IS NULL"))
        if values is not None:
            stored = _unique_values(table, store[table]).select("column", "value")
            held = materialize(values.join(stored, ["column", "value"], "left_semi").select("id").distinct(), "held")
            refused = held.union(refused_holders(values.join(held, "id", "left_anti"))).withColumn("_refused", F.lit(True))
            new = new.join(refused, "id", "left").withColumn("_outcome", F.coalesce("_outcome", F.when(F.col("_refused"), "duplicate")))
        return materialize(new.withColumn("_outcome", F.coalesce("_outcome", F.lit("ok"))), f"inserted-{table}")

    for level in LEVELS:
        judged |= run_concurrently({table: (lambda table=table: judge(table)) for table in level if table in rows})
    new_id = {table: F.col("id") + F.lit(shifts[table]) for table in judged}
    added = {table: new.where("_outcome = 'ok'").withColumn("id", new_id[table]).select(*RAW_SCHEMAS[table].names) for table, new in judged.items()}
    report = [new.select(F.lit(table).alias("table_name"), F.col("id").alias("source_id"), F.col("_outcome").alias("outcome"),
                         F.when(F.col("_outcome") == "ok", new_id[table]).alias("new_id")) for table, new in judged.items()]
    return store.replace(**{table: store[table].unionByName(new) for table, new in added.items()}), reduce(DataFrame.union, report)
