"""The order log applied as it arrives, on Spark's keyed streaming state.

Events name an order by its id, by a payment intent or by a return request, and may name what earlier events opened. Two stateful steps follow
each other in one query:

1. Events that name a return request meet by that name. Its state is the order that it belongs to.
2. All events of an order meet there, in arrival order, and change its state (``mercato.streaming.order_state``).

An event brings along what the store's snapshot says of its name and its order, which holds until the state knows better. So only orders and returns
that events change take up state, which never expires. Each distinct event gives one row with its outcome and the order after it, written by
Spark's file sink, which with the checkpoint neither loses nor repeats rows. The new snapshot is derived from these rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, fields
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from mercato.functions import exprs as X
from mercato.functions import ids
from mercato.operators import lifecycle as L
from mercato.policy import DEFAULT_POLICY, Policy
from mercato.session import materialize
from mercato.sources.schema import REQUEST_SCHEMAS
from mercato.sources.store import Store
from mercato.streaming.order_state import STATE_SCHEMA, OrderState, apply_event

#: Keyed state needs this store.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
EVENT_COLUMNS = [c for c in REQUEST_SCHEMAS["order_log"].names if c != "ts"]
EVENT_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REQUEST_SCHEMAS["order_log"] if f.name != "ts") + ", micros long"
RESULT_SCHEMA = EVENT_SCHEMA + ", matched_order long, outcome string, move string, " + ", ".join(f"after_{field}" for field in STATE_SCHEMA.split(", "))

#: Consecutive orders or returns that share a call of a stateful step, since each call has a cost of its own.
GROUPED = 100
_EPOCH = "1970-01-01 00:00:00"


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", X.ts_lit(_EPOCH), ts)


def _time(micros: str) -> Column:
    seconds = (F.col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return X.ts_lit(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _told_order(tran_id: str) -> Column:
    """The order that a transaction id tells: its own number, or the one in ``cod_<order>`` and ``tran_<order>_<millis>``."""
    return F.regexp_extract(tran_id, r"\A(?:(?:cod_|tran_)?([0-9]{1,18})(?:_[0-9]+)?)\z", 1).try_cast("long")


class NamedOrders(StatefulProcessor):
    """Completes ``named_order``, the order whose return request an event names. A new return request belongs to the order that first asks for it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.holders = handle.getMapState("holders", "return_id long", "order_id long")

    def handleInputRows(self, key, rows: Iterator[Row], timers) -> Iterator[Row]:
        for return_id, events in groupby(sorted(rows, key=lambda e: (e["return_id"], e["seq"])), key=lambda e: e["return_id"]):
            held = self.holders.getValue((return_id,))
            for event in events:
                holder = event["named_order"] if held is None else held[0]
                if holder is None and event["kind"] == "return_request" and event["order_id"] is not None:
                    holder = event["order_id"]
                    held = (holder,)
                    self.holders.updateValue((return_id,), held)
                yield Row(**{c: event[c] for c in [*EVENT_COLUMNS, "micros"]}, named_order=holder)


class OrderEvents(StatefulProcessor):
    """Applies the events of some orders to their states, or to the orders ``first`` of the snapshot."""

    def __init__(self, policy: Policy):
        self.policy = policy

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.orders = handle.getMapState("orders", "order_key long", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[Row], timers) -> Iterator[Row]:
        for order_key, events in groupby(sorted(rows, key=lambda e: (e["order_key"], e["seq"])), key=lambda e: e["order_key"]):
            yield from self._apply(order_key, list(events))

    def _apply(self, order_key: int, events: list[Row]) -> Iterator[Row]:
        held = self.orders.getValue((order_key,))
        order = OrderState(**(events[0]["first"] or {})) if held is None else OrderState(*held)
        before = astuple(order)
        for event in events:
            outcome, move, named = apply_event(order_key, order, event, self.policy)
            after = order if named else OrderState()
            yield Row(**{c: event[c] for c in [*EVENT_COLUMNS, "micros"]}, matched_order=order_key if named else None, outcome=outcome, move=move,
                      **{f"after_{field.name}": getattr(after, field.name) for field in fields(OrderState)})
        if astuple(order) != before:
            self.orders.updateValue((order_key,), astuple(order))


def _first_names(store: Store) -> DataFrame:
    """(name, named_order) of the snapshot's return requests, and of intents that don't tell their order."""
    returns = store.returns.select(F.concat(F.lit("return:"), F.col("id")).alias("name"), "order_id")
    told = F.coalesce(_told_order("payment_intent_id") == F.col("order_id"), F.lit(False))
    intents = store.payments.where(F.col("payment_intent_id").isNotNull() & ~told).select(F.concat(F.lit("intent:"), "payment_intent_id").alias("name"), "order_id")
    return returns.union(intents).groupBy("name").agg(F.min("order_id").alias("named_order"))


def _first_states(store: Store) -> DataFrame:
    """(order_key, first: the fields of ``OrderState``) of the snapshot's orders, with their payments and return requests."""
    orders = store.orders.select(F.col("id").alias("order_key"), F.lit(True).alias("known"), "order_status", _micros(F.col("paid_at")).alias("paid_at"),
                                 _micros(F.col("created_at")).alias("created_at"), "buyer_id")
    payment = F.min_by(F.struct("payment_status", "payment_type", "payment_intent_id"), "id").alias("p")
    payments = store.payments.groupBy(F.col("order_id").alias("order_key")).agg(payment).select("order_key", "p.*")
    wanted = F.struct(F.col("id").alias("return_id"), F.col("status").alias("return_status"), "admin_note", _micros(F.col("resolved_at")).alias("resolved_at"))
    returns = store.returns.groupBy(F.col("order_id").alias("order_key")).agg(F.min_by(wanted, "id").alias("r")).select("order_key", "r.*")
    joined = orders.join(payments, "order_key", "full").join(returns, "order_key", "full").where("order_key IS NOT NULL")
    state = F.struct(*[field.name for field in fields(OrderState)])
    return joined.withColumn("known", F.coalesce("known", F.lit(False))).select("order_key", state.alias("first"))


def as_order_log(events: DataFrame) -> DataFrame:
    """Gateway callbacks and store actions as rows of the order log; the returns that they open get ids from their seq."""
    opened = F.when(F.col("kind") == "return_request", ids.request_id(F.col("seq"))).otherwise(F.col("return_id"))
    return events.withColumns({"return_id": opened, "amount": F.lit(None).cast("decimal(10,2)")}).select(REQUEST_SCHEMAS["order_log"].names)


def apply_log(spark: SparkSession, events: DataFrame, store: Store, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply all of the streamed ``events`` available now and return the results of this and all earlier runs in ``folder``.

    ``events`` has the columns of the order log. Rows with the same seq are copies. A later run continues where the last one stopped, from its checkpoint.
    An order gets its events of one batch together, so these should fit in a task.
    """
    spark.conf.set(*STATE_STORE)
    own = F.col("seq") * -1 - 1
    returns = F.coalesce(F.col("kind").isin("return_request", "return_approve", "return_reject") & F.col("return_id").isNotNull(), F.lit(False))
    name = (F.when(returns, F.concat(F.lit("return:"), F.col("return_id")))
            .when(F.col("kind").isin(*L.PAYMENT_KINDS) & F.col("tran_id").isNotNull(), F.concat(F.lit("intent:"), "tran_id")))
    timed = events.withColumn("micros", _micros(F.col("ts"))).withColumn("name", name)
    known = timed.join(materialize(_first_names(store), "names"), "name", "left").select(*EVENT_COLUMNS, "micros", "named_order")
    # Only return requests get new names. Copies of an event get the same name, so they can be dropped later.
    asked = known.where(returns).withColumn("group", F.expr(f"return_id DIV {GROUPED}")).groupBy("group").transformWithState(
        NamedOrders(), EVENT_SCHEMA + ", named_order long", "Append", "None")
    named = known.where(~returns).unionByName(asked).dropDuplicates(["seq"])
    order = (F.when(F.col("kind").isin("initiate", "set_status", "return_request"), F.col("order_id"))
             .when(F.col("kind").isin(*L.PAYMENT_KINDS), F.coalesce("named_order", _told_order("tran_id")))
             .when(F.col("kind").isin("return_approve", "return_reject"), F.col("named_order")))
    # An event that names no order is alone with a number that no order has.
    keyed = named.withColumn("order_key", F.coalesce(order, own)).join(materialize(_first_states(store), "states"), "order_key", "left")
    results = keyed.withColumn("group", F.expr(f"order_key DIV {GROUPED}")).groupBy("group").transformWithState(OrderEvents(policy), RESULT_SCHEMA, "Append", "None")
    query = (results.writeStream.format("parquet").option("path", f"{folder}/events").option("checkpointLocation", f"{folder}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{folder}/events")


def _last_states(results: DataFrame) -> DataFrame:
    state = F.struct(*[F.col(f"after_{field.name}").alias(field.name) for field in fields(OrderState)])
    last = results.where("matched_order IS NOT NULL").groupBy(F.col("matched_order").alias("order_id")).agg(F.max_by(state, "seq").alias("s"))
    return last.select("order_id", "s.*").withColumns({"paid_at": _time("paid_at"), "resolved_at": _time("resolved_at")})


def final_states(results: DataFrame) -> DataFrame:
    """Each existing order that an event named, after its last event."""
    return _last_states(results).where("known").select("order_id", "order_status", "payment_status", "paid_at", "return_status")


def next_store(store: Store, results: DataFrame) -> Store:
    """The snapshot after all events: orders, payments and returns with their new states, those opened included, and the stock moved once per event."""
    accepted = results.where("outcome = 'ok'").withColumn("ts", _time("micros"))
    payments = accepted.where("kind = 'initiate'").select(
        ids.request_id(F.col("seq")).alias("id"), "order_id", F.lit("Online").alias("payment_type"), F.lit("Pending").alias("payment_status"),
        F.col("after_payment_intent_id").alias("payment_intent_id"), F.col("ts").alias("created_at"))
    returns = accepted.where("kind = 'return_request'").select(
        F.col("return_id").alias("id"), "order_id", "buyer_id", "reason", F.nullif("description", F.lit("")).alias("description"), F.lit("Pending").alias("status"),
        F.lit(None).cast("string").alias("admin_note"), F.col("ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("resolved_at"))
    grown = store.replace(payments=store.payments.unionByName(payments))
    movements = L.stock_movements(store, accepted.where("move IS NOT NULL").select(F.col("matched_order").alias("order_id"), "seq", "ts", "move"))
    arrival = [F.col("seq"), F.col("line_id")]
    stocked = L.final_stock(store.products, L.stock_ledger(store.products, movements, arrival), arrival)
    return L.next_snapshot(grown, L.Replay(results, _last_states(results), movements, returns)).replace(store_products=stocked)


def outcomes(results: DataFrame) -> DataFrame:
    """One row per event: its outcome, the order that it names, and that order, its payment and the named return after it."""
    own = F.col("kind").isin("initiate", "set_status", "return_request")
    named = F.when(F.col("after_return_id") == F.col("return_id"), F.col("after_return_status"))
    return results.select("seq", F.when(own, F.col("order_id")).otherwise(F.col("matched_order")).alias("order_id"), "outcome",
                          F.col("after_order_status").alias("order_status"), F.col("after_payment_status").alias("payment_status"), named.alias("return_status"))
