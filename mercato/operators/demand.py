"""Demand forecasts per product and month, and what to order ahead of them.

Several methods forecast each month from the months before it: plain means of different lengths, and a mean whose weights fade with
age. Which one counts is decided month by month, by the errors that each would have made in the months just before. Each method is a
weighted sum over earlier months, so one pass over the monthly sales gives all of them for all months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import exprs as X
from mercato.operators.sales import paid_orders
from mercato.sources.store import Store

#: Months that a forecast looks back.
HISTORY = 12
#: Months whose errors choose the method.
JUDGED = 6
#: Part of its weight that a month keeps with each month of age, in the fading mean.
FADING = 0.8


def monthly_units(store: Store) -> DataFrame:
    """(product_id, month, units) sold in paid orders that are not cancelled or returned; lines of no or negative quantity don't count."""
    orders = paid_orders(store).where("order_status NOT IN ('Cancelled', 'Returned') AND created_at IS NOT NULL")
    dated = orders.select(F.col("id").alias("order_id"), F.trunc("created_at", "month").alias("month"))
    lines = store.items.where("quantity > 0").select("id", "order_id", "product_id", "quantity").join(dated, "order_id").dropDuplicates(["order_id", "id"])
    return lines.groupBy("product_id", "month").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))


def _methods(age: Column, units: Column) -> dict[str, Column]:
    """What a month's ``units`` add to each method's forecast for the month that comes ``age`` months later."""
    means = {f"mean_{months}": F.when(age <= months, units / F.lit(float(months))).otherwise(0.0) for months in (3, 6, HISTORY)}
    total = sum(FADING ** i for i in range(HISTORY))
    return means | {"fading": units * F.pow(F.lit(FADING), age - 1) / F.lit(total)}


def forecast_units(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(product_id, month, forecast, units) for each month from ``first`` to ``last`` and each product sold in it or in the year before.

    ``sales`` has (product_id, month, units). Only months before the forecast one are used, for the choice of the method as well.
    """
    target = F.explode(F.sequence(F.lit(0), F.lit(HISTORY)))
    spread = sales.select("product_id", "units", target.alias("age"), F.add_months("month", F.col("age")).alias("month"))
    judged_from = F.add_months(F.lit(first), -JUDGED)
    spread = spread.where(F.col("month").between(judged_from, F.lit(last)))
    past = F.col("age") > 0
    sums = {name: F.coalesce(F.sum(F.when(past, part)), F.lit(0.0)).alias(name) for name, part in _methods(F.col("age"), F.col("units")).items()}
    wide = spread.groupBy("product_id", "month").agg(*sums.values(), F.coalesce(F.sum(F.when(~past, F.col("units"))), F.lit(0)).alias("units"))
    # A handful of rows: each month's total error of each method, then the errors of the months before it.
    errors = wide.groupBy("month").agg(*[F.sum(F.abs(F.col(name) - F.col("units"))).alias(name) for name in sums])
    judges = F.explode(F.sequence(F.lit(1), F.lit(JUDGED)))
    totals = errors.withColumn("_ahead", judges).withColumn("month", F.add_months("month", F.col("_ahead"))).groupBy("month").agg(*[F.sum(name).alias(name) for name in sums])
    best = F.array_min(F.array(*[F.struct(F.col(name).alias("error"), F.lit(i).alias("method")) for i, name in enumerate(sums)]))["method"]
    chosen = totals.select("month", best.alias("_method"))
    method = F.coalesce("_method", F.lit(0))
    return (wide.where(F.col("month") >= F.lit(first)).join(F.broadcast(chosen), "month", "left")
            .select("product_id", "month", F.get(F.array(*sums), method).alias("forecast"), "units"))


def restock_plan(store: Store, order_month, months_back: int = 6) -> DataFrame:
    """Forecasts of every product for ``order_month`` and the ``months_back`` months before it, and how many units to order for it.

    Columns: product_id, month, forecast, units (those sold; null for ``order_month``), to_order (the forecast, rounded up, less the stock;
    null for other months). A product without sales in the year before a month has the forecast 0.
    """
    last = X.to_date_value(order_month).replace(day=1)
    start = last.year * 12 + last.month - 1 - months_back
    first = dt.date(start // 12, start % 12 + 1, 1)
    sales = monthly_units(store).where(F.col("month") < F.lit(last))
    months = F.explode(F.expr(f"sequence(DATE'{first}', DATE'{last}', INTERVAL 1 MONTH)"))
    plan = store.products.select(F.col("id").alias("product_id"), "stock", months.alias("month")).join(
        forecast_units(sales, first, last), ["product_id", "month"], "left")
    forecast, ahead = F.coalesce("forecast", F.lit(0.0)), F.col("month") == F.lit(last)
    # A sum of fractions may end just above the whole number that it stands for.
    needed = F.ceil(F.round(forecast, 6)) - F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0))
    return plan.select("product_id", "month", forecast.alias("forecast"), F.when(~ahead, F.coalesce("units", F.lit(0))).cast("bigint").alias("units"),
                       F.when(ahead, F.greatest(needed, F.lit(0))).cast("bigint").alias("to_order"))
