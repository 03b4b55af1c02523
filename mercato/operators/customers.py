"""People behind accounts, and how long they stay customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import exprs as X
from mercato.functions.graph import connected_components
from mercato.operators.sales import paid_orders
from mercato.session import materialize
from mercato.sources.store import Store

PHONE_DIGITS = 11


def phone_key(phone: Column) -> Column:
    """The last ``PHONE_DIGITS`` ASCII digits of a phone number, so that country codes and signs don't matter; null if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def email_key(email: Column) -> Column:
    """An address in lower case without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(X.unicode_trim(email)), F.lit(""))


def contact_keys(store: Store) -> DataFrame:
    """Distinct (user_id, contact) of each account's address, its phone and the phones that its orders were shipped to."""
    own = store.users.select(F.col("id").alias("user_id"), F.explode(F.array(
        F.concat(F.lit("email:"), email_key(F.col("email"))), F.concat(F.lit("phone:"), phone_key(F.col("phone"))))).alias("contact"))
    orders = store.orders.select(F.col("id").alias("order_id"), F.col("buyer_id").alias("user_id"))
    known = store.users.select(F.col("id").alias("user_id"))
    shipped = store.shipping.select("order_id", F.concat(F.lit("phone:"), phone_key(F.col("phone"))).alias("contact")).where("contact IS NOT NULL")
    shipped = shipped.join(orders, "order_id").select("user_id", "contact").distinct().join(known, "user_id", "left_semi")
    return own.where("contact IS NOT NULL").union(shipped).distinct()


def resolve_customers(store: Store) -> DataFrame:
    """(user_id, person_id, accounts) of every account: the smallest account of its person, and how many the person has.

    Accounts that share a contact are linked to the smallest of them, so a contact that very many share gives one link each. Accounts that
    links connect, however many lie between them, are one person.
    """
    keys = materialize(contact_keys(store), "contacts")
    firsts = keys.groupBy("contact").agg(F.min("user_id").alias("b"), F.max("user_id").alias("_last")).where("b < _last").drop("_last")
    links = keys.join(firsts, "contact").select(F.col("user_id").alias("a"), "b").where("a <> b").distinct()
    people = connected_components(materialize(links, "links")).withColumnRenamed("node", "user_id")
    accounts = store.users.select(F.col("id").alias("user_id")).join(people, "user_id", "left").select("user_id", F.coalesce("component", "user_id").alias("person_id"))
    accounts = materialize(accounts, "people")
    return accounts.join(accounts.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select("user_id", "person_id", "accounts")


def cohort_retention(store: Store) -> DataFrame:
    """Buyers by the month of their first paid order, and what they bought in that month and in later ones.

    Columns: cohort_month, months_since, cohort_size, buyers, orders, revenue. Orders are summed per buyer and month first, so a buyer has one
    row a month from there on.
    """
    month = F.trunc("created_at", "month")
    monthly = paid_orders(store).where("created_at IS NOT NULL").groupBy("buyer_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("buyer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    grid = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").cast(T.DecimalType(20, 2)).alias("revenue"))
    # One row for each pair of months. All buyers of a cohort bought in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return grid.withColumn("cohort_size", size).select("cohort_month", "months_since", "cohort_size", "buyers", "orders", "revenue")


# DuckDB SQL stating the same result over the raw tables.
COHORT_RETENTION_SQL = """
WITH paid AS (SELECT buyer_id, CAST(date_trunc('month', created_at) AS DATE) AS month, total_price FROM store_orders
              WHERE created_at IS NOT NULL AND id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid')),
firsts AS (SELECT buyer_id, MIN(month) AS cohort_month FROM paid GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_size, COUNT(DISTINCT buyer_id) AS buyers,
       COUNT(*) AS orders, CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM paid JOIN firsts USING (buyer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""
