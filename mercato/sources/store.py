"""Typed reads of the store tables and the ``Store`` value the operators take.

A ``Store`` is a set of named DataFrames, one per store table. It is immutable:
operators that change the store return a new ``Store`` (or new DataFrames) and
never edit their input. Tables are read with their declared schema; JSON text
columns stay text in the raw store and are decoded by ``decoded_products`` and
``decoded_users`` or when a typed snapshot is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import json as J
from mercato.sources.schema import ALL_SCHEMAS, STORE_TABLES


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table, read with its declared schema (never inferred)."""
    reader = spark.read.schema(ALL_SCHEMAS[name]).format(fmt)
    return reader.load(table_path(folder, name, fmt))


class Store(Mapping):
    """The ten store tables as DataFrames, by name."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "Store":
        """A new store with some tables swapped."""
        merged = dict(self._tables)
        merged.update(tables)
        return Store(merged)

    @property
    def users(self) -> DataFrame:
        return self._tables["store_users"]

    @property
    def products(self) -> DataFrame:
        return self._tables["store_products"]

    @property
    def orders(self) -> DataFrame:
        return self._tables["store_orders"]

    @property
    def items(self) -> DataFrame:
        return self._tables["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self._tables["payments"]

    @property
    def shipping(self) -> DataFrame:
        return self._tables["shipping_info"]

    @property
    def reviews(self) -> DataFrame:
        return self._tables["product_reviews"]

    @property
    def returns(self) -> DataFrame:
        return self._tables["return_requests"]

    @property
    def messages(self) -> DataFrame:
        return self._tables["contact_messages"]

    @property
    def subscribers(self) -> DataFrame:
        return self._tables["newsletter_subscribers"]


def read_store(spark: SparkSession, folder: str, fmt: str = "parquet",
               tables: Iterable[str] = STORE_TABLES) -> Store:
    """The raw store tables under ``folder`` (lazy; nothing is read until an action)."""
    return Store({name: read_table(spark, folder, name, fmt) for name in tables})


def decoded_products(products: DataFrame) -> DataFrame:
    """Products with ``images`` and ``sizes`` decoded to lists ([] when they do not decode)."""
    return products.withColumn("images", J.decode_images(F.col("images"))).withColumn(
        "sizes", J.decode_sizes(F.col("sizes")))


def decoded_users(users: DataFrame) -> DataFrame:
    """Accounts with ``avatar`` decoded to a struct (null when it does not decode)."""
    return users.withColumn("avatar", J.decode_avatar(F.col("avatar")))
