"""Stores of a few rows that tests make up."""

from __future__ import annotations

from mercato.sources.schema import RAW_SCHEMAS
from mercato.sources.store import Store


def made_store(spark, **tables) -> Store:
    """A store of the given rows, each a dict of some columns; tables not given are empty."""
    return Store({name: spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])], schema)
                  for name, schema in RAW_SCHEMAS.items()})
