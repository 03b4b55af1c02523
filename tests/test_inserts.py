"""Inserts are compared with a plain loop that inserts one row after another."""

from __future__ import annotations

import random
from mercato.operators.inserts import refused_holders


def test_first_holders_match_inserting_one_by_one(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, *range(60)]), rng.choice([None, *range(60)])) for i in range(150)]
    taken, refused = set(), set()
    for i, a, b in rows:
        own = {(name, value) for name, value in (("a", a), ("b", b)) if value is not None}
        if own & taken:
            refused.add(i)
        else:
            taken |= own
    values = [(i, name, str(value)) for i, a, b in rows for name, value in (("a", a), ("b", b)) if value is not None]
    found = [r.id for r in refused_holders(spark.createDataFrame(values, "id long, column string, value string")).collect()]
    assert len(found) == len(set(found)) and set(found) == refused
