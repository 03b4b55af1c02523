"""Merkle proofs against a plain tree built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from mercato.llm import manifest


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of nodes, and what stands left and right of each one's way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        nodes, below = [joined(*nodes[run[0]:run[-1] + 1]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: one group of many levels, groups of one and of nine rows, null groups and ids, and repeated rows."""
    sizes = {"en": 700, "é": 9, "z": 1, None: 3}
    found = [(i, group, f"text {i}") for group, size in sizes.items() for i in range(size)]
    found += [(None, "en", None), (5, "en", "text 5"), *[(7, "é", "same")] * 20]
    random.Random(4).shuffle(found)
    return found


def test_proofs_match_a_plain_tree(spark, rows):
    text = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row: joined(*map(text, row))
    groups = sorted({group for _, group, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in groups}
    grown = {g: grow([leaf(r) for r in of]) for g, of in ordered.items()}
    root, above = grow([grown[g][0] for g in groups])
    expected = [(*row, leaf(row), grown[g][0], root, [*path, *top]) for g, top in zip(groups, above, strict=True) for row, path in zip(ordered[g], grown[g][1], strict=True)]

    table = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    table = table.withColumn("leaf", manifest.row_digest("id", "lang", "text"))
    changed = F.when(F.col("id") % 5 == 0, F.lit("other")).otherwise(F.col("text"))
    built = manifest.build_manifest(table.withColumn("received", manifest.row_digest("id", "lang", changed)), "lang", ["id"], "leaf")
    found = manifest.verify_rows(built, "received").collect()
    assert built.root == root
    got = [(r["id"], r["lang"], r["text"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all(r["verified"] == (r["id"] is None or r["id"] % 5 > 0) for r in found)

    some = manifest.prove(built, built.groups.leaves.where("id = 3")).collect()
    assert sorted((r["lang"], r["subroot"]) for r in some) == [("en", grown["en"][0]), ("é", grown["é"][0])]


def test_one_row_is_its_own_root_and_an_empty_table_has_none(spark):
    table = spark.createDataFrame([(1, "a")], "id long, lang string").withColumn("digest", manifest.row_digest("id", "lang"))
    built = manifest.build_manifest(table, "lang", ["id"])
    assert [(r["digest"], r["root"], r["proof"]) for r in manifest.prove(built).collect()] == [(joined("1:11:a"), built.root, [])]
    empty = manifest.build_manifest(table.where("false"), "lang", ["id"])
    assert empty.root is None and manifest.prove(empty).count() == 0
