"""Fill-in-the-middle examples against plain string code."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from mercato.llm import fill_in_middle


def example(doc_id, text: str | None, pattern: str, seed: int, percent: int) -> tuple:
    """(doc_id, units, form, prefix length, middle length, output) by regular expression and slicing."""
    text = text or ""
    units = re.findall(pattern, text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    if d % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "pattern", "percent"), [("line", r"[^\n]*\n|[^\n]+", 100), ("word", r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+", 60)])
def test_examples_match_plain_code_and_read_back(spark, monkeypatch, unit, pattern, percent):
    monkeypatch.setattr(fill_in_middle, "CHUNK", 200)
    rng = random.Random(2)
    texts = [None, "", "\n", "\n\n\n", "no end", "a <P> mark\nhere", "<S", "é\n日本\n👍🏽", "line\n" * 3000]
    texts += ["".join(rng.choices(["é", "x ", "\n", "日本\t", "<", "S>", "\r\n"], k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(None, "a\nb\nc", "kept"), (8, "twice\n" * 5, "kept"), (8, "twice\n" * 5, "kept")]
    moved = fill_in_middle.move_middles(spark.createDataFrame(rows, "doc_id long, text string, form string"), unit, percent, seed=5)
    assert moved.columns == ["doc_id", "text", "units", "form", "prefix_chars", "middle_chars"]
    found = moved.withColumn("restored", fill_in_middle.restored_text()).collect()
    names = ["doc_id", "units", "form", "prefix_chars", "middle_chars", "text"]
    assert [tuple(row[name] for name in names) for row in found] == [example(doc_id, text, pattern, 5, percent) for doc_id, text, _ in rows]
    assert [row["restored"] for row in found] == [text or "" for _, text, _ in rows]
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_ranks_count_symbols():
    symbols = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = fill_in_middle.WaveletMatrix(symbols), np.arange(1001)
    for symbol in range(4):
        assert matrix.rank(symbol, places).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]


def test_empty_table(spark):
    assert fill_in_middle.middle_digests(spark.createDataFrame([], "doc_id long, text string"), 7).count() == 0
