"""Fill-in-the-middle examples: a text's middle moves to its end, behind marks, so that a model learns to fill gaps.

Texts are cut between lines or words, at two places that a hash of the document's id draws. The places are found on the UTF-8 bytes of a whole
Arrow batch at once. Each byte has a class, and a wavelet matrix over the classes tells how many bytes of one class stand before a place.
Sums of such ranks count the units, and the characters, before any place; bisection on them finds the place after a given number of units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of bytes. Only the first byte of a character counts as one; the others are CONTINUED.
OTHER, CONTINUED, BLANK, LINE_END = range(4)
#: Classes whose bytes end a unit. What follows the last of them is a unit, too.
UNITS = {"line": [LINE_END], "word": [BLANK, LINE_END]}
#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes of the texts that are cut at a time. A longer text is taken alone.
CHUNK = 8_000_000


def _classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[0x80:0xC0] = CONTINUED
    table[[*b" \t\v\f\r"]] = BLANK
    table[ord("\n")] = LINE_END
    return table


_CLASS = _classes()


class BitRanks:
    """Number of set bits before any place, from counts for each word of 64 bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 + 1, "<u8")
        packed.view(np.uint8)[:(len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])

    def __call__(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks of symbols from 0 to 3. Each level holds one bit of all symbols, ordered by the bits above it."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), len(ones) - np.count_nonzero(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``places``."""
        ends, start = places, np.zeros(1, np.int64)
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                ends, start = zeros + ones(ends), zeros + ones(start)
            else:
                ends, start = ends - ones(ends), start - ones(start)
        return ends - start


def cut_places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, draws: list[np.ndarray], unit: str) -> tuple[np.ndarray, ...]:
    """(units, first cut, second cut, characters before the first, characters between them) of texts in a buffer of UTF-8 bytes.

    With n units, each of the two ``draws`` picks one of the n + 1 places between them; the first cut is the one that comes first.
    """
    matrix = WaveletMatrix(_CLASS[data])
    units = lambda places: sum(matrix.rank(symbol, places) for symbol in UNITS[unit])
    characters = lambda places: places - matrix.rank(CONTINUED, places)
    before = units(starts)
    whole = units(ends) - before
    # A last unit without an end of its own counts, too.
    open_end = (ends > starts) & (units(ends) == units(np.maximum(ends - 1, starts)))
    count = whole + open_end
    cuts = []
    for wanted in np.sort([draw % (count + 1) for draw in draws], axis=0):
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = units(middle) - before >= wanted
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        cuts.append(low)
    first, second = cuts
    return count, first, second, characters(first) - characters(starts), characters(second) - characters(first)


def _chunks(starts: np.ndarray, ends: np.ndarray) -> Iterator[slice]:
    """Runs of texts that have about ``CHUNK`` bytes together."""
    at = 0
    while at < len(starts):
        upto = max(int(np.searchsorted(ends, starts[at] + CHUNK, "right")), at + 1)
        yield slice(at, upto)
        at = upto


def _arranged(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array, unit: str) -> pa.Array:
    """Structs (units, prefix_chars, middle_chars, text) of a batch of texts without nulls."""
    binary = text.cast(pa.large_string()).cast(pa.large_binary())
    places = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    draws, forms = [x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (first, second)], form.to_pylist()
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in MARKS)
    numbers, out = [], []
    for part in _chunks(places[:-1], places[1:]):
        starts, ends = places[:-1][part], places[1:][part]
        piece = data[starts[0]:ends[-1]]
        found = cut_places(piece, starts - starts[0], ends - starts[0], [draw[part] for draw in draws], unit)
        numbers.append(np.array([found[0], found[3], found[4]]))
        raw = piece.tobytes()
        for how, a, b, c, d in zip(forms[part], (starts - starts[0]).tolist(), found[1].tolist(), found[2].tolist(), (ends - starts[0]).tolist(), strict=True):
            if how == "plain":
                out.append(raw[a:d])
            elif how == "psm":
                out.append(b"".join((prefix_mark, raw[a:b], suffix_mark, raw[c:d], middle_mark, raw[b:c])))
            else:
                out.append(b"".join((suffix_mark, raw[c:d], prefix_mark, raw[a:b], middle_mark, raw[b:c])))
    units, prefix, middle = np.concatenate(numbers, axis=1) if numbers else np.zeros((3, 0), np.int64)
    plain = np.array([how == "plain" for how in forms], bool)
    return pa.StructArray.from_arrays([pa.array(units), pa.array(prefix, mask=plain), pa.array(middle, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                                      names=["units", "prefix_chars", "middle_chars", "text"])


def move_middles(documents: DataFrame, unit: str = "line", percent: int = 90, suffix_first: int = 50, seed: int = 0) -> DataFrame:
    """All rows and columns of ``documents`` with ``text`` rearranged, and units, form, prefix_chars and middle_chars added.

    ``percent`` of the documents change: to suffix, prefix, middle (form ``spm``) for ``suffix_first`` percent of them, else to
    prefix, suffix, middle (``psm``). Empty texts and those that hold a mark stay ``plain``, without numbers of characters. A null text counts as
    empty. Prefix, middle and suffix may each be empty. Choices depend on ``seed`` and ``doc_id`` alone, so rows with equal ids
    draw alike; a null id counts as an empty one. Columns of the added names are replaced.
    """
    own = ["units", "form", "prefix_chars", "middle_chars"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(MARKS[0])) | F.contains(text, F.lit(MARKS[1])) | F.contains(text, F.lit(MARKS[2]))
    form = F.when((text == "") | marked | (draw(2) % 100 >= percent), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")

    @F.arrow_udf("units long, prefix_chars long, middle_chars long, text string")
    def arrange(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
        return _arranged(text, first, second, form, unit)

    kept = documents.drop(*own)
    drawn = kept.withColumn("_digest", digest).withColumn("form", form).withColumn("_new", arrange(text, draw(0), draw(1), "form"))
    return drawn.select(*[F.col("_new.text").alias(c) if c == "text" else F.col(c) for c in kept.columns], "_new.units", "form", "_new.prefix_chars", "_new.middle_chars")


def restored_text(text: str = "text", form: str = "form") -> Column:
    """The original of a rearranged text."""
    parts = F.split(text, "|".join(MARKS), -1)
    part = lambda i: F.get(parts, i)
    return (F.when(F.col(form) == "psm", F.concat(part(1), part(3), part(2)))
            .when(F.col(form) == "spm", F.concat(part(2), part(3), part(1))).otherwise(F.col(text)))


def middle_digests(documents: DataFrame, seed: int, percent: int = 100) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of all documents, cut between lines."""
    moved = move_middles(documents.select("doc_id", "text"), percent=percent, seed=seed)
    return moved.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(restored_text(), 256).alias("restored_sha256"))
