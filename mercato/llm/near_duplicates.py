"""Near-duplicate documents through SetSketch registers.

A document is the set of its word shingles. Each register holds the smallest of the set's
exponentially distributed hash values, truncated to a power of ``BASE``. The registers of a union are the
maxima of the parts' registers, and the more two sets share, the more of their registers agree.

1. Documents with equal sets are one node from the start, so exact copies cost one row each.
2. Runs of registers (bands) form buckets. In each bucket, every set is paired with two members picked
   by an order of the bucket's own. The pairs are few, and link most of a large group.
3. Sets whose buckets still hold several groups look for each other by their rarest shingles: a share of (1 - limit) of each set, in one order
   for all, cannot miss a pair that reaches the limit. Each is first compared with the most usual set that shares such a shingle, then groups
   that are still apart are compared in full.

In all steps the likelihood of the two register lists gives an estimate of the similarity. Pairs that could reach the
limit are compared on their full shingle sets, and only these links count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.graph import connected_components
from mercato.session import materialize

BASE = 1.2
BANDS, ROWS = 36, 7
REGISTERS = BANDS * ROWS
#: Standard deviations by which an estimate may miss the true similarity.
DEVIATIONS = 5
#: Picked members that a set is compared with, those of most common buckets first.
HUBS = 16
#: Shingles are counted by this many of their bits.
RARITY_BITS = 17
#: Up to this many sets with a rare shingle in common are paired directly.
FEW = 30
#: Shingles hashed into all registers at a time.
CHUNK = 2_000
#: Pairs whose similarity is estimated at a time.
ESTIMATED = 500

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS, _SHIFTS = np.random.default_rng(11).integers(0, 2 ** 32, (2, REGISTERS), np.uint32)
_FACTORS |= np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words end at ASCII white space and A-Z are lower-cased. A shorter text is one shingle; a blank or null one has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - width + 1, 1)
    out = np.full(count, min(len(words), width), np.uint64)
    for at in range(min(width, len(words))):
        out = _mix(out * _ODD + hashes[at:at + count])
    return np.unique(out)


def _set_id(hashes: np.ndarray) -> int:
    return int(_mix(hashes).sum().astype(np.int64))


def registers(hashes: np.ndarray) -> bytes:
    """SetSketch registers of a set of hashes, one byte each."""
    least = np.full(REGISTERS, 2 ** 32 - 1, np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), CHUNK):
        np.minimum(least, (low[at:at + CHUNK, None] * _FACTORS + _SHIFTS).min(0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8).tobytes()


def merge(a: bytes, b: bytes) -> bytes:
    """Registers of the union of two sets."""
    return np.maximum(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)).tobytes()


_GRID = np.linspace(0, 1, 201)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair, from register lists (one row each) and set sizes."""
    parts = [slice(at, at + ESTIMATED) for at in range(0, len(a), ESTIMATED)]
    return np.concatenate([np.zeros(0), *(_estimate(a[part], b[part], size_a[part], size_b[part]) for part in parts)])


def _estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    chance = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(u - (1 - u) * _GRID), chance(1 - u - u * _GRID)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    likelihood = above * log(more) + below * log(less) + (REGISTERS - above - below) * log(1 - more - less)
    possible = _GRID <= np.minimum(u, 1 - u) / np.maximum(u, 1 - u) + 0.005
    return _GRID[np.where(possible, likelihood, -np.inf).argmax(1)]


def _sketched(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, registers) of every document."""

    def described(text: str | None) -> tuple[int, int | None, bytes | None]:
        found = shingles(text, width)
        return (len(found), _set_id(found), registers(found)) if len(found) else (0, None, None)

    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One text's shingles are held at a time.
            rows = [described(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [n for n, _, _ in rows],
                "set_id": pd.array([set_id for _, set_id, _ in rows], "Int64"),
                "registers": [sketched for _, _, sketched in rows],
            })

    # Ids travel as text: in pandas, a null would turn whole numbers into fractions.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return texts.mapInPandas(sketch, "doc_id string, n_shingles long, set_id long, registers binary").withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def _likely(pairs: DataFrame, sets: DataFrame, limit: float) -> DataFrame:
    """Pairs (a, b) whose registers do not rule out the limit, with the estimate."""
    margin = DEVIATIONS * (limit * (1 - limit) / REGISTERS) ** 0.5

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        rows = lambda column: np.frombuffer(b"".join(column), np.uint8).reshape(-1, REGISTERS)
        return pd.Series(estimate_similarity(rows(a), rows(b), size_a.to_numpy(float), size_b.to_numpy(float)))

    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("registers").alias(f"r_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * limit)
            .withColumn("estimate", estimate("r_a", "r_b", "n_a", "n_b"))
            .where(F.col("estimate") >= limit - margin).select("a", "b", "estimate"))


def _linked(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with 100 * intersection >= percent * union on the full shingle sets."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    side = lambda name: full.select(F.col("set_id").alias(name), F.col("shingles").alias(f"s_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("s_a", "s_b")).select("a", "b")


def _place(hashes: np.ndarray) -> np.ndarray:
    """Cell in which a shingle is counted."""
    return (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """In how many of ``sets`` (shingles) the shingles of each cell occur."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for packed in batch["shingles"]:
                np.add.at(total, _place(np.frombuffer(packed, np.uint64)), 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"place": found, "n": total[found]})

    # At most 2 ** RARITY_BITS rows.
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    found = sets.select("shingles").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(sets: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """(set_id, component, n, usual, i, shingle): the rarest shingles of ``sets`` (set_id, component, shingles), which two sets that reach the limit share.

    ``usual`` tells how common a set's shingles are: of copies with changes, the least changed one has the highest.
    """
    @F.pandas_udf("usual double, rarest array<long>")
    def rarest(shingles: pd.Series) -> pd.DataFrame:
        out = []
        for packed in shingles:
            hashes = np.frombuffer(packed, np.uint64)
            often = counts.value[_place(hashes)]
            size = len(hashes) + percent * len(hashes) // -100 + 1
            out.append((np.log(often).mean(), hashes[np.lexsort((hashes, often))[:size]].astype(np.int64)))
        return pd.DataFrame(out, columns=["usual", "rarest"])

    found = sets.select("set_id", "component", (F.length("shingles") / 8).alias("n"), rarest("shingles").alias("r"))
    return materialize(found.select("set_id", "component", "n", "r.usual", F.posexplode("r.rarest").alias("i", "shingle")), "rarest")


def _central_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the most usual one among those that have a rare shingle in common with it.

    If a copy is not similar to the least changed one, then to another only because both have the same changes. So these few pairs link nearly all of a large
    group of changed copies.
    """
    key = F.struct("usual", "set_id")
    hubs = words.groupBy("shingle").agg(F.max_by(F.struct("set_id", "component"), key).alias("hub"), F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    apart = words.join(hubs.select("shingle", "hub"), "shingle").where("component <> hub.component")
    return apart.select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct()


def _possible_pairs(words: DataFrame, full: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a rare shingle and could reach the limit.

    Few sets with a shingle in common are all paired; many are told apart by ``_changed_alike``.
    """
    key = F.struct("usual", "set_id")
    shared = words.groupBy("shingle").agg(F.count("*").alias("sets"), F.max_by("set_id", key).alias("hub"), F.min("component").alias("x"), F.max("component").alias("y"))
    words = materialize(words.join(shared.where("x <> y").select("shingle", "sets", "hub"), "shingle"), "apart")
    small = words.where(F.col("sets") <= FEW).select("set_id", "component", "n", "i", "shingle")
    other = small.toDF("b", "other", "m", "j", "shingle")
    # What two sets share from their first common shingle on has to be enough.
    near = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    few = (small.withColumnRenamed("set_id", "a").join(other, "shingle")
           .where((F.col("a") < F.col("b")) & (F.col("component") != F.col("other")) & near).select("a", "b"))
    return few.union(_changed_alike(words.where(F.col("sets") > FEW).select("set_id", "component", "hub").distinct(), full, counts, percent)).distinct()


def _changed_alike(members: DataFrame, full: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (set_id, component, hub) with the same hub that could reach the limit, one of them not similar to the hub.

    Each set is described by its changes, what it adds to the hub and what it lacks. Write l and m for the numbers lacking and added, c for the changes that two sets
    have in common, r for limit / (1 + limit) and H for the hub's size. Two sets a and b reach the limit only if

        c >= k(a) + (1 - r) l(b) + r m(b),    k(a) = r (size(a) + H) - H + l(a).

    k(a) is above 0 just when a is not similar to the hub. Two lists with c common entries share one among the first (length - c + 1) of each, in any
    one order, and have c entries left there. The rarest changes come first, so copies with changes of their own meet seldom, however many there are.
    """
    whole = 100 + percent

    @F.pandas_udf("apart long, changed long, size int, long array<long>, short array<long>")
    def changes(sets: pd.Series, hubs: pd.Series) -> pd.DataFrame:
        out = []
        for own, hub in zip(sets, hubs, strict=True):
            own, hub = np.frombuffer(own, np.uint64), np.frombuffer(hub, np.uint64)
            added, lacking = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
            # About as many copies lack a shingle as the hub's most frequent one is more frequent.
            most = counts.value[_place(hub)].max()
            often = np.concatenate([counts.value[_place(added)], most - counts.value[_place(lacking)]])
            entries = np.concatenate([added, ~lacking])
            entries = entries[np.lexsort((entries, often))].astype(np.int64)
            # In whole numbers, as a rounded fraction could leave out an entry or take one too many.
            apart = percent * (len(own) + len(hub)) - whole * (len(hub) - len(lacking))
            changed = 100 * len(lacking) + percent * len(added)
            out.append((apart, changed, len(entries), entries[:len(entries) + apart // -whole + 1] if apart > 0 else None, entries[:len(entries) - changed // whole]))
        return pd.DataFrame(out, columns=["apart", "changed", "size", "long", "short"])

    sized = members.join(full, "set_id").join(full.select(F.col("set_id").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    described = materialize(sized.select("set_id", "component", "hub", changes("shingles", "of_hub").alias("c")), "changes")
    strangers = described.select(F.col("set_id").alias("a"), "component", "hub", "c.apart", F.col("c.size").alias("n"), F.posexplode("c.long").alias("i", "change"))
    others = described.select(F.col("set_id").alias("b"), F.col("component").alias("other"), "hub", "c.changed", F.col("c.size").alias("m"), F.posexplode("c.short").alias("j", "change"))
    # What two lists share from their first common entry on has to be enough.
    near = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) * whole >= F.col("apart") + F.col("changed")
    pairs = strangers.join(others, ["hub", "change"]).where((F.col("component") != F.col("other")) & near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``documents`` (doc_id, text).

    Texts whose shingle sets have at least ``percent`` % in common are linked; ``component_id`` is the
    smallest doc_id that links lead to, and ``kept`` marks the document that has it. A text without words is linked with
    nothing. Rows with the same doc_id are one document, whatever their texts. A row without a doc_id is linked with
    its exact copies only; if none of them has a doc_id, its component_id is null and it is kept.
    """
    limit = percent / 100
    documents = documents.select("doc_id", "text")
    sketches = materialize(_sketched(documents, width), "sketches")
    filled = sketches.where("n_shingles > 0")
    sets = materialize(filled.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "sets")
    band = lambda i: F.xxhash64(i, F.substring("registers", i * ROWS + 1, F.lit(ROWS)))
    banded = sets.select("set_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    # XOR with the bucket's hash gives each bucket an order of its own.
    own = F.col("set_id").bitwiseXOR(F.col("bucket"))
    picked = (banded.groupBy("bucket").agg(F.min(own).alias("low"), F.max(own).alias("high")).where("low <> high")
              .select("bucket", F.col("low").bitwiseXOR(F.col("bucket")).alias("low"), F.col("high").bitwiseXOR(F.col("bucket")).alias("high")))
    shared = materialize(banded.join(picked, "bucket"), "buckets")

    ordered = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    hubs = shared.select("set_id", F.explode(F.array("low", "high")).alias("hub")).where("set_id <> hub")
    often = hubs.groupBy("set_id", "hub").agg(F.count("*").alias("n"))
    first = Window.partitionBy("set_id").orderBy(F.desc("n"), "hub")
    tried = often.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= HUBS).select(*ordered("set_id", "hub")).distinct()

    wanted = shared.select("set_id").distinct()
    # One document for each set whose full shingles are needed.
    chosen = filled.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    full = materialize(_full_sets(documents, chosen, width), "shingles")

    links = materialize(_linked(_likely(tried, sets, limit), full, percent), "links")
    repeated = filled.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b AND doc_id IS NOT NULL")
    same_id = filled.join(repeated.select("doc_id", "a"), "doc_id").select("a", F.col("set_id").alias("b"))
    groups = materialize(connected_components(links.union(same_id)), "groups")

    labelled = shared.select("bucket", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("bucket")
    undecided = labelled.join(apart, "bucket", "left_semi").select("set_id", "component").distinct()
    compared = materialize(full.join(undecided, "set_id"), "undecided")
    counts = documents.sparkSession.sparkContext.broadcast(_shingle_counts(compared))
    words = _rare_shingles(compared, counts, percent)
    stars = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    central = materialize(_linked(_likely(_central_pairs(words), sets, limit), full, percent), "links")
    groups = materialize(connected_components(stars.union(central)), "groups")

    stars = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    regrouped = words.drop("component").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    more = materialize(_linked(_likely(_possible_pairs(regrouped, full, counts, percent), sets, limit), full, percent), "links")
    final = connected_components(stars.union(more))

    joined = sketches.select("doc_id", "n_shingles", "set_id").join(final.withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (joined.join(smallest, "component", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def _full_sets(documents: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles) of the chosen (set_id, doc_id) pairs."""

    def collect(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, width) for text in batch["text"]]
            out = pd.DataFrame({"set_id": [_set_id(x) for x in found], "shingles": [x.tobytes() for x in found]})
            yield out[out["set_id"].to_numpy() == batch["set_id"].to_numpy()]

    return documents.join(chosen, "doc_id").select("set_id", "text").mapInPandas(collect, "set_id long, shingles binary").dropDuplicates(["set_id"])


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``documents`` with one document of each group left, that of the smallest doc_id.

    Of rows that share a kept doc_id, one stays. Rows without a doc_id cannot be told apart and stay.
    """
    kept = materialize(near_duplicates(documents, width, percent).where("kept AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("_rows")), "kept")
    single = documents.join(kept.where("_rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = documents.join(kept.where("_rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.union(repeated).union(documents.where("doc_id IS NULL")).select(*documents.columns)
