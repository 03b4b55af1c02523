"""Exact search for the largest inner products, with vectors grouped by length.

Vectors fall into classes of similar length, and large classes into shares of bounded size. A first pass over
the longest vectors gives each query a score that its results must reach. A class whose longest vector
cannot reach it is skipped. Within a share, that score over the two lengths is a local cosine threshold: a
high one limits the candidates to a range of the query's strongest coordinate, a low one to the vectors that
are long enough. The products of the candidates left are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

#: Ratio of the lengths at the two ends of a class.
CLASS_RATIO = 1.1
SHARE = 8_192
#: Longest vectors, which set the first thresholds; they are broadcast.
HEAD = 4_096
#: Queries that meet a share in one task.
QUERY_BLOCK = 50_000
#: Local cosine from which the strongest coordinate prunes better than the length.
COORDINATE_FROM = 0.5

FOUND = "query_row long, query_id long, vec_id long, row long, score long"


def integer_vector(embedding: str = "embedding") -> Column:
    """Components x as floor(1024 * x); null if the vector is null, empty or has a null or non-finite component."""
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    return F.when(sound & (F.size(embedding) > 0), whole)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products; floating-point arithmetic is used where it is exact."""
    if float(np.abs(query).max()) * max(float(np.abs(vectors).max()), 1.0) * len(query) < 2 ** 53:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return vectors @ query


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_share(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one share for each query that can reach its threshold there."""
    x = np.stack(vectors["vector"].to_numpy()).astype(np.int64)
    norms = np.maximum(vectors["norm"].to_numpy(), 1e-9)
    order = np.argsort(-norms, kind="stable")
    x, norms = x[order], norms[order]
    ids = vectors["vec_id"].fillna(np.iinfo(np.int64).max).to_numpy(np.int64)[order]
    missing, rows = vectors["vec_id"].isna().to_numpy()[order], vectors["row"].to_numpy(np.int64)[order]
    unit = x / norms[:, None]
    by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    found = []
    for row, query_id, vector, length, least in queries[["row", "vec_id", "vector", "norm", "least"]].itertuples(index=False):
        q, near = np.asarray(vector, np.int64), slice(None)
        if least > 0 and length > 0:
            cosine = least / (length * norms[0]) * (1 - 1e-9)
            if cosine > 1:
                continue
            if cosine >= COORDINATE_FROM:
                strongest = int(np.abs(q).argmax())
                if strongest not in by_coordinate:
                    sort = np.argsort(unit[:, strongest], kind="stable")
                    by_coordinate[strongest] = sort, unit[sort, strongest]
                sort, values = by_coordinate[strongest]
                part = q[strongest] / length
                width = np.sqrt(max(1 - part * part, 0) * (1 - cosine * cosine)) + 1e-9
                low = -1.0 if -part >= cosine else part * cosine - width
                high = 1.0 if part >= cosine else part * cosine + width
                near = sort[np.searchsorted(values, low - 1e-9):np.searchsorted(values, high + 1e-9, "right")]
            else:
                near = slice(0, int(np.searchsorted(-norms, -least / length * (1 - 1e-9), "right")))
        candidates = x[near]
        if not len(candidates):
            continue
        scores = _products(candidates, q)
        keep = np.flatnonzero((scores >= least) & (rows[near] != row))
        best = keep[_best(scores[keep], ids[near][keep], k)]
        found.append(pd.DataFrame({"query_row": row, "query_id": query_id, "row": rows[near][best], "score": scores[best],
                                   "vec_id": pd.array(np.where(missing[near][best], 0, ids[near][best]), "Int64")})
                     .assign(vec_id=lambda f, gone=missing[near][best]: f["vec_id"].mask(gone)))
    columns = ["query_row", "query_id", "vec_id", "row", "score"]
    return pd.concat(found)[columns] if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector) for which ``is_query`` holds, the k rows of highest inner product.

    Returns query_id, rank from 1, vec_id and score. Equal scores go to the smaller vec_id, null ids last. A
    row never finds itself, but may find a repeated copy of itself. Null vectors take no part, and only vectors
    with equally many components meet. Products must fit a long.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    stored = materialize(
        vectors.where("vector IS NOT NULL").select("vec_id", "vector", is_query.alias("asks"))
        .withColumn("row", F.monotonically_increasing_id()).withColumn("norm", norm).withColumn("size", F.size("vector"))
        .withColumn("class", F.floor(F.log(F.greatest("norm", F.lit(1.0))) / float(np.log(CLASS_RATIO))).cast("int")), "vectors")
    head = [(r["row"], r["vector"]) for r in stored.orderBy(F.desc("norm"), "row").limit(HEAD).select("row", "vector").collect()]
    by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(v) for _, v in head}:
        of = [(row, v) for row, v in head if len(v) == size]
        by_size[size] = np.array([row for row, _ in of]), np.array([v for _, v in of], np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast(by_size)

    @F.pandas_udf("double")
    def threshold(row: pd.Series, vector: pd.Series) -> pd.Series:
        least = []
        for own, v in zip(row, vector, strict=True):
            rows, longest = shared.value.get(len(v), (np.zeros(0), np.zeros((0, len(v)), np.int64)))
            others = rows != own
            scores = _products(longest, np.asarray(v, np.int64))[others] if others.sum() >= k else []
            least.append(float(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) else -np.inf)
        return pd.Series(least)

    asking = stored.where("asks")
    blocks = max(1, -(-asking.count() // QUERY_BLOCK))
    # One row for each number of components and length class, of which a double's range allows few thousand.
    classes = stored.groupBy("size", "class").agg(F.max("norm").alias("longest"), F.ceil(F.count("*") / SHARE).alias("shares"))
    place = F.xxhash64("row")
    left = (stored.join(F.broadcast(classes), ["size", "class"]).withColumn("share", F.pmod(place, F.col("shares")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .select("size", "class", "share", "block", "row", "vec_id", "vector", "norm"))
    right = (asking.withColumn("least", threshold("row", "vector")).join(F.broadcast(classes.withColumnRenamed("class", "near")), "size")
             .where((F.col("least") <= 0) | (F.col("norm") * F.col("longest") >= F.col("least") * (1 - 1e-9)))
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
             .withColumn("block", F.pmod(place, F.lit(blocks)).cast("int"))
             .select("size", F.col("near").alias("class"), "share", "block", "row", "vec_id", "vector", "norm", "least"))
    right = right.toDF(*right.columns)  # new columns, apart from those of the other side
    keys = ["size", "class", "share", "block"]

    def search(share: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if share.empty or queries.empty:
            return pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")})
        return search_share(share, queries, k)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
