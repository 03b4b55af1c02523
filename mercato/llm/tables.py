"""Reading corpus tables, evaluation folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents of this remainder of crc32(doc_id) are never learned from.
FOLDS = 5
#: Bits of the sieve that keeps texts without a label out of a join, and of each of its rows.
SIEVE, SIEVE_ROW = 1 << 25, 1 << 15


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the evaluation fold; a null id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _labelled_ids(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label) of all training documents. Null ids and ids whose rows disagree on the label are left out."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & ~held_out())
            .groupBy("doc_id").agg(F.min(column).alias("label"), F.max(column).alias("other"))
            .where("label = other").drop("other"))


def _sieved(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``texts`` without most of those whose doc_id is not in ``ids``.

    Each id sets the bit of its hash, and rows whose bit is not set are left out. The bits take 4 MB, however many ids there are.
    """
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(SIEVE))
    row, place = F.floor(bit / SIEVE_ROW).alias("_row"), bit % SIEVE_ROW
    sieve = ids.select(row, place.alias("_place")).groupBy("_row").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_place DIV 8) + 1, 1)")), 16, 10).cast("int")
    probed = texts.withColumns({"_row": row, "_place": place}).join(F.broadcast(sieve), "_row")
    return probed.where(F.expr("shiftleft(1, int(_place % 8))").bitwiseAND(byte) != 0).select(*texts.columns)


def labelled_documents(documents: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """All training documents that have a text and a label 0 or 1, as (text, label).

    Ids are never gathered in one place, and few texts without a label are shuffled.
    """
    texts = documents.where(F.col("text").isNotNull() & ~held_out()).select("doc_id", "text")
    ids = _labelled_ids(labels, column)
    return _sieved(texts, ids).join(ids.hint("merge"), "doc_id").select("text", "label")


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """At most ``per_class`` training documents of each label 0 and 1, as (text, label).

    The ids are picked from the labels alone, in the order of their hash, so at most
    ``2 * per_class`` ids are broadcast to the scan of the texts. Ids whose rows disagree
    on the label, null ids and null texts are left out.
    """
    ids = _labelled_ids(labels, column)
    picked = None
    for value in (0, 1):
        part = ids.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.union(part)
    return (documents.where("text IS NOT NULL").select("doc_id", "text")
            .join(F.broadcast(picked), "doc_id").select("text", "label"))
