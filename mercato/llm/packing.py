"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full sequences and a rest. Which rests go
together depends only on their lengths, so the search works on the counts of each length, of
which there are at most ``capacity``. Each sequence takes the longest piece left and then the
combination of further lengths that leaves the least slack, found by a subset-sum table kept
as the bits of an integer. The combination is reused for as long as all of its lengths last, so at most
``capacity`` searches are made, however many documents there are.

Pieces are numbered within their length by hashed shares of bounded size, so that one length
which many copies have does not end in one task.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

END = 1
#: A worker remembers the token ids of this many words, about 150 bytes each.
REMEMBERED = 600_000
#: Characters tokenised at a time. A longer text is taken alone.
CHUNK = 8_000_000
#: Pieces numbered by one task at a time.
SHARE = 100_000

PIECES = "piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts through a tokenizer that ignores case and never joins text across white space.

    Words recur, so their ids are remembered as bytes (little-endian 32-bit) and only new words are tokenised. Once the memory is full, it keeps the words
    that came first, which are mostly the frequent ones.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a task for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode("utf-8", "replace").lower().split() for text in texts]
        new = list(set().union(*split) - self.known.keys())
        found = self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        ids = dict(zip(new, (np.array(one.ids, "<u4").tobytes() for one in found), strict=True))
        out = [b"".join([self.known.get(word) or ids.get(word, b"") for word in words]) for words in split]
        self.known.update(islice(ids.items(), max(REMEMBERED - len(self.known), 0)))
        return out


@lru_cache(maxsize=1)
def _shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, which keeps its words from one task to the next."""
    return WordTokenizer(path)


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of all documents, each ended by token 1.

    ``tokenizer`` is a tokenizer file that every worker can read. A null or blank text is a piece of the
    end token alone. ``with_ids`` adds the piece's ids as ``ids``, little-endian 32-bit binary.
    """
    id_type = documents.schema["doc_id"].dataType

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _shared_tokenizer(tokenizer)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            # Runs of texts of about CHUNK characters together.
            runs = batch["text"].str.len().cumsum() // CHUNK
            for _, part in batch.groupby(runs, sort=False):
                rows = []
                for doc_id, ids in zip(part["doc_id"], words.encode(part["text"].tolist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut_ids = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(cut_ids) // 4, zlib.crc32(cut_ids), *([cut_ids] if with_ids else [])))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    # Ids travel as text: in pandas, a null would turn whole numbers into fractions.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"doc_id string, {PIECES}" + (", ids binary" if with_ids else "")).withColumn("doc_id", F.col("doc_id").cast(id_type))


def fullest_combination(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best. ``lengths`` are those of ``counts``, ascending."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in reversed(lengths[:bisect.bisect_right(lengths, room)]):
        left, part = min(counts[length], room // length), 1
        while left:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= (reach << (length * part)) & mask
            left, part = left - part, 2 * part
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            total -= length * part
            chosen[length] = chosen.get(length, 0) + part
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, pieces per sequence, sequences, first sequence, offset) that place all pieces.

    Pieces of a length are ranked from 0; each row places the ranks from its first one on.
    """
    counts, taken, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        chosen = fullest_combination(counts, lengths, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // each for length, each in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            plan.append((length, taken[length], each, times, sequence, offset))
            offset += length * each
            taken[length] += each * times
            counts[length] -= each * times
            if not counts[length]:
                lengths.remove(length)
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read several times and must give the same rows each time, as a written table does.
    Repeated rows are placed one by one. Columns of the added names are replaced.
    """
    shares = max(1, pieces.count() // SHARE)
    keys = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    spread = pieces.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(shares)))
    sizes = spread.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = sizes.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)))
    # At most `capacity` rows, one for each length.
    counts = {r["length"]: r["_n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("_n")).collect()}
    table: dict[int, list] = {}
    for length, *row in plan_sequences(counts, capacity):
        table.setdefault(length, []).append(row)
    shared = pieces.sparkSession.sparkContext.broadcast({length: np.array(rows, np.int64) for length, rows in table.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        size, ranks = length.to_numpy(), rank.to_numpy()
        order = np.argsort(size, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
            rows = shared.value[int(size[at[0]])]
            first, each, _, sequence, offset = rows[np.searchsorted(rows[:, 0], ranks[at], side="right") - 1].T
            out[at, 0] = sequence + (ranks[at] - first) // each
            out[at, 1] = offset + (ranks[at] - first) % each * size[at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy("length", "_share").orderBy(F.xxhash64(*keys), *keys[:2])) - 1
    ranked = (spread.withColumn("_rank", within).join(before.select("length", "_share", "_before"), ["length", "_share"])
              .withColumn("_at", place("length", F.coalesce("_before", F.lit(0)) + F.col("_rank"))))
    return ranked.select(*keys, "_at.sequence_id", "_at.offset")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Place all documents: one row per piece, with its tokens' checksum and its place in a sequence."""
    return pack_pieces(materialize(tokenized_pieces(documents, tokenizer, capacity), "pieces"), capacity)
