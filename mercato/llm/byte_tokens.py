"""Byte-level BPE: token ids of whole texts, their places in the text, and the way back.

A byte-level vocabulary is a list of byte strings with ranks. The tokenizers library works on characters, so each byte is written
as a printable character of its own (``BYTE_CHARACTERS``), and decoding reverses that table. Every way to join two tokens into a
third is a merge with the third one's rank, so merging always takes the lowest rank next, as the ranks alone define it.

A text is first split into pieces, which are encoded separately. Pieces recur, so their ids are remembered, up to a bound. Python's ``re``
splits faster than the tokenizers library, but classes some characters differently; texts that hold one of those are split by the library.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: Pieces of a text: contractions, then words, numbers and signs with a blank before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pieces in the terms of Python's ``re``.
QUICK_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
#: A worker remembers the ids of this many pieces, about 150 bytes each.
REMEMBERED = 400_000
#: Characters encoded at a time, so that memory doesn't grow with the batch. A longer text is taken alone.
CHUNK = 4_000_000


def _byte_characters() -> list[str]:
    """A printable character for each byte: printable Latin-1 ones stand for themselves, the rest follow from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


BYTE_CHARACTERS = _byte_characters()
_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)}


def _written(token: bytes) -> str:
    return "".join(map(BYTE_CHARACTERS.__getitem__, token))


class ByteTokenizer:
    """Ids of texts by the ranks in ``path``, a file with a base64 token and its rank in each line. There are no special tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        joins = sorted((rank, at, token) for token, rank in ranks.items() for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks)
        model = models.BPE(vocab={_written(token): rank for token, rank in ranks.items()},
                           merges=[(_written(token[:at]), _written(token[at:])) for _, at, token in joins], ignore_merges=True)
        self.pieces = Tokenizer(model)
        self.pieces.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = re.compile(QUICK_PATTERN).findall
        self.exact = pre_tokenizers.Split(Regex(PATTERN), "isolated")
        self.known: dict[str, bytes] = {}
        self.alike: dict[str, bool] = {}
        # The characters of each token, read back as bytes.
        names = {rank: name for name, rank in self.pieces.get_vocab().items()}
        self.tokens = [names.get(rank, "").translate(_TO_BYTE).encode("latin-1") for rank in range(max(names, default=-1) + 1)]
        self.sizes = np.array([len(token) for token in self.tokens], np.int64)

    def _split_alike(self, character: str) -> bool:
        """Whether both expression engines class a character alike."""
        if character not in self.alike:
            probe = f"a{character}b 1{character}{character}2  {character} .{character}!{character}"
            self.alike[character] = [piece for piece, _ in self.exact.pre_tokenize_str(probe)] == self.split(probe)
        return self.alike[character]

    def split_text(self, text: str) -> list[str]:
        if all(map(self._split_alike, set(text))):
            return self.split(text)
        return [piece for piece, _ in self.exact.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.split_text(text) for text in texts]
        pieces = set().union(*split)
        new = list(pieces - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(pieces)
        found = self.pieces.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((piece, np.array(one.ids, "<i4").tobytes()) for piece, one in zip(new, found, strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4") for pieces in split]

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First code point of each token of ``text``, and the one after its last.

        Tokens that share a split character all have it in their range.
        """
        ends = np.cumsum(self.sizes[ids])
        character = np.cumsum((np.frombuffer(text.encode("utf-8"), np.uint8) & 0xC0) != 0x80)
        return character[ends - self.sizes[ids]] - 1, character[ends - 1]

    def decode(self, ids: Iterable[int]) -> bytes:
        """Bytes of the ids. They may begin or end within a character."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of this worker process; it is built once. Spark runs a task for each core, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteTokenizer(path)


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, about ``CHUNK`` characters at a time; null is an empty text."""
    part, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if part and size + len(text) > CHUNK:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), pa.array(np.concatenate(values).astype(np.int32)))


def encode_texts(documents: DataFrame, ranks: str, with_offsets: bool = False) -> DataFrame:
    """All rows and columns of ``documents`` with ``token_ids``, the ids of the whole ``text``; a null text has none.

    ``ranks`` is a file that every worker can read. ``with_offsets`` adds ``token_starts`` and ``token_ends``, each token's code points.
    Columns of these names are replaced.
    """
    own = ["token_ids", *(["token_starts", "token_ends"] if with_offsets else [])]
    kept = documents.drop("token_ids", "token_starts", "token_ends")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks)
        for batch in batches:
            done = 0
            for texts in _chunks(batch.column(batch.schema.get_field_index("text"))):
                ids = tokenizer.encode(texts)
                added = [_lists(ids)]
                if with_offsets:
                    added += map(_lists, zip(*map(tokenizer.offsets, texts, ids), strict=True))
                yield pa.RecordBatch.from_arrays([*batch.slice(done, len(texts)).columns, *added], names=[*batch.schema.names, *own])
                done += len(texts)

    return kept.mapInArrow(encode, StructType([*kept.schema, *(StructField(name, ArrayType(IntegerType())) for name in own)]))


def decode_tokens(encoded: DataFrame, ranks: str) -> DataFrame:
    """All rows and columns of ``encoded`` with ``decoded``, the bytes of its ``token_ids``; null ids have none.

    Bytes, as a list of ids may begin or end within a character; those of a whole text are its UTF-8 form.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = byte_tokenizer(ranks)
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array([tokenizer.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())

    return encoded.withColumn("decoded", decode(F.coalesce("token_ids", F.array().cast("array<int>"))))


def token_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids, joined by commas, and of the bytes that they decode to."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks)
        sha256 = lambda value: hashlib.sha256(value).hexdigest()
        for batch in batches:
            rows = []
            for texts in _chunks(batch.column(1)):
                for ids in map(np.ndarray.tolist, tokenizer.encode(texts)):
                    rows.append((len(ids), sha256(",".join(map(str, ids)).encode()), sha256(tokenizer.decode(ids))))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, (pa.int64(), pa.string(), pa.string()))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
