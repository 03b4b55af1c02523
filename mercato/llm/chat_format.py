"""Chat conversations as training text with a loss mask, assembled column by column.

A turn becomes ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a backslash follows
every ``<``, ``[`` and backslash. So no control string of this or another template (``</s>``,
``[INST]``) survives in them, and dropping those backslashes restores them exactly.

The bytes of all turns of an Arrow batch are laid out at once: segment lengths give
offsets, and roles, texts and marks are scattered into one buffer that becomes the text column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = [np.frombuffer(mark, np.uint8) for mark in (b"<|turn|>", b"<|text|>", b"<|end|>")]
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
ESCAPE = ord("\\")


def _escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Escaped bytes of all strings of a column without nulls, and where each begins, with the end last."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    special = np.flatnonzero((data == ord("<")) | (data == ord("[")) | (data == ESCAPE))
    starts = offsets - offsets[0]
    starts = starts + np.searchsorted(special, starts)
    return np.insert(data, special + 1, ESCAPE) if len(special) else data, starts


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, starts: np.ndarray) -> None:
    """Copy consecutive strings of ``data`` to the places ``at`` of ``out``."""
    if len(data):
        out[np.repeat(at - starts[:-1], np.diff(starts)) + np.arange(len(data))] = data


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations whose rows (conv_id, role, text) lie together in order."""
    turns = turns.combine_chunks()
    column = lambda name: turns[name].chunk(0) if turns[name].num_chunks else pa.array([], turns[name].type)
    roles, role_at = _escaped(column("role").fill_null(""))
    texts, text_at = _escaped(column("text").fill_null(""))
    head, middle, tail = (len(mark) for mark in MARKS)
    lengths = np.stack([np.full(len(turns), head), np.diff(role_at), np.full(len(turns), middle),
                        np.diff(text_at), np.full(len(turns), tail)], 1)
    ends = np.cumsum(lengths.ravel()).reshape(-1, 5)
    begins = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for mark, place in zip(MARKS, (0, 2, 4), strict=True):
        out[begins[:, place, None] + np.arange(len(mark))] = mark
    _scatter(out, begins[:, 1], roles, role_at)
    _scatter(out, begins[:, 3], texts, text_at)
    points = np.add.reduceat((out & 0xC0) != 0x80, begins.ravel(), dtype=np.int64).reshape(-1, 5) * (lengths > 0)

    ids = column("conv_id")
    known, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    first = np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]) | (known[1:] != known[:-1]))))
    char_end = np.cumsum(points.sum(1))
    chars_before = np.repeat((char_end - points.sum(1))[first], np.diff(first, append=len(turns)))
    start = char_end - points[:, 4] - points[:, 3] - chars_before
    answers = np.flatnonzero(column("role").fill_null("").to_numpy(zero_copy_only=False) == "assistant")
    spans = pa.StructArray.from_arrays([pa.array(start[answers]), pa.array(start[answers] + points[answers, 3])], ["start", "end"])
    bounds = np.append(begins[first, 0], len(out)).astype(np.int32)
    text = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out))
    of = np.append(np.searchsorted(answers, first), len(answers)).astype(np.int32)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), text, pa.ListArray.from_arrays(pa.array(of), spans)],
                                      ["conv_id", "text", "loss_spans"])


def _whole_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hold back the last conversation of each batch until its rows are complete."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("conv_id")
        same = np.array(ids.to_pylist(), dtype=object) == ids[-1].as_py()
        cut = len(batch) - int(np.argmin(same[::-1])) if not same.all() else 0
        if held and held[-1].column("conv_id")[-1].as_py() != ids[0].as_py():
            yield assemble(pa.Table.from_batches(held))
            held = []
        if cut:
            yield assemble(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield assemble(pa.Table.from_batches(held))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, text, and loss_spans, the code-point ranges of assistant texts.

    Turns are ordered by ``turn``, equal ones by role and text. Null roles and texts are empty, rows without a conv_id
    form one conversation, and repeated rows are repeated turns. A conversation is one value and has to fit in memory.
    """
    rows = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_whole_conversations, f"conv_id {id_type}, text string, loss_spans array<struct<start: long, end: long>>")


def unescape(text: str) -> str:
    return re.sub(r"([<\[\\])\\", r"\1", text) if "\\" in text else text


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the text under the loss mask, read back from formatted text."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, spans, strict=True):
            turns = read_turns(text)
            learned = "".join(unescape(text[span["start"]:span["end"]]) for span in ranges)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digest("text", "loss_spans").alias("d")).select("conv_id", "d.*")
