r"""Chat formatting: conversations as single strings, with a mask of what to learn from.

Each turn is written as ``<turn ROLE>``, a line break, its text, a line break and ``</turn>``.  A backslash goes before every
``<``, ``>`` and backslash of a role or text, so no text can open or close a turn, and reading a string back gives exactly the
turns that went in.  The strings of a batch are assembled column by column: the lengths of all segments give their places, and
all bytes are copied into one buffer that becomes the result column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.llm.text import slices, spread, text_bytes

OPEN, AFTER_ROLE, CLOSE = b"<turn ", b">\n", b"\n</turn>\n"
SPECIAL = np.isin(np.arange(256), list(b"<>\\"))
TURN = re.compile(rb"<turn ((?:[^<>\\]|\\.)*+)>\n((?:[^<>\\]|\\.)*+)</turn>\n", re.DOTALL)
ESCAPED = re.compile(rb"\\(.)", re.DOTALL)
LEARNED_ROLE = "assistant"


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all turns end to end, where each turn begins, and where its escaped text begins and ends."""
    columns = [text_bytes(roles), text_bytes(texts)]
    escapes = [np.cumsum(np.r_[0, SPECIAL[data]]) for data, _ in columns]
    written = [np.diff(offsets + escaped[offsets]) for (_, offsets), escaped in zip(columns, escapes)]
    n = len(roles)
    lengths = np.stack([np.full(n, len(OPEN)), written[0], np.full(n, len(AFTER_ROLE)), written[1], np.full(n, len(CLOSE))], axis=1)
    places = np.r_[0, np.cumsum(lengths)]
    at = places[:-1].reshape(n, 5)
    buffer = np.full(places[-1], ord("\\"), np.uint8)  # what the copies below leave free is an escape
    for column, constant in ((0, OPEN), (2, AFTER_ROLE), (4, CLOSE)):
        buffer[at[:, column, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    for column, (data, offsets), escaped in zip((1, 3), columns, escapes):
        target = spread(at[:, column] - escaped[offsets[:-1]], np.diff(offsets)) + escaped[1:]
        buffer[target] = data
    return buffer, np.r_[at[:, 0], places[-1]], at[:, 3], at[:, 4]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation as one string: ``conv_id``, ``formatted`` and ``learn``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``, one row for each turn; other columns are ignored.  ``learn``
    lists the byte ranges (``low`` to ``high``) of the assistant's texts, still escaped.  Turns are ordered by ``turn``, rows with the
    same ``turn`` by role and text; repeated rows are repeated turns.  A null role or text counts as empty, a null ``turn`` comes first,
    and rows with a null ``conv_id`` form one conversation.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _by_size(whole):
                turns = batch.column("turns")
                rows = turns.flatten()
                first = np.r_[0, np.cumsum(pc.list_value_length(turns).to_numpy())]
                role, text = rows.field("role"), rows.field("text")
                buffer, begins, low, high = assemble(role, text)
                begin = begins[first]
                learned = np.flatnonzero(pc.fill_null(pc.equal(role, LEARNED_ROLE), False).to_numpy(zero_copy_only=False))
                base = begin[np.searchsorted(first, learned, side="right") - 1]
                spans = pa.StructArray.from_arrays([pa.array((x[learned] - base).astype(np.int32)) for x in (low, high)], names=["low", "high"])
                formatted = pa.StringArray.from_buffers(len(batch), pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(buffer))
                learn = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, first).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), formatted, learn], names=["conv_id", "formatted", "learn"])

    turn = F.struct("turn", F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(run, "conv_id long, formatted string, learn array<struct<low:int,high:int>>")


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of grouped turns so that a part stays at a few megabytes of text, or one conversation."""
    turns = batch.column("turns")
    size = np.r_[0, np.cumsum(pc.binary_length(turns.flatten().field("text")).to_numpy(), dtype=np.int64)]
    ends = size[np.cumsum(pc.list_value_length(turns).to_numpy())]
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + (4 << 20), side="right")))
        yield batch.slice(low, high - low)
        low = high


def unescape(text: bytes) -> bytes:
    return ESCAPED.sub(rb"\1", text)


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted conversation; anything else in the string is an error."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if found is None:
            raise ValueError(f"no turn at byte {at}")
        turns.append((unescape(found[1]), unescape(found[2][:-1])))  # without the line break before the mark
        at = found.end()
    return turns


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns`` (role and text), ``learned`` and ``formatted_chars``.

    ``learned`` is all text under the mask, unescaped.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in slices(batches, "formatted"):
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").cast(pa.large_binary()).to_pylist(), batch.column("learn").to_pylist()):
                turns.append([{"role": r.decode(), "text": t.decode()} for r, t in read_turns(text)])
                learned.append(b"".join(unescape(text[s["low"] : s["high"]]) for s in spans).decode())
            size = pc.utf8_length(batch.column("formatted")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.string()), size],
                names=["conv_id", "turns", "learned", "formatted_chars"],
            )

    return formatted.select("conv_id", "formatted", "learn").mapInArrow(
        run, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long"
    )
