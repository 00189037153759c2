r"""Conversations as training text, with a mask of the parts to learn from.

A turn reads ``<|im_start|>role\ntext<|im_end|>\n``. Control strings inside roles
and texts get a backslash after ``<``, and one more where there are some already,
so that no content can open or close a turn and all of it can be read back.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = b"<|im_start|>", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
#: A longer conversation goes on in further rows.
PIECE_BYTES = 16_000_000
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles also keep to one line."""
    one_line = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return escape(one_line)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each begins, plus the end."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Format turns into one buffer: its bytes, and where each turn begins, plus the end.

    Segment lengths give every turn's place; constants and contents are then
    scattered to their places for all turns at once.
    """
    (role_data, role_at), (text_data, text_at) = _content(roles), _content(texts)
    role_len, text_len = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(len(START) + role_len + 1 + text_len + len(END))
    begins = np.concatenate([[0], ends])
    out = np.empty(begins[-1], np.uint8)
    for constant, at in ((START, begins[:-1]), (b"\n", begins[:-1] + len(START) + role_len), (END, ends - len(END))):
        out[at[:, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    for data, source, lengths, at in (
        (role_data, role_at, role_len, begins[:-1] + len(START)),
        (text_data, text_at, text_len, ends - len(END) - text_len),
    ):
        shift = np.repeat(at - source[:-1], lengths)
        content = np.arange(source[0], source[-1])
        out[content + shift] = data[source[0] : source[-1]]
    return out, begins


def _pieces(turns: pa.Table, first_piece: int) -> pa.RecordBatch:
    """One row for each run of equal conversation ids; the first run is piece ``first_piece``."""
    turns = turns.combine_chunks()
    conv, role, text = (turns.column(c).combine_chunks() for c in ("conv_id", "role", "text"))
    learned = pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    role, text = escape_role(role), escape(text)
    data, begins = assemble(role, text)
    role_chars, text_chars = (pc.utf8_length(x).to_numpy(zero_copy_only=False) for x in (role, text))
    turn_ends = np.cumsum(len(START) + role_chars + 1 + text_chars + len(END))
    runs = pc.run_end_encode(conv)
    stops = runs.run_ends.to_numpy()
    starts = np.concatenate([[0], stops[:-1]])
    formatted = pa.LargeStringArray.from_buffers(len(stops), pa.py_buffer(begins[np.concatenate([[0], stops])].astype(np.int64)), pa.py_buffer(data))
    text_ends = turn_ends - len(END)
    base = np.repeat(np.concatenate([[0], turn_ends])[starts], stops - starts)
    span_starts, span_ends = ((x - base)[learned].astype(np.int32) for x in (text_ends - text_chars, text_ends))
    offsets = np.concatenate([[0], np.cumsum(learned)])[np.concatenate([[0], stops])].astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(span_starts), pa.array(span_ends)], ["start", "end"])
    pieces = np.zeros(len(stops), np.int32)
    pieces[0] = first_piece
    columns = [runs.values, pa.array(pieces), formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets), spans)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "formatted", "loss"])


def format_conversations(turns: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``(conv_id, piece, formatted, loss)`` from rows of ``conv_id, turn, role, text``.

    A conversation is one row (piece 0) unless its texts exceed ``piece_bytes``; it
    then goes on in pieces 1, 2, ... ``loss`` lists the code points [start, end) of
    ``formatted`` that hold assistant texts. Turns come by number, null first, equal
    numbers by role and text; repeated rows stay. Null role or text counts as empty,
    and rows without a conversation id form one conversation. Other columns are
    ignored. Rows of a conversation stay together and in order.
    """

    def run(batches):
        waiting, begun = None, (None, 0)

        def pieces(table: pa.Table) -> pa.RecordBatch:
            conv, number = begun
            return _pieces(table, number if number and table.column("conv_id")[0].as_py() == conv else 0)

        for batch in batches:
            new = pa.Table.from_batches([batch])
            for i, name in ((1, "role"), (2, "text")):
                new = new.set_column(i, name, new.column(name).cast(pa.large_string()))
            table = pa.concat_tables([waiting, new]) if waiting is not None else new
            if not table.num_rows:
                continue
            stops = pc.run_end_encode(table.column("conv_id").combine_chunks()).run_ends.to_pylist()
            last = stops[-2] if len(stops) > 1 else 0
            if last:
                yield pieces(table.slice(0, last))
                begun = (None, 0)
            waiting = table.slice(last)
            if waiting.nbytes > piece_bytes:
                piece = pieces(waiting)
                yield piece
                waiting, begun = None, (piece.column(0)[0].as_py(), piece.column(1)[0].as_py() + 1)
        if waiting is not None and waiting.num_rows:
            yield pieces(waiting)

    return _ordered(turns).mapInArrow(run, _schema(turns))


def _ordered(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", *text, "turn").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text")


def _schema(turns: DataFrame) -> str:
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return f"conv_id {id_type}, piece int, formatted string, loss array<struct<start:int,end:int>>"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the text and its loss mask.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.
    ``formatted`` must come straight from ``format_conversations``, whose rows are in order.
    """

    def read(batches):
        conv, state = None, None
        for rows in batches:
            found = []
            for conv_id, piece, text, loss in zip(*(rows[c] for c in ("conv_id", "piece", "formatted", "loss"))):
                if not piece:
                    if state:
                        found.append(state.row(conv))
                    conv, state = None if pd.isna(conv_id) else int(conv_id), _Digest()
                state.add(text, loss)
            yield pd.DataFrame(found, columns=columns).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame([state.row(conv)], columns=columns).astype({"conv_id": "Int64"})

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInPandas(read, schema)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss) -> None:
        for role, content in TURN.findall(text):
            self.turns += 1
            self.all.update(f"{unescape_role(role)}\n{unescape(content)}\n".encode())
        for span in loss:
            content = unescape(text[span["start"] : span["end"]])
            self.loss_chars += len(content)
            self.loss.update(content.encode())
        self.chars += len(text)

    def row(self, conv_id) -> tuple:
        return conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars
