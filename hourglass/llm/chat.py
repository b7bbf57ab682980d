"""Conversations as training text, with the spans that the loss counts."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: A turn is OPEN, role, newline, text, CLOSE.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that common chat formats treat as control tokens.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
#: In texts a backslash goes behind the first character of a control string; one that has some already gets another.
_ESCAPE = (rf"([<\[])(\\*)({_TAILS})", r"\1\\\2\3")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_TAILS})")
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE), re.DOTALL)

_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column, pattern=_ESCAPE[0], replacement=_ESCAPE[1])


def _escaped_role(column: pa.Array) -> pa.Array:
    """Roles are one line: backslashes are doubled and newlines written as a backslash and n."""
    doubled = pc.replace_substring(column, pattern="\\", replacement="\\\\")
    return _escaped(pc.replace_substring(doubled, pattern="\n", replacement="\\n"))


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _UNESCAPE.sub(r"\1\2\3", text)


def _role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's data and the length of each value."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return held, np.diff(offsets)


def assemble(segments: list[pa.Array]) -> tuple[pa.Buffer, np.ndarray]:
    """Row by row, the values of all columns one after another in one buffer, and where each row starts.

    Every segment's place follows from the cumulative lengths; each column's
    bytes are then copied there at once.
    """
    parts = [_bytes(s) for s in segments]
    lengths = np.stack([own for _, own in parts], 1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    total = int(ends[-1, -1]) if len(ends) else 0
    buffer = pa.allocate_buffer(total)
    out = np.frombuffer(buffer, np.uint8)
    out.flags.writeable = True
    for k, (data, own) in enumerate(parts):
        shift = (ends[:, k] - own) - (np.cumsum(own) - own)
        out[np.arange(len(data)) + np.repeat(shift, own)] = data
    return buffer, np.concatenate([[0], ends[:, -1]]) if len(ends) else np.zeros(1, np.int64)


def _formatted(turns: pa.Table, trained_role: str) -> pa.RecordBatch:
    """Format whole conversations, whose turns are consecutive rows in order."""
    n = len(turns)
    key, role, text = (turns.column(c).combine_chunks() for c in ("id", "role", "text"))
    codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    opened, line, closed = (pa.array([marker] * n, pa.string()) for marker in (OPEN, "\n", CLOSE))
    segments = [opened, _escaped_role(role), line, _escaped(text), closed]
    buffer, starts = assemble(segments)
    offsets = np.append(starts[first], starts[-1])
    chats = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), buffer])
    widths = np.stack([pc.utf8_length(s).to_numpy(zero_copy_only=False) for s in segments], 1).astype(np.int64)
    ends = np.cumsum(widths.ravel()).reshape(widths.shape)
    own = np.repeat(ends[first, -1] - widths[first].sum(1), np.diff(np.append(first, n)))
    learned = np.flatnonzero(pc.equal(role, trained_role).to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays([pa.array((ends[:, 3] - widths[:, 3] - own)[learned]), pa.array((ends[:, 3] - own)[learned])], fields=[pa.field("start", pa.int64()), pa.field("end", pa.int64())])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(first, n)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([key.take(pa.array(first)), chats.cast(pa.string()), loss], names=["id", "formatted", "loss_spans"])


def format_chats(df: DataFrame, trained_role: str = "assistant", id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``loss_spans``.

    ``df`` has the id, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow their number, equal ones role and text.  Null roles
    and texts are empty, and rows with a null id are one conversation.  Spans
    are code points, end exclusive, and hold the texts of ``trained_role`` as
    escaped, without markers.  A conversation becomes one value, so it must fit
    into a worker's memory; conversations are spread over tasks by id.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            if not len(batch):
                continue
            turns = pa.Table.from_batches([batch])
            if held and held[-1]["id"][-1] == turns["id"][-1]:
                held.append(turns)  # one conversation may go on through many batches
                continue
            turns = pa.concat_tables([*held, turns])
            codes = turns["id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            last = int(np.flatnonzero(np.diff(codes, prepend=-1))[-1])
            if last:
                yield _formatted(turns.slice(0, last), trained_role)
            held = [turns.slice(last)]
        if held:
            yield _formatted(pa.concat_tables(held), trained_role)

    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = df.select(F.col(id_column).alias("id"), "turn", *text)
    ordered = turns.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    schema = StructType([turns.schema["id"], StructField("formatted", StringType()), StructField("loss_spans", ArrayType(_SPAN))])
    return ordered.mapInArrow(formatted, schema).withColumnRenamed("id", id_column)


class Turn(NamedTuple):
    role: str
    text: str


def parse_chat(formatted: str) -> list[Turn]:
    """The turns that a formatted conversation was made from."""
    return [Turn(_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def chat_digests(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: counts and SHA-256 digests of their turns and of the text under the loss.

    ``turns_sha256`` is over role, newline, text and newline of every turn;
    ``loss_sha256`` over the unescaped texts of all loss spans, joined.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch["id"], batch["formatted"], batch["loss_spans"], strict=True):
                turns = parse_chat(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((key, len(turns), digest("".join(f"{t.role}\n{t.text}\n" for t in turns)), len(loss), digest(loss), len(text)))
            yield pd.DataFrame(rows, columns=schema.names)

    rows = chats.select(F.col(id_column).alias("id"), "formatted", "loss_spans")
    schema = StructType([rows.schema["id"], *(StructField(c, StringType() if "sha" in c else LongType()) for c in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"))])
    return rows.mapInPandas(read, schema).withColumnRenamed("id", id_column)
