"""Chat formatting: conversations as token ids with a loss mask, assembled turn by turn."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tokens import ID_TYPE, default_tokenizer, encoder

#: Strings that mark turns in this template or in other common ones.
CONTROL_STRINGS = (
    "<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_HEADS = "".join(sorted({re.escape(s[0]) for s in CONTROL_STRINGS}))
_TAILS = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
_CONTROL = re.compile(rf"([{_HEADS}])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([{_HEADS}])\\(\\*)({_TAILS})")


def escape(text: str) -> str:
    """The text with a backslash after the first character of every control string in it.

    A control string that already has backslashes there gets one more, so ``unescape`` restores any text.
    """
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class Template:
    """A turn is ``turn`` role ``text`` content ``end``; the ids are reserved and no text encodes to them."""

    turn: tuple[str, int] = ("<|turn|>", 50257)
    text: tuple[str, int] = ("<|text|>", 50258)
    end: tuple[str, int] = ("<|end|>", 50259)
    learned_role: str = "assistant"


FORMATTED = "conv_id long, position long, start long, ids array<int>, loss_mask array<tinyint>"
READ = "conv_id long, position long, role string, text string, learned string, formatted string"


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None, template: Template = Template()) -> DataFrame:
    """Token ids and loss mask of every turn of ``conv_id, turn, role, text``.

    Role and text are escaped and encoded separately, and the reserved ids go between them.  The loss mask is 1
    on the text of the learned role and the end of its turn.  ``start`` counts the conversation's tokens before
    the turn, and ``position`` its turns before it.

    Turns are ordered by ``turn``; null comes last, and ties go by role and text.  Repeated rows are turns like
    any other.  A null role or text is empty.  Other columns are not read.  A conversation passes through one
    task as a stream, so it may be longer than memory.
    """
    path = tokenizer_file or default_tokenizer()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position, start = object(), 0, 0
        (turn, text, end), learned = (np.array([i], ID_TYPE).tobytes() for _, i in (template.turn, template.text, template.end)), template.learned_role
        for batch in batches:
            ids, roles, texts = (batch.column(i).to_pylist() for i in range(3))
            coded = encoder(path).encode([escape(t) for t in roles + texts])
            parts = [(turn + role + text, content + end) for role, content in zip(coded, coded[len(ids) :])]
            lengths = np.array([[len(a), len(b)] for a, b in parts]).reshape(-1, 2) // ID_TYPE.itemsize
            ends = lengths.cumsum()  # of headers and contents in turn
            # +1 where a learned content begins and -1 after it: the running sum is the mask
            steps, is_learned = np.zeros(ends[-1] + 1 if len(ends) else 1, np.int8), np.array([r == learned for r in roles], bool)
            steps[ends[0::2][is_learned]] += 1
            steps[ends[1::2][is_learned]] -= 1
            mask = steps[:-1].cumsum(dtype=np.int8)
            places = []
            for conv_id, length in zip(ids, lengths.sum(axis=1).tolist()):
                if conv_id != conversation:
                    conversation, position, start = conv_id, 0, 0
                places.append((conv_id, position, start))
                position, start = position + 1, start + length
            offsets = pa.array(np.concatenate([[0], ends[1::2]]), pa.int32())
            all_ids = np.frombuffer(b"".join(p for pair in parts for p in pair), ID_TYPE).astype(np.int32)
            columns = [pa.array([p[i] for p in places], pa.int64()) for i in range(3)]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(all_ids)), pa.ListArray.from_arrays(offsets, pa.array(mask))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "start", "ids", "loss_mask"])

    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    ordered = turns.select("conv_id", text("role"), text("text"), "turn").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.mapInArrow(assemble, FORMATTED)


def read_conversations(formatted: DataFrame, tokenizer_file: str | None = None, template: Template = Template()) -> DataFrame:
    """Role and text of every formatted turn, the text under its loss mask, and the turn as one string."""
    path = tokenizer_file or default_tokenizer()
    marks = (template.turn, template.text, template.end)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(path).decode
        for batch in batches:
            rows = []
            for ids, mask in zip(batch.column(2), batch.column(3)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                middle = int(np.flatnonzero(ids == template.text[1])[0])
                role, text = decode(ids[1:middle]), decode(ids[middle + 1 : -1])
                learned = decode(ids[(mask == 1) & (ids != template.end[1])])
                rows.append((unescape(role), unescape(text), unescape(learned), marks[0][0] + role + marks[1][0] + text + marks[2][0]))
            columns = [pa.array([r[i] for r in rows], pa.string()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["conv_id", "position", "role", "text", "learned", "formatted"])

    return formatted.select("conv_id", "position", "ids", "loss_mask").mapInArrow(read, READ)
