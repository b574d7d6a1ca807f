"""Formatting conversations as token sequences with a loss mask.

Each turn is encoded in separate segments, its role and its text, between
reserved ids that no text can produce.  Control strings inside a text are also
escaped, so that the formatted text, read by any tokenizer, has no other marks
than the template's.  Where a turn and the span to learn from start follows
from prefix sums over the segments' lengths, so a long conversation is never
held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.tokens import BYTE_BPE, byte_encoding, vocabulary_path
from invoicelake.llm.words import bound_batches

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text without ``<|``: a backslash goes between the two, beside any that stand there already."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        start, end = encoding.n_vocab, encoding.n_vocab + 1
        after = encoding.encode_ordinary("\n")
        for batch in batches:
            roles, texts = ([x or "" for x in c.to_pylist()] for c in batch.columns[2:])
            heads = [[start, *encoding.encode_ordinary(escape_role(role) + "\n")] for role in roles]
            bodies = [encoding.encode_ordinary(escape(text)) for text in texts]
            learned = [len(body) if role == LEARNED_ROLE else 0 for role, body in zip(roles, bodies)]
            columns = [
                *batch.columns[:2],
                pa.array([h + b + [end] + after for h, b in zip(heads, bodies)], pa.list_(pa.int32())),
                pa.array([len(h) for h in heads], pa.int32()),
                pa.array(learned, pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turn", "ids", "head", "learned"])

    return run


def format_conversations(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """``conv_id, position, start, ids, loss_start, loss_end``: one row per turn, in order within a conversation.

    ``start`` counts the conversation's tokens before the turn.  The loss applies to
    its tokens from ``loss_start`` up to ``loss_end``, which is empty for turns that
    aren't the assistant's.  Null roles and texts are empty.  Rows go by turn, nulls
    first, and rows of one turn by their ids; repeated rows all count.  Rows without
    a conversation id form one conversation.
    """
    bound_batches(conversations.sparkSession)
    path = vocabulary_path(BYTE_BPE, folder)
    turns = conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _encode(path), "conv_id long, turn long, ids array<int>, head int, learned int"
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "ids")
    end = F.sum(F.size("ids").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        turns.select("*", F.row_number().over(order).alias("position"), end.alias("end"))
        .withColumn("start", F.col("end") - F.size("ids"))
        .withColumn("loss_start", F.col("start") + F.col("head"))
        .select("conv_id", "position", "start", "ids", "loss_start", (F.col("loss_start") + F.col("learned")).alias("loss_end"))
    )


class _Reader:
    """Digests of one conversation, read back from its tokens."""

    def __init__(self) -> None:
        self.turns, self.loss_chars, self.formatted_chars = 0, 0, 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def add(self, encoding, start: int, ids: list[int], loss_start: int, loss_end: int) -> None:
        mark = encoding.n_vocab
        if ids[0] != mark or ids.count(mark) != 1 or ids.count(mark + 1) != 1:
            raise ValueError("a turn must lie between its two control ids")
        close = ids.index(mark + 1)
        inside, after = encoding.decode(ids[1:close]), encoding.decode(ids[close + 1:])
        role, text = inside.split("\n", 1)
        learned = unescape(encoding.decode(ids[loss_start - start: loss_end - start]))
        self.turns += 1
        self.all_text.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        self.loss_text.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(START) + len(inside) + len(END) + len(after)


def _read_back(path: str):
    def rows(done: list[tuple[int | None, _Reader]]) -> pa.RecordBatch:
        columns = {
            "conv_id": pa.array([c for c, _ in done], pa.int64()),
            "n_turns": pa.array([r.turns for _, r in done], pa.int64()),
            "turns_sha256": pa.array([r.all_text.hexdigest() for _, r in done], pa.string()),
            "loss_chars": pa.array([r.loss_chars for _, r in done], pa.int64()),
            "loss_sha256": pa.array([r.loss_text.hexdigest() for _, r in done], pa.string()),
            "formatted_chars": pa.array([r.formatted_chars for _, r in done], pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, current = byte_encoding(path), None
        for batch in batches:
            done = []
            for conv_id, position, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 1:
                    done += [current] if current else []
                    current = conv_id, _Reader()
                current[1].add(encoding, *turn)
            yield rows(done)
        yield rows([current] if current else [])

    return run


def conversation_digests(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """Per conversation, read back from its tokens: turns, a digest of roles and texts, and of the text to learn from."""
    formatted = format_conversations(conversations, folder)
    return (
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            _read_back(vocabulary_path(BYTE_BPE, folder)),
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
