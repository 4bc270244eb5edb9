"""Write conversations as training text and prove that they can be read back.

A turn is written as ``<s>[INST]role[/INST]text</s>``.  After writing a turn, a deterministic parser
reads it back.  Where a role or text holds one of the template's own control
strings, the recovered turn differs from the source; such strings then get a backslash after their first
letter, one more than they have, until the parser returns the very same turn.
Reading takes one backslash away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import map_batches

START, MIDDLE, END = "<s>[INST]", "[/INST]", "</s>"
#: Letters after which a part of a long conversation is closed; only a longer turn makes a longer part.
PART_CHARS = 1 << 20

_PLAIN = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def parse_turns(text: str) -> list[tuple[str, str, int, int]]:
    """Role and text of every turn, and where its text lies; raises ValueError for text of another form."""
    turns, at = [], 0
    while at < len(text):
        found = _TURN.match(text, at)
        if not found:
            raise ValueError(f"no turn starts at {at}")
        turns.append((read_back(found[1]), read_back(found[2]), *found.span(2)))
        at = found.end()
    return turns


def read_back(text: str) -> str:
    """Undo one step of escaping."""
    return _ESCAPED.sub(r"\1\2", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as the parser recovers it, and where its text lies in it."""
    own, body = role, text
    for _ in range(3):
        whole = f"{START}{own}{MIDDLE}{body}{END}"
        try:
            turns = parse_turns(whole)
        except ValueError:
            turns = []
        if [t[:2] for t in turns] == [(role, text)]:
            return whole, turns[0][2], turns[0][3]
        own, body = _PLAIN.sub(r"\1\\\2\3", role), _PLAIN.sub(r"\1\\\2\3", text)
    raise ValueError("the turn can't be written reversibly")


def format_conversations(df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format all turns (``conv_id``, ``turn``, ``role``, ``text``) of every conversation in order.

    Returns ``conv_id``, ``part`` (0, 1 and so on: long conversations come in parts of whole turns),
    ``text`` and ``loss``, the spans of ``text`` that count for the training loss: the texts of ``trained_role``, as
    code points with exclusive ends.  Null roles and texts are empty; null turns come first; rows with the same
    turn number, repeated ones too, all stay, ordered by role and text; rows without ``conv_id`` form one conversation.
    Other columns are not read, and an empty table gives no conversations.  Rows stream through
    a task in order, so a very long conversation needs no more memory than a part of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, texts, loss, size = None, 0, [], [], 0

        def close() -> pa.RecordBatch:
            spans = pa.array([[{"start": a, "end": b} for a, b in loss]], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(texts)]), spans], names=["conv_id", "part", "text", "loss"])

        for batch in batches:
            for conversation, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if texts and (conversation != now or size >= PART_CHARS):
                    yield close()
                    part = part + 1 if conversation == now else 0
                    texts, loss, size = [], [], 0
                now = conversation
                whole, start, end = write_turn(role or "", text or "")
                if role == trained_role:
                    loss.append((size + start, size + end))
                texts.append(whole)
                size += len(whole)
        if texts:
            yield close()

    rows = df.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_batches(rows, run, "conv_id long, part int, text string, loss array<struct<start: long, end: long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up each.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask, and ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, began = None, False
        turns, trained, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        for batch in batches:
            done = []
            for conversation, text, loss in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if began and conversation != now:
                    done.append((now, counts[0], turns.hexdigest(), counts[1], trained.hexdigest(), counts[2]))
                    turns, trained, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                now, began = conversation, True
                for role, body, _, _ in parse_turns(text):
                    turns.update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                    counts[0] += 1
                for span in loss:
                    body = read_back(text[span["start"] : span["end"]])
                    trained.update(body.encode("utf-8", "surrogatepass"))
                    counts[1] += len(body)
                counts[2] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
        if began:
            last = (now, counts[0], turns.hexdigest(), counts[1], trained.hexdigest(), counts[2])
            yield pa.RecordBatch.from_arrays([pa.array([last[0]], pa.int64()), *(pa.array([x]) for x in last[1:])], names=names)

    rows = formatted.select("conv_id", "part", "text", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(rows, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
