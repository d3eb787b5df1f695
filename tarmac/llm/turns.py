"""Tables of chat turns (conv_id, turn, role, text), taken one conversation at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

#: Turns of the conversations that go into one Arrow batch of results, about.
BATCH_TURNS = 4_000


@dataclass
class Conversation:
    """The rows of one conversation, in order."""

    conv_id: int | None
    turns: list[int | None] = field(default_factory=list)
    roles: list[str | None] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)


def in_order(rows: DataFrame) -> DataFrame:
    """The turns of each conversation next to one another, by turn, then role, then text; nulls come first.

    Spark sorts and spills, so that a task holds one conversation at a time.
    """
    return (rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def each_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """The conversations of a task whose rows are :func:`in_order`; one may span several batches."""
    now = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield now
                now = Conversation(conv_id)
            now.turns.append(turn)
            now.roles.append(role)
            now.texts.append(text)
    if now is not None:
        yield now


def results(conversations: Iterator[Conversation], work: Callable[[Conversation], dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, in batches."""
    rows, turns = [], 0
    for one in conversations:
        rows.append(work(one))
        turns += len(one.turns)
        if turns >= BATCH_TURNS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, turns = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
