"""Conversations as training texts, with a mask of what the model should learn to write.

A compiled template renders each conversation. Texts and roles are escaped, so
that nothing a user writes can pass for a mark of the format, and can be read
back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.template import compile_template
from tarmac.llm.turns import Conversation, each_conversation, in_order, results

#: What begins a mark of this format, and marks that tokenizers of chat models know.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

#: Every turn names its role; what an assistant says is learned.
TEMPLATE = """\
{% for turn in messages -%}
<|role|>{{ turn.role | escape }}<|text|>
{%- if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif -%}
<|end|>
{% endfor %}"""

_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
# A control string, with any number of backslashes after its first character.
_CONTROL = "(" + "|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS) + ")"
_PLAIN, _ESCAPED = re.compile(_CONTROL), re.compile(_CONTROL.replace(r"\\*", r"\\+"))


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda found: found[0][1:], text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render every conversation: conv_id, formatted and learned, the character ranges (first, end) under the loss.

    ``turns`` has conv_id, turn, role and text; the template sees them as the
    list ``messages``, by turn, then role, then text, nulls first. Null roles and
    texts are empty, repeated rows are turns of their own, and other columns are
    ignored. A conversation is one text and must fit one row.
    """
    compile_template(template, {"escape": escape})  # a malformed template fails here, not in a task

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})

        def one(c: Conversation) -> dict:
            text, learned = write(messages=[{"role": r or "", "text": t or ""} for r, t in zip(c.roles, c.texts)])
            return {"conv_id": c.conv_id, "formatted": text, "learned": [{"first": a, "end": b} for a, b in learned]}

        return results(each_conversation(batches), one, schema)

    span = pa.struct([("first", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(span))])
    return in_order(turns).mapInArrow(render, "conv_id bigint, formatted string, learned array<struct<first: int, end: int>>")


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Read texts in the format of :data:`TEMPLATE` back.

    Returns conv_id, turns (role, text) and learned, all text under the loss.
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, learned = batch["formatted"].to_pylist(), batch["learned"].to_pylist()
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)] for text in texts]
            told = ["".join(unescape(text[s["first"]:s["end"]]) for s in spans) for text, spans in zip(texts, learned)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(turns, pa.list_(turn)), pa.array(told, pa.string()), batch["formatted"]],
                                             ["conv_id", "turns", "learned", "formatted"])

    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        read, "conv_id bigint, turns array<struct<role: string, text: string>>, learned string, formatted string")


def format_report(turns: DataFrame) -> DataFrame:
    """Sizes and digests of each conversation's turns and learned text, as read back from its formatted text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_formatted(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
