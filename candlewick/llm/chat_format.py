"""Formatting conversations as training text with a loss mask.

A template names the marks around a turn, the roles that may follow each other, and the roles whose text is
learnt. The role sequence runs through that state machine, and each turn becomes segments with a
loss flag. Control strings inside texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` maps a role, or ``START``, to the roles that may come next.

    All marks begin with ``opener``, whose two characters never stand together in an escaped text.
    """

    before: str = "<|im_start|>"
    after_role: str = "\n"
    after: str = "<|im_end|>\n"
    opener: str = "<|"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escaped(self, text: Column) -> Column:
        """Text with a backslash, or one more, inside each opener."""
        a, b = map(re.escape, self.opener)
        return F.regexp_replace(text, rf"{a}(\\*){b}", rf"{a}\\$1{b}")

    def unescaped(self, text: str) -> str:
        a, b = map(re.escape, self.opener)
        return re.sub(rf"({a})\\(\\*{b})", r"\1\2", text)


def format_turns(turns: DataFrame, template: ChatTemplate, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: conversation, turn, ``in_order`` and ``segments`` of text with a loss flag.

    The segments of a conversation's turns, in order, are its formatted text. Turns whose role may not
    follow the previous one are formatted too, with ``in_order`` false. Null roles and texts count as empty; turns
    with equal numbers are ordered by role and text. Line breaks in a role become blanks.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.translate(F.coalesce(role, F.lit("")), "\n", " ").alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    previous = F.lag("role", 1, START).over(Window.partitionBy("conversation").orderBy("turn", "role", "text"))
    allowed = F.create_map(*[x for state, following in template.follows.items() for x in (F.lit(state), F.lit(list(following)))])
    segment = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    return rows.select(
        "conversation", "turn",
        F.coalesce(F.array_contains(F.element_at(allowed, previous), F.col("role")), no).alias("in_order"),
        F.array(segment(F.concat(F.lit(template.before), template.escaped(F.col("role")), F.lit(template.after_role)), no),
                segment(template.escaped(F.col("text")), F.col("role").isin(*template.learnt)),
                segment(F.lit(template.after), no)).alias("segments"))


def read_back(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Digests of each conversation, parsed from its formatted text.

    Rows are sorted by conversation and pass through one at a time, so memory doesn't grow with the length of a
    conversation. Returns the number of turns, a digest of roles and texts, the length and digest of the text
    under the loss mask, the formatted length, in code points, and how many turns are out of order.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    rows = (formatted.select("conversation", "turn", whole.alias("whole"), learnt.alias("learnt"), "in_order")
            .repartition("conversation").sortWithinPartitions("conversation", "turn", "whole"))
    key, columns = formatted.schema["conversation"], ("conversation", "whole", "learnt", "in_order")
    numbers, digests = ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order"), ("turns_sha256", "loss_sha256")
    schema = StructType([key, *(StructField(n, LongType()) for n in numbers), *(StructField(d, StringType()) for d in digests)])
    marks = [re.escape(m) for m in (template.before, template.after_role, template.after)]
    turn = re.compile(f"{marks[0]}(.*?){marks[1]}(.*?){marks[2]}", re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begun = None, False
        counts, hashes = [0] * 4, [sha256(), sha256()]

        def row() -> tuple:
            return (current, *counts, *(h.hexdigest() for h in hashes))

        for batch in batches:
            done = []
            for conversation, text, loss, in_order in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                if not begun or conversation != current:
                    if begun:
                        done.append(row())
                    current, begun, counts, hashes = conversation, True, [0] * 4, [sha256(), sha256()]
                for role, content in turn.findall(text):
                    counts[0] += 1
                    hashes[0].update(f"{template.unescaped(role)}\n{template.unescaped(content)}\n".encode())
                for part in map(template.unescaped, loss):
                    counts[1] += len(part)
                    hashes[1].update(part.encode())
                counts[2] += len(text)
                counts[3] += not in_order
            if done:
                yield as_batch(done)
        if begun:
            yield as_batch([row()])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows])

    return rows.mapInArrow(run, schema)
