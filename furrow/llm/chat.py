"""Conversations rendered once from the view of every participant.

In each view that participant is the assistant, and what they say is marked to
be trained on; all others are users under their names.  Long conversations are
rendered in parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.sinks import written
from furrow.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"
TURNS = 512  # turn numbers per part
CHARACTERS = 1_000_000  # a part beyond this goes on in a further piece
VIEWS = "conv_id long, speaker string, part long, piece int, n_turns int, text string, trained array<struct<begin:int,end:int>>"


def render_turn(role: str | None, text: str | None, speaker: str | None, shared: Sequence[str]) -> tuple[str, str, str]:
    """What comes before, in and after a turn; marks inside a text are broken up, so that no text can open a turn."""
    said = (text or "").replace("<|", "< |")
    name = " ".join((role or "unknown").replace("<|", "< |").split())
    heading = name if role in shared else "assistant" if role == speaker else f"user name={name}"
    return f"{START}{heading}\n", said + END, "\n"


def perspectives(spark: SparkSession, turns: DataFrame, shared: Sequence[str] = ("system",)) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) rendered for every participant, as rows of ``VIEWS``.

    * ``trained`` holds the character ranges of ``text`` that the speaker says, end marks included.
    * Roles in ``shared`` speak to everyone and get no view of their own; a conversation of only such roles has no row.
    * A NULL role is a participant named ``unknown``; a NULL text is empty; a NULL turn comes first.
    * Turns with a NULL conv_id are one conversation, whose views have a NULL conv_id.
    * Turns with equal numbers are ordered by role and text, and repeated rows are kept.
    * ``part`` is 0, or the number of ``TURNS`` turn numbers passed; pieces of a part follow each other.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    heard = F.col("role").isin(*shared) if shared else F.lit(False)
    speakers = turns.where(~F.coalesce(heard, F.lit(False))).select("conv_id", F.col("role").alias("speaker")).distinct()
    speakers = speakers.withColumnRenamed("conv_id", "heard_in")
    # A stored table, so that Spark can split a conversation with a large share of the turns.
    views = turns.join(written(spark, speakers, "speakers"), F.col("conv_id").eqNullSafe(F.col("heard_in")))
    part = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(0)).cast("long")
    keys = ["conv_id", "speaker", "part"]
    ordered = views.select("conv_id", "speaker", part.alias("part"), "turn", "role", "text").repartition(*keys)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
        types.append(pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))
        names = ["conv_id", "speaker", "part", "piece", "n_turns", "text", "trained"]
        done: list[tuple] = []
        key, piece, n, length, texts, trained = None, 0, 0, 0, [], []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for *new_key, _, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if n and (new_key != key or length >= CHARACTERS):
                    done.append((*key, piece, n, "".join(texts), trained))
                    piece, n, length, texts, trained = piece + 1, 0, 0, [], []
                if new_key != key:
                    key, piece = new_key, 0
                before, said, after = render_turn(role, text, key[1], shared)
                if role == key[1]:
                    trained.append({"begin": length + len(before), "end": length + len(before) + len(said)})
                texts += [before, said, after]
                n, length = n + 1, length + len(before) + len(said) + len(after)
            if done:  # at most one batch of turns, rendered
                yield batch_of(done)
                done = []
        if n:
            yield batch_of([(*key, piece, n, "".join(texts), trained)])

    return ordered.sortWithinPartitions(*keys, "turn", "role", "text").mapInArrow(render, VIEWS)


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return perspectives(spark, read_table(spark, root, "conversations"))
