"""Find and repair broken conversations: lost, empty, repeated and cut-off turns, and roles out of turn.

Turns are judged and numbered with window functions.  Only one letter a turn is
gathered per conversation to find the cheapest edits; these go back to the
turns as rows, so texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.storage import stored
from delaycast.llm.turns import repair, roles_after

SPACES = r"\x20\x09-\x0D"
ROW = 4096  # letters, and edits, in a row


def judged_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each: blank, duplicate, truncated or null.

    Turns stand in the order of turn, null first, and of role and text where
    that is equal.  A null role or text counts as one space.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text"))
    rows = rows.withColumns({"initial": F.substring("role", 1, 1), "words": F.md5("text")})
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    alike = Window.partitionBy("conv_id", "role", "words").orderBy(order[0])
    rows = rows.withColumn("again", F.row_number().over(alike) > 1)
    fault = (F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated"))
    inside = Window.partitionBy("conv_id").orderBy(*order)
    pair = F.concat(F.lag("initial").over(inside), F.col("initial"))
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
                       F.row_number().over(inside).cast("long").alias("place"))


def conversation_reports(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that repair it, from ``judged_turns``.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit:
    a letter per edit, D for deleted, I for inserted, K for kept, R for a changed role.
    """
    role = F.substring("role", 1, 1)
    own = F.when(role.isin("u", "a", "s"), role).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(own)).otherwise(own)
    rows = turns.withColumns({"letter": letter, "part": F.floor(F.col("place") / ROW)})
    joined = lambda place, value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda pair: pair[value]), "")
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    parts = rows.groupBy("conv_id", "part").agg(
        joined("place", "letter").alias("letters"), F.count_if("illegal").alias("illegal"), *counts)
    distinct = turns.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    sums = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")]
    whole = parts.groupBy("conv_id").agg(joined("part", "letters").alias("letters"), *sums).join(distinct, "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits = zip(*map(repair, batch.column("letters").to_pylist()), strict=True) if batch.num_rows else ((), ())
            kept = batch.drop_columns(["letters"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string())], [*kept.schema.names, "cost", "audit"])

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.select("letters", *names).mapInArrow(run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of all conversations after their edits: conv_id, place, role, text; inserted ones have an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conversation, audit in zip(batch.column("conv_id"), batch.column("audit").to_pylist(), strict=True):
                old = new = 0
                rows = []
                for letter, role in zip(audit, roles_after(audit), strict=True):
                    old, new = old + (letter != "I"), new + (letter != "D")
                    if letter != "D":
                        rows.append((None if letter == "I" else old, new, None if letter == "K" else role))
                for first in range(0, len(rows), ROW):
                    columns = list(zip(*rows[first:first + ROW], strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conversation.as_py()] * len(columns[0]), batch.schema.field("conv_id").type),
                         pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                        ["conv_id", "old", "place", "new_role"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = reports.select("conv_id", "audit").mapInArrow(run, f"conv_id {kind}, old long, place long, new_role string")
    texts = turns.select("conv_id", F.col("place").alias("old"), "role", "text")
    return edits.join(texts, ["conv_id", "old"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines of role:text: conv_id, sha256.

    A digest depends on all lines in their order, so a conversation passes
    through one task, line by line.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line"), strict=True):
                if digest is not None and conversation == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                digest.update(line.as_buffer())
            yield rows(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if digest is not None:
            yield rows([(current, digest.hexdigest())], kind)

    def rows(found: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of conversations (conv_id, turn, role, text; further columns don't matter).

    Turns without a conv_id are left out, as nothing tells what they belong to.
    """
    judged = stored(judged_turns(turns.where("conv_id is not null")), "judged-turns")
    reports = stored(conversation_reports(judged), "conversation-reports")
    return reports, repaired_turns(judged, reports)
