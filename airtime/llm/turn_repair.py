"""Repair the structure of logged conversations: find faulty turns and make the cheapest edits that mend the order of roles.

A turn's first fault counts: it is blank, repeats an earlier turn (role and text), or is truncated (does not end in ``.``,
``!`` or ``?``). ``block_tables`` chooses the edits by table lookup.

A conversation may hold a large part of a table. Turns are therefore sorted over all tasks and cut into runs of at most
``RUN`` turns. What a run does to the costs is a short list of numbers, one for each shape of the costs behind it. These
lists are joined from the end of a conversation, and the states between its runs from the start, so that no task needs more
of a conversation than one run and these lists.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.block_tables import GONE, ROLES, START, STATES, tables
from airtime.llm.common import stored

RUN_BITS = 13
SPACES = " \t\n\x0b\x0c\r"
_WHOLE, _TRUNCATED, _BLANK, _REPEATED = range(4)
#: Neighbouring roles that belong in a conversation.
_IN_ORDER = {(ROLES.index(a), ROLES.index(b)) for a, b in ("su", "ua", "au")}


def _ordered(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with ``at``, which grows along each conversation and by one from turn to turn within a task's part."""
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).where(F.col("conv_id").isNotNull())
    rows = (rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))
    fault = F.when(end == "", _BLANK).when(end.isin(".", "!", "?"), _WHOLE).otherwise(_TRUNCATED)
    return stored(rows.withColumns({"fault": fault, "digest": F.md5("text"), "run": F.shiftright("at", RUN_BITS)}), "turns")


def _runs(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``run``, ``start``, ``turns``: the turns of each run in order, as four times the role's number plus the fault."""
    again = (ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    fault = F.when((F.col("fault") != _BLANK) & (F.col("at") > F.col("first")), _REPEATED).otherwise(F.col("fault"))
    role = F.lit(ROLES.index("x"))
    for number, initial in enumerate(ROLES[:-1]):
        role = F.when(F.startswith("role", F.lit(initial)), number).otherwise(role)
    coded = (ordered.drop("text", "turn").join(again, ["conv_id", "role", "digest"], "left")
             .select("conv_id", "run", "at", (4 * role + fault).alias("code")))
    return stored(coded.groupBy("conv_id", "run").agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("t"))
                  .select("conv_id", "run", F.col("t.at")[0].alias("start"), F.col("t.code").alias("turns")), "runs")


def _known(codes: np.ndarray) -> np.ndarray:
    """The codes of turns as the block tables have them."""
    role, fault = codes // 4, codes % 4
    return np.where(fault >= _BLANK, GONE, 2 * role + fault)


def _edited(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``conv_id``, ``run``, ``edits`` (of each turn, with insertions) and ``cost``; and for each conversation ``disordered``,
    its neighbouring turns whose roles do not belong together."""
    longs = pa.list_(pa.int64())

    @F.arrow_udf("struct<shapes:array<bigint>,first:bigint,last:bigint,disordered:bigint>")
    def measure(turns: pa.Array) -> pa.Array:
        codes = [x.values.to_numpy() for x in turns]
        roles = [(c // 4).tolist() for c in codes]
        return pa.StructArray.from_arrays(
            [pa.array([tables().shapes_before(_known(c)) for c in codes], longs), pa.array([r[0] for r in roles]),
             pa.array([r[-1] for r in roles]), pa.array([sum(x not in _IN_ORDER for x in pairwise(r)) for r in roles])],
            ["shapes", "first", "last", "disordered"])

    @F.arrow_udf("struct<behind:array<bigint>,disordered:bigint>")
    def join_costs(runs_of_each: pa.Array) -> pa.Array:
        behind, disordered = [], []
        for found in runs_of_each:
            parts = found.as_py()
            shapes = [0]
            for part in reversed(parts[1:]):
                shapes.append(part["shapes"][shapes[-1]])
            behind.append(shapes[::-1])
            disordered.append(sum(p["disordered"] for p in parts)
                              + sum((a["last"], b["first"]) not in _IN_ORDER for a, b in pairwise(parts)))
        return pa.StructArray.from_arrays([pa.array(behind, longs), pa.array(disordered)], ["behind", "disordered"])

    @F.arrow_udf("array<struct<edits:array<string>,state:bigint,cost:bigint>>")
    def choose(turns: pa.Array, behind: pa.Array, is_first: pa.Array, is_last: pa.Array) -> pa.Array:
        """The edits for every state that may come before the run; for a first run, only the start."""
        out = []
        for codes, shape, first, last in zip(turns, behind.to_pylist(), is_first.to_pylist(), is_last.to_pylist()):
            known = _known(codes.values.to_numpy())
            out.append([dict(zip(("edits", "state", "cost"), tables().edits(known, shape, state, last)))
                        for state in ([START] if first else range(STATES))])
        return pa.array(out, pa.list_(pa.struct([("edits", pa.list_(pa.string())), ("state", pa.int64()), ("cost", pa.int64())])))

    @F.arrow_udf("array<bigint>")
    def join_states(states_of_each: pa.Array) -> pa.Array:
        """The place of the right choice in each run."""
        out = []
        for found in states_of_each:
            states = found.as_py()
            places = [0]
            for ends in states[:-1]:
                places.append(ends[places[-1]])
            out.append(places)
        return pa.array(out, longs)

    def in_order(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("run", *columns))).alias("r"))

    joined = stored(in_order(runs.select("conv_id", "run", measure("turns").alias("m")), "m")
                    .select("conv_id", F.col("r.run").alias("runs"), join_costs("r.m").alias("j")), "run-costs")
    behind = joined.select("conv_id", F.size("runs").alias("n"), F.posexplode(F.arrays_zip("runs", F.col("j.behind").alias("behind")))).select(
        "conv_id", F.col("col.runs").alias("run"), "col.behind", (F.col("pos") == 0).alias("first"), (F.col("pos") == F.col("n") - 1).alias("last"))
    chosen = stored(runs.join(behind, ["conv_id", "run"]).select(
        "conv_id", "run", "start", choose("turns", "behind", "first", "last").alias("choices")), "run-edits")
    right = (in_order(chosen.select("conv_id", "run", F.col("choices.state").alias("states")), "states")
             .select("conv_id", F.explode(F.arrays_zip(F.col("r.run").alias("run"), join_states("r.states").alias("place"))).alias("x"))
             .select("conv_id", "x.run", "x.place"))
    edits = (chosen.join(right, ["conv_id", "run"]).withColumn("c", F.element_at("choices", (F.col("place") + 1).cast("int")))
             .select("conv_id", "run", "start", "c.edits", "c.cost"))
    return stored(edits, "run-edits"), joined.select("conv_id", "j.disordered")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repair every conversation; returns a report on conversations and their turns.

    The report has one row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbouring turns whose roles do not belong together),
    ``cost`` and ``audit``, the letters of the edits in order. The turns have ``conv_id``, ``place`` (sorts a conversation),
    ``edit`` (K kept, R new role, D deleted, I inserted), ``role`` and ``text``; those not deleted are the repaired conversation.

    Turns are taken by number, null first, and equal numbers by role and text. Null roles and texts count as empty. Turns
    without a conversation id are left out. Other columns are ignored.
    """
    ordered = _ordered(turns, conv_id, turn, role, text)
    runs = _runs(ordered)
    edits, disorder = _edited(runs)

    numbers = (ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id")
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")))

    def having(fault: int):
        return F.sum(F.size(F.filter("turns", lambda x: x % 4 == fault))).cast("bigint")

    faults = runs.groupBy("conv_id").agg(having(_BLANK).alias("blank"), having(_REPEATED).alias("duplicate"),
                                         having(_TRUNCATED).alias("truncated"))
    letters = F.regexp_replace(F.array_join("edits", ""), "[a-z]", "")
    audits = (edits.select("conv_id", "run", "cost", letters.alias("letters")).groupBy("conv_id")
              .agg(F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("run", "letters"))).alias("a"))
              .select("conv_id", "cost", F.array_join("a.letters", "").alias("audit")))
    report = (numbers.join(faults, "conv_id").join(disorder.withColumnRenamed("disordered", "illegal"), "conv_id").join(audits, "conv_id")
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    own = F.element_at("edits", (F.col("at") - F.col("start") + 1).cast("int"))
    named = F.when(F.endswith("e", F.lit("u")), "user").otherwise("assistant")
    letter = F.left("e", F.lit(1))
    mended = (ordered.select("conv_id", "run", "at", "role", "text").join(edits.drop("cost"), ["conv_id", "run"])
              .select("conv_id", "at", "role", "text", F.posexplode(F.regexp_extract_all(own, F.lit("[A-Z][a-z]?"), F.lit(0))).alias("step", "e"))
              .select("conv_id", F.struct("at", "step").alias("place"), letter.alias("edit"),
                      F.when(letter.isin("K", "D"), F.col("role")).otherwise(named).alias("role"),
                      F.when(letter == "I", "").otherwise(F.col("text")).alias("text")))
    return report, mended


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``sha256`` of each conversation written as ``role:text`` lines, from turns with ``place``, ``role`` and ``text``.

    Each conversation is hashed as it streams by in order, so its text is never held as a whole.
    """
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))

    def digest(batches):
        now, state = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if state is None or key != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            if done:
                yield packed(done)
        if state is not None:
            yield packed([(now, state.hexdigest())])

    def packed(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": k, "sha256": v} for k, v in done])

    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "line").mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"))
