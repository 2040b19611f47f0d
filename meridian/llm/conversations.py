"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Each turn of a damaged one can be kept, deleted or
given the role that fits, and turns can be inserted. Blank and repeated turns
have to be deleted, and keeping a truncated one costs extra.

The cheapest edits come from a dynamic programme over the four states in which a
conversation can be (nothing yet, or after a system, user or assistant turn).
A conversation is cut into blocks of about the square root of its length. Only
the costs at the ends of blocks are stored: each block is reduced to the costs
between its end states, a pass over these gives the costs from every block's end
on, and then each block works out its own inner costs again and walks forward
through them. So no task ever holds the turns of a long conversation together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.ordering import numbered
from meridian.session import work_folder

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
BLOCK = 1000  # the least turns in a block
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = (USER, USER, ASSISTANT, USER)  # the state after a turn whose role is chosen to fit
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# A turn's code is its role's state (0 for other roles) plus 4 if it is truncated or 8 if it has to go.
CUT, GONE = 4, 8
NEVER = 1 << 40
Costs = tuple[int, ...]


def _inserting(costs: Sequence[int]) -> Costs:
    """The costs from each state if turns may be inserted first; more than two never pay."""
    return tuple(min(costs[s], INSERT + costs[NEXT[s]], 2 * INSERT + costs[NEXT[NEXT[s]]]) for s in range(4))


END = _inserting((0, NEVER, NEVER, 0))


def _turn_edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn in ASCII order: letter, cost and the state that follows."""
    edits = [("D", DELETE, state)]
    if code < GONE:
        extra, role = TRUNCATED * (code >= CUT), code % CUT
        if (state, role) in FOLLOWS:
            edits.append(("K", KEEP + extra, role))
        edits.append(("R", REROLE + extra, NEXT[state]))
    return edits


EDITS = [[_turn_edits(code, state) for state in range(4)] for code in range(GONE + CUT)]


def costs_before(codes: Sequence[int], after: Costs) -> list[Costs]:
    """The least costs from each state on, before every turn and, last, after all of them."""
    costs = [after]
    for code in reversed(codes):
        after = _inserting([min(cost + after[then] for _, cost, then in edits) for edits in EDITS[code]])
        costs.append(after)
    return costs[::-1]


def walk(codes: Sequence[int], costs: Sequence[Costs], state: int, last: bool) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits from a state on, and the state at the end."""
    letters = []
    for i, code in enumerate(codes):
        while True:
            least = costs[i][state]
            tight = [(letter, then) for letter, cost, then in EDITS[code][state] if cost + costs[i + 1][then] == least]
            insert = INSERT + costs[i][NEXT[state]] == least
            if insert and (not tight or tight[0][0] > "I"):
                letters.append("I")
                state = NEXT[state]
                continue
            letters.append(tight[0][0])
            state = tight[0][1]
            break
    while last and costs[-1][state]:
        letters.append("I")
        state = NEXT[state]
    return "".join(letters), state


def _marked(turns: DataFrame) -> DataFrame:
    """All turns with their place and size of conversation, the fault that counts, and their code."""
    text, role = F.coalesce(F.col("text").cast("string"), F.lit(" ")), F.coalesce(F.col("role").cast("string"), F.lit(" "))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumns({"_head": F.left("text", F.lit(100)), "_hash": F.xxhash64("text")})  # long texts would burden the sort
    turns = numbered(turns, "conv_id", ["turn", "role", "_head", "_hash"]).drop("_head", "_hash")
    spark, folder = turns.sparkSession, work_folder(turns.sparkSession, "conversations")
    turns.write.parquet(f"{folder}/turns")
    turns = spark.read.schema(turns.schema).parquet(f"{folder}/turns")
    # A turn is no repeat if it is the first of its kind; looked up by place, so that no frequent turn is joined.
    firsts = turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("conv_id", "at", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(*".!?"), "truncated")
    initial = F.left("role", F.lit(1))
    code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    code += F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), GONE).otherwise(0)
    before = turns.select("conv_id", (F.col("at") + 1).alias("at"), initial.alias("before"))
    illegal = ~F.concat("before", initial).isin("su", "ua", "au")
    marked = turns.join(firsts, ["conv_id", "at"], "left").join(before, ["conv_id", "at"], "left")
    marked = marked.withColumn("fault", fault).withColumn("code", code.cast("int")).withColumn("illegal", illegal).drop("first", "before")
    marked.write.parquet(f"{folder}/marked")
    return spark.read.schema(marked.schema).parquet(f"{folder}/marked")


def _sorted_list(order: str, *columns: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(order, *columns)))


def _edits(marked: DataFrame, block: int) -> DataFrame:
    """For each block of a conversation: its ``first`` place and ``codes``, the ``state`` before it, its ``edits`` and the ``cost`` from there on."""
    spark, folder = marked.sparkSession, work_folder(marked.sparkSession, "conversations")
    most = marked.agg(F.max("size")).first()[0] or 1
    block = max(block, int(most**0.5) + 1)
    blocks = marked.groupBy("conv_id", F.expr(f"at div {block}").alias("block"), "size").agg(_sorted_list("at", "code").alias("codes")).withColumn("codes", F.col("codes.code"))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(blocks.schema).parquet(f"{folder}/blocks")
    number = blocks.schema["conv_id"].dataType.simpleString()

    def reduce(batches):  # a block's costs between its end states
        units = [tuple(0 if s == end else NEVER for s in range(4)) for end in range(4)]
        for batch in batches:
            costs = [[c for unit in units for c in costs_before(codes, unit)[0]] for codes in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(costs, pa.list_(pa.int64()))], names=["conv_id", "block", "costs"])

    def checkpoints(batches):  # the costs from each block's end on
        for batch in batches:
            for i, steps in enumerate(batch.column("steps").to_pylist()):
                after, rows = END, []
                for step in reversed(steps):
                    rows.append((step["block"], after))
                    after = tuple(min(min(step["costs"][4 * end + s] + after[end] for end in range(4)), NEVER) for s in range(4))
                ids = pa.array([batch.column("conv_id")[i].as_py()] * len(rows), batch.column("conv_id").type)
                yield pa.RecordBatch.from_arrays([ids, pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["conv_id", "block", "after"])

    def walks(batches):  # from the first state, or from each if it isn't known yet
        item = pa.struct([("edits", pa.string()), ("then", pa.int32()), ("cost", pa.int64())])
        for batch in batches:
            out = []
            for codes, at, size, after in zip(*(batch.column(c).to_pylist() for c in ("codes", "block", "size", "after")), strict=True):
                costs = costs_before(codes, tuple(after or END))
                last = (at + 1) * block >= size
                found = [walk(codes, costs, state, last) if costs[0][state] < NEVER else ("", 0) for state in range(4 if at else 1)]
                out.append([{"edits": edits, "then": then, "cost": costs[0][state]} for state, (edits, then) in enumerate(found)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "block", "codes")), pa.array(out, pa.list_(item))], names=["conv_id", "block", "codes", "walks"])

    long = blocks.where(F.col("size") > block).mapInArrow(reduce, f"conv_id {number}, block long, costs array<long>")
    ends = long.groupBy("conv_id").agg(_sorted_list("block", "costs").alias("steps")).mapInArrow(checkpoints, f"conv_id {number}, block long, after array<long>")
    walked = blocks.join(ends, ["conv_id", "block"], "left").mapInArrow(walks, f"conv_id {number}, block long, codes array<int>, walks array<struct<edits:string,then:int,cost:long>>")
    walked.write.parquet(f"{folder}/walks")
    walked = spark.read.schema(walked.schema).parquet(f"{folder}/walks")

    def chain(batches):  # the state before each block
        for batch in batches:
            for i, steps in enumerate(batch.column("steps").to_pylist()):
                state, states = START, []
                for step in steps:
                    states.append(state)
                    state = step["thens"][state]
                ids = pa.array([batch.column("conv_id")[i].as_py()] * len(steps), batch.column("conv_id").type)
                yield pa.RecordBatch.from_arrays([ids, pa.array([s["block"] for s in steps], pa.int64()), pa.array(states, pa.int32())], names=["conv_id", "block", "state"])

    several = walked.join(ends.select("conv_id", "block"), ["conv_id", "block"]).select("conv_id", "block", F.col("walks.then").alias("thens"))
    states = several.groupBy("conv_id").agg(_sorted_list("block", "thens").alias("steps")).mapInArrow(chain, f"conv_id {number}, block long, state int")
    found = walked.join(states, ["conv_id", "block"], "left").withColumn("state", F.coalesce("state", F.lit(START)))
    found = found.select("conv_id", (F.col("block") * block).alias("first"), "codes", "state", F.col("walks")[F.col("state")].alias("walk"))
    found.select("conv_id", "first", "codes", "state", "walk.edits", "walk.cost").write.parquet(f"{folder}/edits")
    return spark.read.parquet(f"{folder}/edits")


class Repair(NamedTuple):
    """``report``: a row per conversation. ``turns``: the repaired ones, ordered by ``at`` and ``step``."""

    report: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, block: int = BLOCK) -> Repair:
    """Finds and applies the cheapest edits to the turns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by ``turn``, nulls first, and by role and text where it ties.
    A null role or text counts as a blank. The first fault of a turn counts: blank,
    duplicate (its role and text came before) or truncated (no final ``.!?``).

    The report holds ``conv_id``, ``gaps`` (numbers missing between the first and
    last turn), the faults ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (turns
    that may not follow the one before), the ``cost`` and the edits as ``audit``:
    (K)eep, (R)ename the role, (D)elete and (I)nsert, the ASCII-least of the
    cheapest. Turns without ``conv_id`` are left out; other columns are ignored.
    """
    marked = _marked(turns)
    edits = _edits(marked, block)
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    counts = marked.groupBy("conv_id").agg(gaps, *faults, F.count_if("illegal").alias("illegal"))
    audits = edits.groupBy("conv_id").agg(F.min(F.struct("first", "cost")).cost.alias("cost"), _sorted_list("first", "edits").alias("e"))
    report = counts.join(audits, "conv_id").select(*counts.columns, "cost", F.array_join("e.edits", "").alias("audit"))

    def apply(batches):
        for batch in batches:
            ids, places, steps, letters, roles = [], [], [], [], []
            for i, (first, state, found) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("first", "state", "edits")), strict=True)):
                at = first
                codes = batch.column("codes")[i].as_py()
                for step, letter in enumerate(found):
                    if letter != "D":
                        state = codes[at - first] % CUT if letter == "K" else NEXT[state]
                        ids.append(i), places.append(at), steps.append(step), letters.append(letter), roles.append(ROLES[state])
                    at += letter != "I"
            columns = [batch.column("conv_id").take(pa.array(ids, pa.int64())), pa.array(places, pa.int64()), pa.array(steps, pa.int32()), pa.array(letters, pa.string()), pa.array(roles, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "at", "step", "edit", "fitting"])

    number = marked.schema["conv_id"].dataType.simpleString()
    left = edits.mapInArrow(apply, f"conv_id {number}, at long, step int, edit string, fitting string")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("fitting")).alias("role")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")
    return Repair(report, left.join(marked.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select("conv_id", "at", "step", role, text))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines.

    A hash reads its input in order, so one task reads a whole conversation; it
    never holds more than a batch of it.
    """
    lines = turns.select("conv_id", "at", "step", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")

    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            kind = batch.column("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()], pa.string())], names=["conv_id", "sha256"])

    return lines.select("conv_id", "line").mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
