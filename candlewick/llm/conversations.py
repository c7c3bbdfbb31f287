"""Repair the turn order of conversations at the least cost.

Every message is kept, given another role or deleted, and empty messages may be inserted, until the roles read
system (optional), then user and assistant in turn. The cheapest edits are a shortest path, found by a
backward Viterbi pass. Long conversations are cut into chunks that are worked on side by side: a chunk
starts from a guess of the costs behind it, and is run again with its neighbour's result until the costs
differ from those it assumed by a constant only, which changes no choice.
"""

from __future__ import annotations

import hashlib
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.components import join_hot
from candlewick.workspace import ship_package, written

#: What has been written so far: nothing, or last a message of the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # whose message has to follow, if not the system's at the start
ROLES = ("", "system", "user", "assistant")
Costs = tuple[int, int, int, int]  # to finish the conversation from each of these states
FINISHED: Costs = (0, 4, 2, 0)
GUESS: Costs = (0, 0, 0, 0)
LEGAL = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"


def ways(code: str, state: int, after: Costs) -> list[tuple[str, int, int]]:
    """(edit, its cost, state after it) of a message. Its code is the first letter of its role (``o`` for any other role),
    in upper case if the text is cut off, or ``x`` if it has to go."""
    found = [("D", 3, state)]
    if code != "x":
        cut, role = code.isupper(), code.lower()
        if role == "s" and state == NOTHING:
            found.append(("K", cut, SYSTEM))
        elif role == ("a" if state == USER else "u"):
            found.append(("K", cut, NEXT[state]))
        found.append(("R", 2 + cut, NEXT[state]))
    return found


@cache
def costs_at(code: str, after: Costs) -> Costs:
    """The costs before a message from those after it; messages may be inserted before it."""
    own = [min(cost + after[to] for _, cost, to in ways(code, state, after)) for state in range(4)]
    user, assistant = min(own[USER], 2 + own[ASSISTANT]), min(own[ASSISTANT], 2 + own[USER])
    return min(own[NOTHING], 2 + user), min(own[SYSTEM], 2 + user), user, assistant


@cache
def before(code: str, after: Costs) -> Costs:
    """``costs_at`` less the smallest of them: few such costs exist, so each is worked out once, and a difference
    of two by a constant, which changes no choice, disappears."""
    costs = costs_at(code, after)
    return tuple(c - min(costs) for c in costs)


@cache
def best(code: str, state: int, after: Costs) -> tuple[str, int, int]:
    """(edits at a message, their cost, state after them): the cheapest, and of those the first in alphabetical order."""
    costs = costs_at(code, after)
    options = [w for w in ways(code, state, after) if w[1] + after[w[2]] == costs[state]]
    if 2 + costs[NEXT[state]] == costs[state]:
        options.append(("I", 2, NEXT[state]))
    edit, cost, to = min(options)
    if edit == "I":
        edits, more, to = best(code, to, after)
        return "I" + edits, cost + more, to
    return edit, cost, to


def costs_before(codes: str, after: Costs) -> Costs:
    """The costs before the first of several messages."""
    for code in reversed(codes):
        after = before(code, after)
    return after


def costs_again(codes: str, assumed: Costs, found: Costs, after: Costs) -> Costs:
    """``costs_before(codes, after)``, where ``assumed`` has led to ``found``: it ends where the two runs meet."""
    for code in reversed(codes):
        if assumed == after:
            return found
        assumed, after = before(code, assumed), before(code, after)
    return after


def trace(codes: str, state: int, after: Costs, last: bool = True) -> tuple[list[str], int, int]:
    """(edits at each message, their cost, state after them) of the cheapest way from ``state``; messages missing at the
    end are inserted after the ``last`` one."""
    behind = [after]
    for code in reversed(codes[1:]):
        behind.append(before(code, behind[-1]))
    edits, total = [], 0
    for code, after in zip(codes, reversed(behind)):
        edit, cost, state = best(code, state, after)
        edits.append(edit)
        total += cost
    while last and state in (SYSTEM, USER):
        edits[-1] += "I"
        total, state = total + 2, NEXT[state]
    return edits, total, state


def _faults(rows: DataFrame) -> DataFrame:
    """(who, message, codes, blank, duplicate, truncated) of each distinct message: copies at one place are one row, with a
    code each. Texts stay behind; their digest stands for them."""
    end = F.rtrim("text", F.lit(WHITE))
    rows = rows.select("who", "turn", "role", F.unhex(F.md5("text")).alias("key"), (end == "").alias("blank"),
                       (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("cut"))
    rows = rows.groupBy("who", "turn", "role", "key", "blank", "cut").agg(F.count("*").cast("int").alias("copies"))
    at = F.struct(F.col("turn").isNotNull().alias("set"), "turn")
    again = rows.groupBy("who", "role", "key").agg(F.min(at).alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    rows = join_hot(rows, again, ["who", "role", "key"], "left").withColumn("again", F.coalesce(at > F.col("first"), F.lit(False)))
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    code = F.when(F.col("blank") | F.col("again"), "x").when(F.col("cut"), F.upper(role)).otherwise(role)
    return rows.select(
        "who", F.struct("turn", "role", "key").alias("message"), F.concat(code, F.repeat(F.lit("x"), F.col("copies") - 1)).alias("codes"),
        F.when(F.col("blank"), F.col("copies")).otherwise(0).cast("long").alias("blank"),
        F.when(F.col("blank"), 0).otherwise(F.col("copies") - 1 + F.col("again").cast("int")).cast("long").alias("duplicate"),
        (~F.col("blank") & ~F.col("again") & F.col("cut")).cast("long").alias("truncated"))


def _chunks(messages: DataFrame) -> DataFrame:
    """(who, chunk, codes, messages, first, last, illegal): neighbouring messages of one conversation, at most one Arrow batch,
    with the first letters of the outer roles and how many neighbours' roles may not follow each other.

    Sorted ranges are dealt to the tasks, so a conversation of any length is spread over many of them.
    """
    order = ["who", F.col("message.turn").asc_nulls_first(), "message.role", "message.key"]
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = messages.select("who", "message", "codes").repartitionByRange(tasks, *order).sortWithinPartitions(*order)

    def cut(batches):
        for number, batch in enumerate(batches):
            who, part = batch.column(0).to_pylist(), batch.column(3)
            codes, initials = batch.column(2).to_pylist(), [r[:1] for r in pc.struct_field(batch.column(1), "role").to_pylist()]
            starts = [i for i in range(len(who)) if not i or who[i] != who[i - 1]]
            ends = [*starts[1:], len(who)]
            illegal = [sum(len(codes[i]) - 1 for i in range(a, b)) + sum(x + y not in LEGAL for x, y in zip(initials[a:b], initials[a + 1:b]))
                       for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(starts)), pa.array([(part[0].as_py() << 32) + number] * len(starts), pa.int64()),
                pa.array(["".join(codes[a:b]) for a, b in zip(starts, ends)]),
                pa.ListArray.from_arrays(pa.array([*starts, len(who)], pa.int32()), _numbered(batch.column(1), codes)),
                pa.array([initials[a] for a in starts]), pa.array([initials[b - 1] for b in ends]), pa.array(illegal, pa.int64())],
                names=["who", "chunk", "codes", "messages", "first", "last", "illegal"])

    who, turn = (dict(messages.select(c).dtypes)[n] for c, n in (("who", "who"), ("message.turn", "turn")))
    return dealt.select("*", F.spark_partition_id().alias("part")).mapInArrow(
        cut, f"who {who}, chunk long, codes string, messages array<struct<turn: {turn}, role: string, key: binary, codes: int>>, "
             "first string, last string, illegal long")


def _numbered(messages: pa.StructArray, codes: list[str]) -> pa.StructArray:
    fields = [pc.struct_field(messages, name) for name in ("turn", "role", "key")]
    return pa.StructArray.from_arrays([*fields, pa.array(map(len, codes), pa.int32())], names=["turn", "role", "key", "codes"])


def _settled(chunks: DataFrame) -> DataFrame:
    """(who, chunk, after, state, more) for chunks of conversations that have several: the costs behind the chunk, what was
    written before it, and whether more chunks follow.

    In a first pass all chunks start from a guess; then those whose neighbour found other costs than they
    assumed run again, until none is left.
    """
    several = chunks.groupBy("who").agg(F.count("*").alias("n")).where("n > 1").select("who")
    along = Window.partitionBy("who").orderBy("chunk")
    parts = chunks.select("who", "chunk", "codes").join(several, "who")
    parts = parts.withColumn("more", F.lead("chunk").over(along).isNotNull())
    as_array = lambda costs: F.array(*map(F.lit, costs)).cast("array<int>")
    parts = parts.select("*", F.when(F.col("more"), as_array(GUESS)).otherwise(as_array(FINISHED)).alias("after"),
                         *[F.lit(None).cast("array<int>").alias(name) for name in ("assumed", "found")])

    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                after = tuple(row["after"])
                if row["found"] is None:
                    row["found"] = costs_before(row["codes"], after)
                elif row["assumed"] != row["after"]:
                    row["found"] = costs_again(row["codes"], tuple(row["assumed"]), tuple(row["found"]), after)
                row["assumed"] = after
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    while True:
        parts = written(parts.mapInArrow(run, parts.schema), "conversation_costs")
        neighbour = F.coalesce(F.lead("found").over(along), as_array(FINISHED))
        parts = parts.withColumn("after", neighbour)
        if parts.where("after <> assumed").isEmpty():
            break

    def enter(batches):
        who, state = None, NOTHING
        for batch in batches:
            states = []
            for row in batch.to_pylist():
                state = state if row["who"] == who else NOTHING
                who = row["who"]
                states.append(state)
                state = int(row["ends"][state])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(states, pa.int32())], names=["who", "chunk", "after", "more", "state"])

    def cross(batches):
        for batch in batches:
            ends = ["".join(str(trace(row["codes"], state, tuple(row["after"]), False)[2]) for state in range(4)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ends)], names=["who", "chunk", "after", "more", "ends"])

    kind = dict(chunks.dtypes)["who"]
    fields = f"who {kind}, chunk long, after array<int>, more boolean"
    ends = parts.select("who", "chunk", "after", "more", "codes").mapInArrow(cross, f"{fields}, ends string")
    return ends.repartition("who").sortWithinPartitions("who", "chunk").mapInArrow(enter, f"{fields}, state int")


class Repair(NamedTuple):
    conversations: DataFrame
    messages: DataFrame


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repair:
    """The cheapest repair of every conversation in ``rows``, and the messages it leaves.

    ``conversations`` has one row per conversation: (id, gaps, blank, duplicate, truncated, illegal, cost, audit).
    A message's first fault counts: no visible character, role and text of an earlier message, or no full
    stop, exclamation or question mark at the end. ``gaps`` are turn numbers missing between the smallest and
    the largest, and ``illegal`` counts neighbours whose roles may not follow each other. To keep a message costs
    0, to give it the role of user or assistant 2, to delete it 3, and to insert an empty one 2; cut-off
    messages that stay cost 1 more; blank and repeated ones have to go. ``audit`` has the first letters of the
    edits in order; of equally cheap repairs the alphabetically first is taken.

    ``messages`` has what stays: (id, place array<long>, role, text), ordered by ``place`` within a conversation.

    Messages are taken by turn, null turns first, and those of one turn by role and a digest of the text. A
    null role or text counts as one space, a null id is an id like any other, an empty table gives empty
    results, and other columns of ``rows`` are ignored.
    """
    ship_package(rows.sparkSession)
    space = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = rows.select(F.struct(F.col(conv_col).alias("id")).alias("who"), F.col(turn_col).alias("turn"),  # equal structs may hold nulls
                       space(role_col).alias("role"), space(text_col).alias("text"))
    faults = written(_faults(rows), "conversation_faults")
    chunks = written(_chunks(faults), "conversation_chunks")
    parts = chunks.join(_settled(chunks), ["who", "chunk"], "left")

    def edit(batches):
        for batch in batches:
            message = batch.schema.field("messages").type.value_type
            kept_type, out = pa.list_(pa.struct([("new", pa.string()), ("message", message)])), []
            for row in batch.to_pylist():
                state = row["state"] or NOTHING
                edits, cost, _ = trace(row["codes"], state, tuple(row["after"] or FINISHED), not row["more"])
                out.append({"edits": "".join(edits), "cost": cost, "kept": _kept(row["messages"], edits, state)})
            new = pa.RecordBatch.from_pylist(out, pa.schema([("edits", pa.string()), ("cost", pa.int64()), ("kept", kept_type)]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *new.columns], names=[*fields, "edits", "cost", "kept"])

    fields = ["who", "chunk", "first", "last", "illegal"]
    turn = dict(rows.dtypes)["turn"]
    kept = f"array<struct<new: string, message: struct<turn: {turn}, role: string, key: binary, codes: int>>>"
    edited = written(parts.select(*fields, "codes", "messages", "after", "state", "more").mapInArrow(
        edit, f"who {dict(rows.dtypes)['who']}, chunk long, first string, last string, illegal long, edits string, cost long, kept {kept}"), "conversation_edits")

    along = F.array_sort(F.collect_list(F.struct("chunk", "edits", "first", "last")))
    pair = lambda x, i: F.when(i > 0, F.concat(F.element_at("parts", i)["last"], x["first"]))
    seams = F.size(F.filter(F.transform("parts", pair), lambda p: ~p.isin(*LEGAL)))
    found = edited.groupBy("who").agg(along.alias("parts"), F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"))
    turns = faults.groupBy("who").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.coalesce(F.max("message.turn") - F.min("message.turn") + 1 - F.count_distinct("message.turn"), F.lit(0)).cast("long").alias("gaps"))
    conversations = turns.join(found, "who").select(
        F.col("who.id").alias(conv_col), "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + seams).alias("illegal"), "cost",
        F.array_join(F.transform("parts", lambda p: p["edits"]), "").alias("audit"))

    left = edited.select("who", "chunk", F.posexplode("kept").alias("at", "kept")).select("who", F.array("chunk", F.col("at").cast("long")).alias("place"), "kept.*")
    texts = rows.select(F.struct("who", F.struct("turn", "role", F.unhex(F.md5("text")).alias("key")).alias("message")).alias("source"), "text")
    texts = texts.groupBy("source").agg(F.first("text").alias("text"))
    own = left.where("message IS NOT NULL").withColumn("source", F.struct("who", F.struct("message.turn", "message.role", "message.key").alias("message"))).join(texts, "source")
    made = left.where("message IS NULL").withColumn("text", F.lit(""))
    columns = [F.col("who.id").alias(conv_col), "place", F.col("new").alias("role"), "text"]
    return Repair(conversations, own.select(*columns).union(made.select(*columns)))


def _kept(messages: list[dict], edits: list[str], state: int) -> list[dict]:
    """The role and source of every message that stays; inserted ones have no source."""
    sources = [m for m in messages for _ in range(m["codes"])]
    out = []
    for source, edit in zip(sources, edits):
        for letter in edit:
            if letter == "D":
                continue
            system = letter == "K" and state == NOTHING and source["role"][:1] == "s"
            state = SYSTEM if system else NEXT[state]
            out.append({"new": source["role"] if letter == "K" else ROLES[state], "message": None if letter == "I" else source})
    return out


def digest_messages(messages: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """(id, sha256 string) of each conversation's ``role:text`` lines, for ``messages`` as ``repair_conversations`` returns them.

    One digest can only be computed in order, so a conversation streams through one task, which holds one
    batch of it at a time.
    """
    def digest(batches):
        who, state = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, done = batch.slice(at, 200).to_pylist(), []
                for row in part:
                    if state is None or row["who"] != who:
                        if state:
                            done.append({"who": who, "sha256": state.hexdigest()})
                        who, state = row["who"], hashlib.sha256()
                    else:
                        state.update(b"\n")
                    state.update(f"{row['role']}:{row['text']}".encode())
                yield pa.RecordBatch.from_pylist(done, pa.schema([batch.schema.field("who"), ("sha256", pa.string())]))
        if state:
            yield pa.RecordBatch.from_pylist([{"who": who, "sha256": state.hexdigest()}], pa.schema([batch.schema.field("who"), ("sha256", pa.string())]))

    ship_package(messages.sparkSession)
    rows = messages.select(F.struct(F.col(conv_col).alias("id")).alias("who"), "place", "role", "text").repartition("who").sortWithinPartitions("who", "place")
    return rows.mapInArrow(digest, f"who {dict(rows.dtypes)['who']}, sha256 string").select(F.col("who.id").alias(conv_col), "sha256")
