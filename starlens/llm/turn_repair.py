"""Repair of chat conversations whose turns are missing, repeated, empty, cut off or out of order.

A good conversation is an optional system message followed by pairs of a user's and an assistant's
message. Turns may be kept, given another role or deleted, and empty ones inserted, each at a cost. All
ways to edit a conversation form a lattice of (turns done, last role). Its cheapest path is found from both
ends at once: two heaps grow towards each other until no cheaper or equally cheap meeting is left.

Spark finds the faults of all turns and reduces each conversation to one letter for a turn. Only these
letters meet in one row; conversations beyond a bounded length are searched in parts, whose results for
every pair of roles at their ends are then put together.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from heapq import heappop, heappush
from itertools import islice, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.storage import written
from starlens.operators.indexing import sorted_positions
from starlens.session import ship_package

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Turns that are reduced to letters, and searched, at a time.
PART_TURNS = 1024

# A turn's letter is LETTERS[4 * role + fault].
LETTERS = "ABCDEFGHIJKLMNOP"
ROLE_INITIALS = "sua"  # any other role comes after them
FAULTS = ["none", "truncated", "blank", "duplicate"]
# What the last role may be followed by; "" stands for no turn yet.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
NEW_ROLES = {"u": "user", "a": "assistant"}

Found = tuple[int, str]
Ends = dict[tuple[str, str], Found]


@lru_cache(None)
def moves(letter: str) -> list[tuple[str, str, int, str]]:
    """Edits of a turn as (last role before, after, cost, initial of the edit); of no turn, insertions."""
    if not letter:
        return [(last, new, INSERT_COST, "I") for last in FOLLOWS for new in FOLLOWS[last] if new in NEW_ROLES]
    role, fault = divmod(LETTERS.index(letter), 4)
    found = [(last, last, DELETE_COST, "D") for last in FOLLOWS]
    if FAULTS[fault] in ("none", "truncated"):
        extra = TRUNCATED_COST * (FAULTS[fault] == "truncated")
        for last, allowed in FOLLOWS.items():
            for new in allowed:
                if ROLE_INITIALS[role:role + 1] == new:
                    found.append((last, new, extra, "K"))
                elif new in NEW_ROLES:
                    found.append((last, new, extra + REROLE_COST, "R"))
    return found


class Frontier:
    """Cheapest known ways from one end of the lattice; equally cheap ones are ordered by their audit.

    Nodes of equal cost leave the heap in the order of turns done. Moves that cost nothing finish a turn, so
    a node has its final audit when it leaves.
    """

    def __init__(self, letters: str, ends: list[tuple[int, str]], forward: bool) -> None:
        self.letters, self.forward = letters, forward
        self.known: dict[tuple[int, str], Found] = {end: (0, "") for end in ends}
        self.heap = [(0, 0, end) for end in ends]
        self.done: set[tuple[int, str]] = set()

    def _neighbours(self, at: int, last: str) -> Iterator[tuple[tuple[int, str], int, str]]:
        turn = self.letters[at:at + 1] if self.forward else self.letters[max(at - 1, 0):at]
        for letter, step in (("", 0), (turn, 1))[:2 if turn else 1]:
            for before, after, cost, edit in moves(letter):
                here, there = (before, after) if self.forward else (after, before)
                if here == last:
                    yield (at + step if self.forward else at - step, there), cost, edit

    def advance(self) -> list[tuple[int, str]]:
        """Finish the cheapest node; returns the nodes whose ways changed."""
        cost, _, node = heappop(self.heap)
        if node in self.done:
            return []
        self.done.add(node)
        audit, changed = self.known[node][1], []
        for other, more, edit in self._neighbours(*node):
            way = cost + more, audit + edit if self.forward else edit + audit
            if other not in self.known or way < self.known[other]:
                self.known[other] = way
                turns = other[0] if self.forward else len(self.letters) - other[0]
                heappush(self.heap, (way[0], turns, other))
                changed.append(other)
        return changed


@lru_cache(20_000)
def cheapest_edits(letters: str, first: str = "", lasts: tuple[str, ...] = COMPLETE) -> Found | None:
    """Cost and audit of the best edits between a last role before the turns and one of ``lasts`` after them."""
    ahead = Frontier(letters, [(0, first)], forward=True)
    back = Frontier(letters, [(len(letters), last) for last in lasts], forward=False)
    crossing = min((0 for node in ahead.known if node in back.known), default=None)
    while ahead.heap and back.heap and (crossing is None or ahead.heap[0][0] + back.heap[0][0] <= crossing):
        side, other = (ahead, back) if ahead.heap[0] <= back.heap[0] else (back, ahead)
        for node in side.advance():
            if node in other.known:
                total = side.known[node][0] + other.known[node][0]
                crossing = total if crossing is None else min(crossing, total)
    both = ahead.known.keys() & back.known.keys()
    return min(((ahead.known[n][0] + back.known[n][0], ahead.known[n][1] + back.known[n][1]) for n in both), default=None)


def _joined(left: Ends, right: Ends) -> Ends:
    """Best edits over two neighbouring parts, for each pair of roles at their outer ends."""
    found: Ends = {}
    for (first, middle), (again, last) in product(left, right):
        if middle == again:
            way = tuple(a + b for a, b in zip(left[first, middle], right[again, last]))
            found[first, last] = min(way, found.get((first, last), way))
    return found


def best_edits(letters: str) -> Found:
    if len(letters) <= PART_TURNS:
        return cheapest_edits(letters)
    parts: list[Ends] = [
        {(a, b): way for a, b in product(FOLLOWS, FOLLOWS) if (way := cheapest_edits(letters[i:i + PART_TURNS], a, (b,)))}
        for i in range(0, len(letters), PART_TURNS)]
    while len(parts) > 1:  # neighbours in pairs, so that long audits are copied a few times only
        parts = [reduce(_joined, parts[i:i + 2]) for i in range(0, len(parts), 2)]
    return min(parts[0]["", last] for last in COMPLETE if ("", last) in parts[0])


REPORT_TYPE = "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string>"
REPORT_ARROW = pa.struct([(n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])


def diagnosis(letters: str) -> dict:
    turns = [divmod(LETTERS.index(x), 4) for x in letters]
    faults = Counter(FAULTS[fault] for _, fault in turns)
    initials = "".join(ROLE_INITIALS[role:role + 1] or "-" for role, _ in turns)
    cost, audit = best_edits(letters)
    return {**{f: faults[f] for f in FAULTS[1:]}, "cost": cost, "audit": audit,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))}


def _diagnosed(letters: Column) -> Column:
    @F.arrow_udf(REPORT_TYPE)
    def of_batch(rows: pa.Array) -> pa.Array:
        return pa.array(map(diagnosis, rows.to_pylist()), REPORT_ARROW)

    return of_batch(letters)


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn of the repaired conversations: its position, its place in the table and any new role.

    Inserted turns have a negative place, which no original has.
    """
    def edits(batch: pa.RecordBatch) -> Iterator[tuple]:
        for conversation, at, letters, audit in zip(*(batch[c].to_pylist() for c in ("conversation", "first", "letters", "audit"))):
            last, position, done = "", 0, 0
            for edit in audit:
                if edit != "D":
                    new = "" if edit == "K" else FOLLOWS[last][-1]
                    last = new or ROLE_INITIALS[LETTERS.index(letters[done]) // 4]
                    yield conversation, position, -1 - at - position if edit == "I" else at + done, NEW_ROLES.get(new)
                    position += 1
                done += edit != "I"

    for batch in batches:
        schema = pa.schema([batch.schema.field("conversation"), ("position", pa.int64()), ("at", pa.int64()), ("new_role", pa.string())])
        turns = edits(batch)
        while rows := list(islice(turns, 10_000)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's turns, which follow each other in the task."""
    current = None
    for batch in batches:
        schema = pa.schema([batch.schema.field(0), ("repaired_sha256", pa.string())])
        rows = []
        for conversation, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if position == 0:
                if current:
                    rows.append((current[0], current[1].hexdigest()))
                current = conversation, hashlib.sha256()
            current[1].update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
    if current:
        yield pa.record_batch([[current[0]], [current[1].hexdigest()]], schema=schema)


def _turn_letters(placed: DataFrame) -> DataFrame:
    """Each turn's conversation and place, with a letter for its role and fault."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    turns = placed.select("conversation", "turn", "at", "role", F.sha2("text", 256).alias("said"),
                          F.when(blank, 2).when(~ended, 1).otherwise(0).alias("fault"))
    repeated = (turns.where("fault != 2").groupBy(*[F.col(c).alias("_" + c) for c in ("conversation", "role", "said")])
                     .agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("times")).where("times > 1"))
    same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in ("conversation", "role", "said")]
    initial = F.substring("role", 1, 1)
    role = reduce(lambda rest, i: F.when(initial == ROLE_INITIALS[i], i).otherwise(rest), range(3), F.lit(3))
    fault = F.when(F.col("at") > F.col("first_at"), 3).otherwise(F.col("fault"))
    return turns.join(repeated, same, "left").select(
        "conversation", "turn", "at", F.substring(F.lit(LETTERS), 4 * role + fault + 1, F.lit(1)).alias("letter"))


def _in_order(parts: Column, text: str) -> Column:
    """The field ``text`` of structs, joined in the order of their first field."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda p: p[text]), "")


def _conversations(letters: DataFrame) -> DataFrame:
    """One row for each conversation: the place of its first turn, its gaps and the letters of its turns."""
    parts = letters.groupBy("conversation", F.floor(F.col("at") / PART_TURNS).alias("part")).agg(
        F.min("at").alias("first"), _in_order(F.struct("at", "letter"), "letter").alias("letters"))
    whole = parts.groupBy("conversation").agg(
        F.min("first").alias("first"), _in_order(F.struct("first", "letters"), "letters").alias("letters"))
    numbers = letters.groupBy(F.col("conversation").alias("_conversation"), "turn").agg(F.lit(1)).groupBy("_conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    return whole.join(numbers, F.col("conversation").eqNullSafe(F.col("_conversation"))).drop("_conversation")


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns.

    ``turns`` has the columns ``turn`` (a whole number), ``role`` and ``text`` beside the conversation's id.
    Turns are read by number, null first; equal numbers by role and text. Null roles and texts count as
    empty, a null id as one more conversation. Other columns are left out.

    The report counts ``gaps`` in the turn numbers, ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` turns (no final ``.``, ``!`` or ``?``) and ``illegal`` neighbours of roles. ``cost`` is that
    of the cheapest repair and ``audit`` its edits: Keep, Rerole, Delete and Insert, by their initials. Of
    equally cheap repairs the audit that comes first is taken. Blank and duplicate turns are always deleted.

    Repaired turns have the columns ``position`` (from 0), ``role`` and ``text``; inserted texts are empty.
    A conversation without any turn left has none. An empty table gives empty results.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(id_column).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = sorted_positions(rows, ["conversation", "turn", "role", "text"], "at")
    conversations = written(_conversations(_turn_letters(placed)).withColumn("found", _diagnosed(F.col("letters")))
                            .select("conversation", "first", "gaps", "letters", "found.*"), "conversation-edits")
    id_type = turns.schema[id_column].dataType
    edited = conversations.select("conversation", "first", "letters", "audit").mapInArrow(
        _edited_turns, T.StructType().add("conversation", id_type).add("position", "long").add("at", "long").add("new_role", "string"))
    repaired = edited.join(placed.select("at", "role", "text"), "at", "left").select(
        F.col("conversation").alias(id_column), "position", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return conversations.drop("first", "letters").withColumnRenamed("conversation", id_column), repaired


def repair_report(turns: DataFrame) -> DataFrame:
    """The report on each conversation with a SHA-256 of its repaired turns.

    The digest runs over the turns one after another, so a conversation's turns pass through one task, which
    holds a batch of them at a time.
    """
    report, repaired = repair_conversations(turns)
    in_turn = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    digests = in_turn.mapInArrow(_digested, T.StructType([turns.schema["conv_id"]]).add("repaired_sha256", "string"))
    digests = digests.withColumnRenamed("conv_id", "_conv_id")
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
