"""Repair of conversations whose turns are missing, blank, repeated or out of order.

A good conversation is an optional system turn followed by pairs of a user and
an assistant turn. Each conversation is brought into that form by the cheapest
edits: keep a turn (K, free), give it the role user or assistant (R, 2),
delete it (D, 3; always done to blank and repeated turns), or insert an empty
turn (I, 2). A turn that is not deleted but ends without ``.``, ``!`` or ``?``
costs 1 more. Of equally cheap repairs the one whose letters sort first wins.

The edits form a lattice: a node is the number of turns read and the last role
written. ``Lattice`` finds the cheapest way through it with the auction
algorithm: a path grows along the arc that its last node finds cheapest, and
shrinks when that node's price turns out too low. At the end every arc of every
cheapest way is tight (its cost is the difference of its ends' prices), so the
repair is read off the tight arcs, letter by letter.

Turns are ordered by ``turn`` (nulls first), then role and text. A null text is
a blank turn, a null role is none of the known roles. Rows without conv_id form
one conversation. Other columns are ignored.

Tasks stream through sorted turns. They hold one batch of texts, and for one
conversation a byte for each turn and four prices for each.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import Memo

BLANK = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# Last role written: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The user or assistant turn that may follow each, and the roles that may be kept after each.
NEXT = (USER, USER, ASSISTANT, USER)
ALLOWED = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# A turn's outline is one character: 4 * role (START: any other role) + fault.
FINE, IS_BLANK, IS_DUPLICATE, IS_TRUNCATED = range(4)
# Rows between two origins of the search; it only sets how far a path may grow.
STRIDE = 16


class Lattice:
    """Prices of all nodes of one conversation; node 4 * i + s has read i turns and written role s last."""

    def __init__(self, outline: bytes):
        self.outline, self.end = outline, 4 * len(outline) + 4
        self.price = array("q", bytes(8 * (self.end + 1)))
        self.settled = bytearray(self.end + 1)
        self.settled[self.end] = 1
        for first in range(len(outline) // STRIDE * STRIDE, -1, -STRIDE):
            # Nodes of this stretch cost at least as much as the cheapest one after it.
            after = 4 * (first + STRIDE)
            if after <= 4 * len(outline):
                least = min(self.price[after : after + 4])
                self.price[4 * first : after] = array("q", [least]) * (4 * STRIDE)
            for node in range(4 * first, 4 * first + 4):
                self.settle(node)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(letter, cost, next node) of each edit at ``node``, in order of the letters."""
        i, state = divmod(node, 4)
        if i == len(self.outline):
            done = [("", 0, self.end)] if state in (START, ASSISTANT) else []
            return [*done, ("I", INSERT, 4 * i + NEXT[state])]
        role, fault = divmod(self.outline[i], 4)
        found = [("D", DELETE, node + 4), ("I", INSERT, 4 * i + NEXT[state])]
        if fault not in (IS_BLANK, IS_DUPLICATE):
            more = TRUNCATED * (fault == IS_TRUNCATED)
            if role in ALLOWED[state]:
                found.append(("K", KEEP + more, 4 * i + 4 + role))
            found.append(("R", REROLE + more, 4 * i + 4 + NEXT[state]))
        return found

    def settle(self, origin: int) -> None:
        """Auction from ``origin``: afterwards the prices on its cheapest way are exact."""
        price, path = self.price, [origin]
        while not self.settled[path[-1]]:
            best, head = min((cost + price[head], head) for _, cost, head in self.arcs(path[-1]))
            if price[path[-1]] < best:
                price[path[-1]] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(head)
        for node in path:
            self.settled[node] = 1

    def repair(self) -> tuple[int, str]:
        """The least cost, and the first in order of its edits' letters."""
        price = self.price
        tight = lambda node: [(letter, head) for letter, cost, head in self.arcs(node) if price[node] == cost + price[head]]
        # Prices off the cheapest ways can be too low, so some tight arcs lead nowhere.
        leads = bytearray(self.end + 1)
        leads[self.end] = 1
        for i in range(len(self.outline), -1, -1):
            for node in (4 * i + s for _ in range(3) for s in range(4)):  # inserted turns stay at i
                leads[node] = leads[node] or any(leads[head] for _, head in tight(node))
        letters, node = [], START
        while node != self.end:
            letter, node = next((a, head) for a, head in tight(node) if leads[head])
            letters.append(letter)
        return price[START], "".join(letters)


def cheapest_repair(outline: bytes) -> tuple[int, str]:
    """Cost and letters of the repair of a conversation with this outline."""
    return Lattice(outline).repair()


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long"), "role", "text")


def _outline(turns: DataFrame) -> DataFrame:
    """conv_id, turn and outline character of every turn, sorted within partitions that hold whole conversations."""
    ends = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANK))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    # The partitions by conversation also serve this finer window.
    nth = F.expr("row_number() over (partition by conv_id, role, text order by turn)")
    fault = (
        F.when(ends == "", IS_BLANK)
        .when(F.col("nth") > 1, IS_DUPLICATE)
        .when(~F.right(ends, F.lit(1)).isin(".", "!", "?"), IS_TRUNCATED)
        .otherwise(FINE)
    )
    return (
        turns.repartition("conv_id")
        .withColumn("nth", nth)
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn", (4 * role + fault).cast("int").alias("outline"))
    )


def diagnose(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the least cost of a repair and the edits' letters (``audit``).

    gaps counts the turn numbers missing between the first and the last;
    blank, duplicate and truncated count turns by their first fault; illegal
    counts neighbouring turns whose roles may not follow each other.
    """
    follows = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(cheapest_repair, 100_000)  # short conversations share few outlines

        def row(conv_id, outline: bytearray, first, last, distinct: int) -> tuple:
            roles = [code >> 2 for code in outline]
            cost, audit = known[bytes(outline)] if len(outline) < 64 else cheapest_repair(bytes(outline))
            faults = [sum(outline.count(4 * role + fault) for role in range(4)) for fault in (IS_BLANK, IS_DUPLICATE, IS_TRUNCATED)]
            illegal = sum(pair not in follows for pair in zip(roles, roles[1:]))
            return conv_id, last - first + 1 - distinct if distinct else 0, *faults, illegal, cost, audit

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        current, outline, first, last, distinct, kind = None, bytearray(), None, None, 0, None
        for batch in batches:
            kind, rows = batch.schema.field(0).type, []
            for conv_id, turn, code in zip(*(c.to_pylist() for c in batch.columns)):
                if outline and conv_id != current:
                    rows.append(row(current, outline, first, last, distinct))
                    outline, first, last, distinct = bytearray(), None, None, 0
                current = conv_id
                outline.append(code)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if rows:
                yield table(rows)
        if outline:
            yield table([row(current, outline, first, last, distinct)])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{n} bigint" for n in names[1:-1])
    return _outline(_filled(turns)).mapInArrow(run, f"conv_id {id_type}, {longs}, audit string")


def apply_repairs(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 0), role, text.

    ``diagnosis`` is what ``diagnose`` gives for ``turns``. Conversations stay
    whole within partitions and come in order of position there.
    """
    names = ["conv_id", "position", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, position, state = None, "", 0, 0, START
        for batch in batches:
            out = []

            def inserts() -> None:
                nonlocal at, position, state
                while edits[at : at + 1] == "I":
                    state = NEXT[state]
                    out.append((conv_id, position, ROLE_NAMES[state], ""))
                    at, position = at + 1, position + 1

            for key, audit, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
                if audit is not None:  # comes before the conversation's turns
                    conv_id, edits, at, position, state = key, audit, 0, 0, START
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        state = NEXT[state] if edit == "R" else {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                        out.append((conv_id, position, ROLE_NAMES[state] if edit == "R" else role, text))
                        position += 1
                inserts()
            if out:
                types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    nothing = lambda kind: F.lit(None).cast(kind)
    edits = diagnosis.select("conv_id", "audit", nothing("long").alias("turn"), nothing("string").alias("role"), nothing("string").alias("text"))
    lines = _filled(turns).select("conv_id", nothing("string").alias("audit"), "turn", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        edits.unionByName(lines)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
        .mapInArrow(run, f"conv_id {id_type}, position bigint, role string, text string")
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines; reads turns in the order ``apply_repairs`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])
        if digest:
            kind = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``diagnose`` plus a digest of the repaired turns, for every conv_id of ``conversations``.

    A conversation without turns has zeros, no edits and the digest of the
    empty text.
    """
    diagnosis = materialize(diagnose(turns), "turn-repairs")
    digests = _digests(apply_repairs(turns, diagnosis)).withColumnRenamed("conv_id", "digest_id")
    found = diagnosis.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left").drop("digest_id")
    ids = conversations.select(F.col("conv_id").alias("listed_id")).distinct()
    full = ids.join(found, F.col("listed_id").eqNullSafe(F.col("conv_id")), "left")
    or_zero: list[Column] = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in found.columns[1:-2]]
    return full.select(
        F.col("listed_id").alias("conv_id"),
        *or_zero,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
