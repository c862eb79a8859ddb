"""Repair of damaged conversations at the least cost.

A conversation is sound if it is empty or has user and assistant in turns,
after at most one system turn.  Repair is a search for the lightest derivation:
an item says that the first i turns are dealt with and which role came last,
and edits (keep a turn, give it another role, delete it, insert one) derive
items from items.  An agenda pops items by cost and then by the edits' initials.
No edit makes either smaller, so what is popped first is final, and so is the goal.

Turns stay distributed until their order matters; a conversation's texts are
streamed, never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import small_batches, stored

_SPACE = " \t\n\x0b\f\r"
_SECTION = 512  # turns whose items are on the agenda together
#: What may follow, by the role that came last: nothing, system, user, assistant.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_SOUND = ("", "a")  # a conversation may end here
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2  # costs
TRUNCATED = 1  # for a truncated turn that stays


def _derive(turns: list[tuple[str, bool, bool]], axioms: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """The lightest cost and edits by the role that came last, once ``turns`` are dealt with.

    ``axioms`` say the same for what precedes them.  In the ``last`` section only the goal is returned.
    """
    agenda = [(cost, edits, 0, role) for role, (cost, edits) in axioms.items()]
    agenda.sort()
    final: dict[tuple[int, str], tuple[int, str]] = {}
    while agenda:
        cost, edits, i, role = heappop(agenda)
        if (i, role) in final:
            continue
        final[i, role] = cost, edits
        after = _NEXT[role]
        if i == len(turns):
            if not last:
                continue
            if role in _SOUND:
                return {role: (cost, edits)}
        else:
            initial, worthless, truncated = turns[i]
            heappush(agenda, (cost + DELETE, edits + "D", i + 1, role))
            if not worthless:
                if initial in after:
                    heappush(agenda, (cost + KEEP + truncated, edits + "K", i + 1, initial))
                new = "a" if "a" in after else "u"
                heappush(agenda, (cost + REROLE + truncated, edits + "R", i + 1, new))
        new = "a" if "a" in after else "u"
        heappush(agenda, (cost + INSERT, edits + "I", i, new))
    return {role: value for (i, role), value in final.items() if i == len(turns)}


def lightest_edits(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The least cost of making turns sound, and the initials of the edits (of several, the first in ASCII order).

    A turn is its role's initial, whether it must go, and whether it is truncated.
    Long conversations go through the agenda in sections: at a section's end, no
    edits are the beginning of others, so their rank stands for them in the next.
    """
    reached = {"": (0, "")}
    done: list[dict[str, tuple[str, str]]] = []  # by section and role: the role before it, and its edits
    section: list[tuple[str, bool, bool]] = []

    def close(last: bool) -> None:
        nonlocal reached
        ranked = sorted(reached, key=lambda role: reached[role][1])
        axioms = {role: (reached[role][0], str(rank)) for rank, role in enumerate(ranked)}
        reached = _derive(section, axioms, last)
        done.append({role: (ranked[int(edits[0])], edits[1:]) for role, (_, edits) in reached.items()})
        section.clear()

    for turn in turns:
        if len(section) == _SECTION:
            close(last=False)
        section.append(turn)
    close(last=True)
    (role, (cost, _)), = reached.items()
    parts = []
    for step in reversed(done):
        role, edits = step[role]
        parts.append(edits)
    return cost, "".join(reversed(parts))


def _numbered(rows: DataFrame) -> DataFrame:
    """Every different turn with its place, its copies and what is wrong with it."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *said)
    # Equal rows are counted before they are shuffled: a third of all rows may be copies of one.
    turns = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    return turns.select(
        "*",
        (F.row_number().over(same) > 1).alias("repeated"),
        (end == "").alias("blank"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("truncated"),
    ).withColumn("place", F.row_number().over(order).cast("long"))


class _Report:
    """What is wrong with one conversation, counted while its turns pass by."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)

    def read(self, rows: Iterable[dict]) -> Iterator[tuple[str, bool, bool]]:
        """The turns as ``lightest_edits`` takes them; each copy is a turn of its own."""
        counts = self.counts
        before = first = last = None
        different = 0
        for row in rows:
            initial, copies = row["initial"], row["copies"]
            if row["turn"] is not None:
                different += row["turn"] != last
                last = row["turn"]
                first = last if first is None else first
            counts["illegal"] += copies - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
            before = initial
            fault = "blank" if row["blank"] else "duplicate" if row["repeated"] else "truncated" if row["truncated"] else ""
            if fault:
                counts[fault] += 1
            counts["blank" if row["blank"] else "duplicate"] += copies - 1
            yield initial, fault in ("blank", "duplicate"), fault == "truncated"
            for _ in range(copies - 1):
                yield initial, True, False
        if first is not None:
            counts["gaps"] = last - first + 1 - different


def _by_conversation(rows: DataFrame, build: Callable[[Iterator[dict]], Iterator[dict]], names: str) -> DataFrame:
    """``build`` makes the rows of each conversation from its rows in order; both are streamed.

    The result has ``conv_id`` and the columns ``names`` with their types, ``long`` or ``string``.
    """
    kinds = [name.split() for name in names.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        fields = [("conv_id", first.schema.field("conv_id").type)]
        schema = pa.schema(fields + [(n, pa.int64() if kind == "long" else pa.string()) for n, kind in kinds])
        turns = (row for batch in chain([first], batches) for row in batch.to_pylist())
        built = ({"conv_id": key} | row for key, own in groupby(turns, itemgetter("conv_id")) for row in build(own))
        while some := list(islice(built, 500)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {names}")


def _judged(rows: Iterator[dict]) -> Iterator[dict]:
    report = _Report()
    cost, audit = lightest_edits(report.read(rows))
    yield report.counts | {"cost": cost, "audit": audit}


def _repaired(rows: Iterator[dict]) -> Iterator[dict]:
    """The first row has the edits as its text, the others are turns."""
    edits = iter(next(rows)["text"])
    last, place = "", 0

    def turn(role: str | None, text: str, edit: str) -> dict:
        nonlocal last, place
        role = role if role is not None else "assistant" if last == "u" else "user"
        last, place = role[:1], place + 1
        return {"place": place, "role": role, "text": text, "edit": edit}

    for row in rows:
        for _ in range(row["copies"]):
            for edit in edits:
                if edit == "I":
                    yield turn(None, "", edit)
                    continue
                if edit != "D":
                    yield turn(row["role"] if edit == "K" else None, row["text"], edit)
                break
    for edit in edits:
        yield turn(None, "", edit)


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation, and its turns once repaired.

    ``rows`` has ``conv_id, turn, role, text``.  Turns go by ``turn``, NULL first,
    then by role and text; a NULL role or text reads as one space.  A turn is blank
    if it has only white space, a duplicate if its role and text came before, and
    truncated if it does not end in ``.``, ``!`` or ``?``; the first of these counts.
    Blank turns and duplicates are deleted, at cost 3 like any other.  Giving a turn
    the role user or assistant and inserting an empty turn cost 2, keeping a
    truncated turn 1.

    The first table has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: turn numbers missing, turns with each fault, neighbours whose roles may
    not follow each other, and the edits' initials in order.  The second has ``conv_id,
    place, role, text, edit``; a conversation that is left empty has no rows there.
    Rows without ``conv_id`` form one conversation; no rows give no rows; other
    columns are ignored.
    """
    small_batches(rows)
    turns = stored(_numbered(rows), "conversation-turns")
    light = turns.select(
        "conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), "copies", "repeated", "blank", "truncated"
    )
    names = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    report = stored(_by_conversation(light, _judged, names), "conversation-edits")
    edits = report.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("copies"))
    both = edits.union(turns.select("conv_id", "place", "role", "text", "copies"))
    return report, _by_conversation(both, _repaired, "place long, role string, text string, edit string")


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256``: of each conversation's turns as ``role:text``, one a line, in hexadecimal digits."""

    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        found = hashlib.sha256()
        for row in rows:
            found.update(f"{chr(10) if row['place'] > 1 else ''}{row['role']}:{row['text']}".encode())
        yield {"sha256": found.hexdigest()}

    return _by_conversation(turns, digest, "sha256 string")
