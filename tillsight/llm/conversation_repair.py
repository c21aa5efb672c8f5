"""Repair of conversations whose turns are missing, empty, repeated, cut off or misattributed.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn, or nothing at all. The cheapest edits that make one are a
shortest path through a lattice: a point is the number of turns read and what
the repaired conversation ends with. It is searched from both ends at once, and
of all cheapest repairs the one whose edits read least in ASCII order is taken.

Turns are sorted over all tasks and cut into segments, so a conversation of any
length is searched in parallel: a segment gives the cheapest edits between each
way to enter and to leave it, and these are joined in order afterwards. Texts
take no part in that. They are shuffled once, to write out the repaired turns,
and pass through their task as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.texts import stored

#: What an edit costs. A turn that is cut off costs ``CUT_OFF`` more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Longer conversations are searched in segments of this many turns.
SEGMENT_TURNS = 512

# What the repaired conversation ends with: nothing yet, the system's, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (NOTHING, ASSISTANT)
#: The role that may follow each end, when a turn is inserted or gets another role.
NEXT_ROLE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ENDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _steps(turns, point):
    """Edits from ``point``: their cost, letter and the point they lead to."""
    read, end = point
    role = NEXT_ROLE[end]
    yield INSERT, "I", (read, ENDS[role])
    if read < len(turns):
        initial, fault = turns[read]
        yield DELETE, "D", (read + 1, end)
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault == "truncated" else 0
            yield REROLE + extra, "R", (read + 1, ENDS[role])
            if initial == role or (initial == "s" and end == NOTHING):
                yield extra, "K", (read + 1, ENDS[initial])


def _steps_back(turns, point):
    """Edits that lead to ``point``: their cost, letter and the point they come from."""
    read, end = point
    for before in range(4):
        for origin in ((read, before), (read - 1, before)):
            if origin[0] >= 0:
                yield from ((cost, letter, origin) for cost, letter, to in _steps(turns, origin) if to == point)


def cheapest_edits(turns: list[tuple[str, str | None]], entry: int = NOTHING, exits=SOUND_ENDS) -> tuple[int, str] | None:
    """The least cost and the edits' letters from ``entry`` to one of ``exits``, or None if there is no way.

    ``turns`` are pairs of a role's initial and a fault. Heaps go forward from the
    first turn and back from the last; they stop when no pair of their points can
    be as cheap as the best crossing found, so that all equal crossings are known.
    At equal cost, points nearer to a heap's origin come first: an edit may be free,
    and a point's least letters must be known before it is used.
    """
    forward, back = [(0, 0, "", entry)], [(0, -len(turns), "", end) for end in exits]
    reached: dict = {}
    leading: dict = {}
    best = inf

    def top(heap):
        return heap[0][0] if heap else inf

    while (forward or back) and top(forward) + top(back) <= best:
        if top(back) <= top(forward):
            cost, read, letters, end = heappop(back)
            point = (-read, end)
            if point in leading:
                continue
            leading[point] = (cost, letters)
            if point in reached:
                best = min(best, cost + reached[point][0])
            for price, letter, origin in _steps_back(turns, point):
                if origin in reached:
                    best = min(best, reached[origin][0] + price + cost)
                if origin not in leading:
                    heappush(back, (cost + price, -origin[0], letter + letters, origin[1]))
        else:
            cost, read, letters, end = heappop(forward)
            point = (read, end)
            if point in reached:
                continue
            reached[point] = (cost, letters)
            if point in leading:
                best = min(best, cost + leading[point][0])
            for price, letter, to in _steps(turns, point):
                if to in leading:
                    best = min(best, cost + price + leading[to][0])
                if to not in reached:
                    heappush(forward, (cost + price, to[0], letters + letter, to[1]))
    if best == inf:
        return None
    crossings = []
    for point, (cost, letters) in reached.items():
        if point in leading and cost + leading[point][0] == best:
            crossings.append(letters + leading[point][1])
        for price, letter, to in _steps(turns, point):
            if to in leading and cost + price + leading[to][0] == best:
                crossings.append(letters + letter + leading[to][1])
    return best, min(crossings)


SEGMENT = pa.schema(
    [
        ("conversation", pa.string()),
        ("place", pa.int64()),
        *[(name, pa.int64()) for name in ("first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal")],
        ("first_role", pa.string()),
        ("last_role", pa.string()),
        ("ways", pa.list_(pa.struct([("entry", pa.int8()), ("exit", pa.int8()), ("cost", pa.int64()), ("edits", pa.string())]))),
    ]
)
LEGAL_PAIRS = ("su", "ua", "au")


def _segment(place: int, rows: list[dict], whole: bool) -> dict:
    turns = [(row["initial"], row["fault"]) for row in rows]
    numbers = [row["turn"] for row in rows if row["turn"] is not None]
    if whole:
        # either sound end will do, so the way is listed under one of them
        found = {(NOTHING, ASSISTANT): cheapest_edits(turns)}
    else:
        found = {(a, b): cheapest_edits(turns, a, (b,)) for a in range(4) for b in range(4)}
    faults = [fault for _, fault in turns]
    return {
        "conversation": rows[0]["conversation"],
        "place": place,
        "first_turn": min(numbers, default=None),
        "last_turn": max(numbers, default=None),
        "turns": len(set(numbers)),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL_PAIRS for (a, _), (b, _) in zip(turns, turns[1:])),
        "first_role": turns[0][0],
        "last_role": turns[-1][0],
        "ways": [{"entry": a, "exit": b, "cost": way[0], "edits": way[1]} for (a, b), way in found.items() if way],
    }


def _dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _turns(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per turn: of equal rows that came as one, all but the first are duplicates."""
    for row in rows:
        copies = row.pop("copies")
        yield row
        again = row if row["fault"] == "blank" else row | {"fault": "duplicate"}
        for _ in range(copies - 1):
            yield again


def _tables(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _segments(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns to segments. The first and last conversation of a task may go on in its neighbours."""

    def cut() -> Iterator[dict]:
        place = TaskContext.get().partitionId() << 33
        held, certain, ended = [], False, False
        for row in _turns(_dicts(batches)):
            ended = bool(held) and held[0]["conversation"] != row["conversation"]
            if ended or len(held) == longest:
                yield _segment(place, held, certain and ended)
                place, held, certain = place + 1, [], ended
            held.append(row)
        if held:
            yield _segment(place, held, False)

    return _tables(cut(), SEGMENT)


REPAIR = pa.schema(
    [
        ("conversation", pa.string()),
        *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()),
    ]
)

DIGEST = REPAIR.append(pa.field("repaired_sha256", pa.string()))
REPAIRED_TURN = pa.schema(
    [("conversation", pa.string()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
)
EMPTY_DIGEST = hashlib.sha256().hexdigest()


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A conversation's segments, in order, to its faults and its cheapest edits."""

    def join() -> Iterator[dict]:
        for conversation, segments in groupby(_dicts(batches), key=lambda row: row["conversation"]):
            ends, totals = {NOTHING: (0, "")}, dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
            first_turn = last_turn = last_role = None
            turns = 0
            for segment in segments:
                for name in totals:
                    totals[name] += segment[name]
                totals["illegal"] += last_role is not None and last_role + segment["first_role"] not in LEGAL_PAIRS
                last_role = segment["last_role"]
                if segment["turns"]:
                    turns += segment["turns"] - (segment["first_turn"] == last_turn)
                    first_turn = segment["first_turn"] if first_turn is None else first_turn
                    last_turn = segment["last_turn"]
                reached: dict = {}
                for way in segment["ways"]:
                    if way["entry"] in ends:
                        cost, letters = ends[way["entry"]]
                        option = (cost + way["cost"], letters + way["edits"])
                        reached[way["exit"]] = min(option, reached.get(way["exit"], option))
                ends = reached
            cost, audit = min(ends[end] for end in SOUND_ENDS if end in ends)
            gaps = 0 if first_turn is None else last_turn - first_turn + 1 - turns
            yield {"conversation": conversation, "gaps": gaps, **totals, "cost": cost, "audit": audit}

    return _tables(join(), REPAIR)


def _prepared(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(
        F.col(conversation).cast("string").alias("conversation"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).withColumn("digest", F.md5("text"))


def find_repairs(turns: DataFrame, conversation="conv_id", turn="turn", role="role", text="text") -> DataFrame:
    """conversation, gaps, blank, duplicate, truncated, illegal, cost, audit for each conversation of ``turns``.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it the
    other role, D deletes it and I inserts an empty one. Turns are read in the
    order of their numbers, nulls first; turns of one number by role, then by
    digest. A null role or text counts as a space, and null as a conversation.
    """
    bare = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    rows = _prepared(turns, conversation, turn, role, text).select(
        "conversation",
        "turn",
        "role",
        "digest",
        F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    # equal rows become one before they are shuffled
    distinct = rows.groupBy("conversation", "turn", "role", "digest", "fault").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    same_words = Window.partitionBy("conversation", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    repeated = (F.row_number().over(same_words) > 1) & ~F.col("fault").eqNullSafe("blank")
    faulty = stored(distinct.withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))))
    order = ["conversation", "turn", "role", "digest"]
    in_order = faulty.repartitionByRange(*order).sortWithinPartitions(*order)
    longest = SEGMENT_TURNS
    roles = in_order.select("conversation", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "copies")
    segments = roles.mapInArrow(lambda batches: _segments(batches, longest), from_arrow_schema(SEGMENT))
    joined = segments.repartition("conversation").sortWithinPartitions("conversation", "place")
    return joined.mapInArrow(_join_segments, from_arrow_schema(REPAIR))




def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """Each conversation's repair with its edits, roles and texts, read as a stream: the repair comes before the turns."""

    def edits(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
        end = NOTHING
        for letter in audit:
            turn = None if letter == "I" else next(turns)
            if letter != "D":
                role = turn["role"] if letter == "K" else ROLE_NAMES[NEXT_ROLE[end]]
                end = ENDS[role[0]]
                yield letter, role, turn["text"] if turn else ""

    for _, rows in groupby(_dicts(batches), key=lambda row: row["conversation"]):
        repair = next(rows)
        yield repair, edits(repair["audit"], rows)


def _with_repairs(turns: DataFrame, repairs: DataFrame, *columns: str) -> DataFrame:
    """Repairs and turns by conversation, each repair before its turns in order. The only shuffle of texts."""
    texts = _prepared(turns, *columns)
    rows = repairs.unionByName(texts, allowMissingColumns=True)
    order = [F.col("conversation"), F.col("audit").isNull(), *map(F.col, ("turn", "role", "digest"))]
    return rows.repartition("conversation").sortWithinPartitions(*order)


def repair_conversations(turns: DataFrame, conversation="conv_id", turn="turn", role="role", text="text") -> DataFrame:
    """The repaired turns: conversation, position (from 0), edit, role, text. See :func:`find_repairs`."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"conversation": repair["conversation"], "position": i, "edit": edit, "role": new_role, "text": words}
            for repair, edits in _edited(batches)
            for i, (edit, new_role, words) in enumerate(edits)
        )
        return _tables(rows, REPAIRED_TURN, size=100)

    columns = (conversation, turn, role, text)
    return _with_repairs(turns, find_repairs(turns, *columns), *columns).mapInArrow(write, from_arrow_schema(REPAIRED_TURN))


def repair_digests(
    turns: DataFrame, every: DataFrame | None = None, conversation="conv_id", turn="turn", role="role", text="text"
) -> DataFrame:
    """:func:`find_repairs` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines.

    ``every`` may list more conversations, which have no turns left: zeros, no
    edits, and the digest of an empty text. Any other column of ``turns`` is left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            for repair, edits in _edited(batches):
                digest, line_break = hashlib.sha256(), ""
                for _, new_role, words in edits:
                    digest.update(f"{line_break}{new_role}:{words}".encode())
                    line_break = "\n"
                yield {name: repair[name] for name in REPAIR.names} | {"repaired_sha256": digest.hexdigest()}

        return _tables(digests(), DIGEST)

    columns = (conversation, turn, role, text)
    found = _with_repairs(turns, find_repairs(turns, *columns), *columns).mapInArrow(write, from_arrow_schema(DIGEST))
    if every is not None:
        ids = every.select(F.col(conversation).cast("string").alias("id")).distinct()
        found = ids.join(found, F.col("id").eqNullSafe(F.col("conversation")), "left").drop("conversation")
        found = found.withColumnRenamed("id", "conversation").fillna(0).fillna({"audit": "", "repaired_sha256": EMPTY_DIGEST})
        found = found.select(*DIGEST.names)
    kind = turns.schema[conversation].dataType
    return found.withColumn("conversation", F.col("conversation").cast(kind)).withColumnRenamed("conversation", conversation)
