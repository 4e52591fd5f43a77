"""Least-cost repair of conversations by a Viterbi search that runs in parallel chunks.

A conversation is in order if its roles are an optional system turn and then
user and assistant in turns. ``edits_of`` finds the cheapest way there from the
costs of ending well after each turn, worked out backwards. Long conversations
are cut into chunks. Each chunk starts from a guessed cost vector; those whose
neighbour found another one run again. Vectors are kept less their minimum, for
after a few turns they hardly depend on where they began, except for a constant.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import in_slices, written

WHITE = " \t\n\x0b\x0c\r"
#: First letters of the roles that matter, and one for all others.
ROLES = "suao"
FAULTS = [None, "blank", "duplicate", "truncated"]
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
DELETE, INSERT, RENAME, UNENDED = 2, 5, 1, 5
#: States: nothing yet, after system, after user, after assistant. The user or assistant turn that may follow leads to:
FOLLOWING = (2, 2, 3, 2)
NEVER = 10**6
#: Costs of ending a conversation from each state.
END = [0, 2 * INSERT, INSERT, 0]


def _costs(code: int, after: tuple[int, ...]) -> tuple[list[list[tuple[int, str, int]]], list[int]]:
    """What a turn can become from each state (cost to the end, edit, next state), and the least costs with insertions before it."""
    role, fault = ROLES[code // 4], code % 4
    extra = UNENDED if fault == TRUNCATED else 0
    ways = []
    for state, following in enumerate(FOLLOWING):
        ways.append([(DELETE + after[state], "D", state)])
        if fault not in (BLANK, DUPLICATE):
            kept = 1 if role == "s" and state == 0 else following if role == " .ua"[following] else None
            if kept is not None:
                ways[-1].append((extra + after[kept], "K", kept))
            ways[-1].append((RENAME + extra + after[following], "R", following))
    least = [min(way)[0] for way in ways]
    for _ in range(2):
        least = [min(cost, INSERT + least[following]) for cost, following in zip(least, FOLLOWING, strict=True)]
    return ways, least


@functools.lru_cache(maxsize=100_000)
def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn, less their minimum, from those after it."""
    least = _costs(code, after)[1]
    return tuple(cost - min(least) for cost in least)


@functools.lru_cache(maxsize=100_000)
def choice(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first edit by name among the cheapest, and the state that it leads to."""
    ways, least = _costs(code, after)
    inserted = (INSERT + least[FOLLOWING[state]], "I", FOLLOWING[state])
    return min((edit, to) for cost, edit, to in [*ways[state], inserted] if cost == least[state])


def edits_of(codes: bytes, state: int, after: tuple[int, ...], last: bool) -> Iterator[tuple[str, int, int]]:
    """Each edit with its turn's place in the chunk (-1: inserted) and the state behind it."""
    vectors = [after]
    for code in reversed(codes[1:]):
        vectors.append(before(code, vectors[-1]))
    for place, code in enumerate(codes):
        edit, after = "I", vectors.pop()
        while edit == "I":
            edit, state = choice(code, after, state)
            yield edit, -1 if edit == "I" else place, state
    while last and state in (1, 2):
        state = FOLLOWING[state]
        yield "I", -1, state


def _cut(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns as chunks of at most ``rows`` turns of one conversation."""
    names = ["conv_id", "turn", "said", "code", "copies"]
    conv, number, held = None, 0, []

    def chunk() -> pa.RecordBatch:
        turns, said, codes = zip(*held, strict=True)
        return pa.record_batch({
            "conv_id": pa.array([conv], pa.int64()), "chunk": pa.array([number], pa.int64()), "codes": pa.array([bytes(codes)], pa.binary()),
            "turns": pa.array([turns], pa.list_(pa.int64())), "said": pa.array([said], pa.list_(pa.binary())),
        })

    for batch in batches:
        number = number or batch["part"][0].as_py() << 40
        for conv_id, turn, said, code, copies in zip(*(batch[name].to_pylist() for name in names), strict=True):
            for copy in range(copies):
                if held and (conv_id != conv or len(held) == rows):
                    yield chunk()
                    number, held = number + 1, []
                conv = conv_id
                held.append((turn, said, code if copy == 0 or code % 4 == BLANK else code // 4 * 4 + DUPLICATE))
    if held:
        yield chunk()


def _first_costs(codes: bytes, after: list[int], _: None) -> list[int]:
    return list(functools.reduce(lambda vector, code: before(code, vector), reversed(codes), tuple(after)))


def _last_state(codes: bytes, given: list[int], after: list[int]) -> list[int]:
    *_, (_, _, state) = edits_of(codes, given[0], tuple(after), last=False)
    return [state]


def _run(batches: Iterator[pa.RecordBatch], step: Callable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("found", "codes", "given", "after")]
        found = [old if old is not None else step(*row) for old, *row in zip(*columns, strict=True)]
        yield batch.set_column(batch.schema.get_field_index("found"), "found", pa.array(found, pa.list_(pa.int32())))


def _settled(chunks: DataFrame, step: Callable, neighbour: Callable[[str], Column], edge: list[int]) -> DataFrame:
    """``given``: what each chunk's neighbour found, once all agree; ``edge`` where there is none, and as first guess."""
    edge = F.array(*map(F.lit, edge)).cast("array<int>")
    beside = F.coalesce(neighbour("found").over(Window.partitionBy("conv_id").orderBy("chunk")), edge)
    table = chunks.withColumns({"given": edge, "found": F.lit(None).cast("array<int>")})
    while True:
        table = written(table.mapInArrow(functools.partial(_run, step=step), table.schema), "chunk-pass").withColumn("beside", beside)
        stale = F.col("beside") != F.col("given")
        if table.where(stale).isEmpty():
            return table.drop("beside", "found")
        table = table.withColumns({"found": F.when(~stale, F.col("found")), "given": F.col("beside")}).drop("beside")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "chunk", "codes", "turns", "said", "start", "after", "last"]
    kinds = {"conv_id": pa.int64(), "chunk": pa.int64(), "at": pa.int32(), "edit": pa.string(), "turn": pa.int64(), "said": pa.binary(), "code": pa.int32(), "new_role": pa.string()}
    for batch in in_slices(batches):
        rows = []
        for conv_id, chunk, codes, turns, said, start, after, last in zip(*(batch[name].to_pylist() for name in names), strict=True):
            for at, (edit, place, state) in enumerate(edits_of(codes, start[0], tuple(after), last)):
                turn, words, code = (turns[place], said[place] if edit != "D" else None, codes[place]) if place >= 0 else (None, None, None)
                rows.append((conv_id, chunk, at, edit, turn, words, code, ("user", "assistant")[state - 2] if edit in "IR" else None))
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns, strict=True)})


def repair_conversations(turns: DataFrame, chunk_turns: int = 256) -> DataFrame:
    """Every turn of ``turns`` (``conv_id, turn, role, text``) with its edit, and the turns to insert.

    Turns are taken by ``turn``, null first, ties by a digest of role and text. A
    turn's fault is the first of: ``blank`` (only ASCII white space), ``duplicate``
    (the conversation has the same role and text before), ``truncated`` (doesn't
    end in ``.``, ``!`` or ``?``). Edits are K (keep, 0), R (make it a user or
    assistant turn, 1), D (delete, 2; blank and duplicate turns must go) and I
    (insert an empty user or assistant turn, 5); a truncated turn that stays adds
    5. The cheapest edits are taken, the first by name among equals.

    Returns ``conv_id, chunk, at`` (the order), ``edit, cost, fault, turn,
    initial`` (s, u, a or o for others; before the edit), ``role, text`` (after it;
    null if deleted). Null roles and texts are empty. Rows without ``conv_id`` are
    left out. Repeated rows are duplicates. An empty table gives no rows.
    """
    first = F.lit(-(2**63))  # null turns come before all others
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce("turn", first).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("said", F.unhex(F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)))
    trimmed = F.rtrim("text", F.lit(WHITE))
    fault = F.when(trimmed == "", BLANK).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    role = F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1)))
    code = F.when(role == 0, 3).otherwise(role - 1).cast("int") * 4 + fault
    light = written(rows.groupBy("conv_id", "turn", "said", code.alias("code")).agg(F.count("*").alias("copies")), "turn-codes")
    repeated = light.groupBy("conv_id", "said").agg(F.min("turn").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = (F.col("turn") > F.col("first")) & (F.col("code") % 4 != BLANK)
    light = light.join(repeated, ["conv_id", "said"], "left").withColumn("code", F.when(again, F.floor(F.col("code") / 4).cast("int") * 4 + DUPLICATE).otherwise(F.col("code")))
    order = ["conv_id", "turn", "said"]
    ordered = light.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "code", "copies", F.spark_partition_id().alias("part"))
    cut = functools.partial(_cut, rows=chunk_turns)
    chunks = written(ordered.mapInArrow(cut, "conv_id long, chunk long, codes binary, turns array<long>, said array<binary>"), "chunks")

    passes = chunks.select("conv_id", "chunk", "codes").withColumn("after", F.lit(None).cast("array<int>"))
    costs = _settled(passes, _first_costs, F.lead, END).drop("after").withColumnRenamed("given", "after")
    starts = _settled(costs, _last_state, F.lag, [0]).withColumnRenamed("given", "start").drop("codes")
    last = F.lead("chunk").over(Window.partitionBy("conv_id").orderBy("chunk")).isNull()
    edits = chunks.join(starts.withColumn("last", last), ["conv_id", "chunk"]).mapInArrow(
        _edits, "conv_id long, chunk long, at int, edit string, turn long, said binary, code int, new_role string"
    )
    said = rows.select("conv_id", "turn", "said", "role", "text").dropDuplicates(["conv_id", "turn", "said"])
    fault = F.col("code") % 4
    cost = F.element_at(F.create_map(*(F.lit(x) for x in ("K", 0, "R", RENAME, "D", DELETE, "I", INSERT))), F.col("edit"))
    return edits.join(said, order, "left").select(
        "conv_id", "chunk", "at", "edit", (cost + F.when((fault == TRUNCATED) & (F.col("edit") != "D"), UNENDED).otherwise(0)).alias("cost"),
        F.element_at(F.array(*map(F.lit, FAULTS)), fault + 1).alias("fault"), F.when(F.col("turn") != first, F.col("turn")).alias("turn"),
        F.substring(F.lit(ROLES), F.floor(F.col("code") / 4).cast("int") + 1, F.lit(1)).alias("initial"),
        F.coalesce("new_role", "role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of turns of one conversation."""
    conv, found = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if found and row["conv_id"] != conv:
                yield _line(conv, found)
                found = {}
            conv = row["conv_id"]
            if not found:
                found = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(), "turn": None, "initial": None, "lines": 0}
            found["cost"] += row["cost"]
            found["audit"].append(row["edit"])
            if row["edit"] != "I":
                if row["fault"]:
                    found[row["fault"]] += 1
                found["illegal"] += found["initial"] is not None and found["initial"] + row["initial"] not in ("su", "ua", "au")
                found["initial"] = row["initial"]
                if row["turn"] is not None:
                    found["gaps"] += max(0, row["turn"] - found["turn"] - 1) if found["turn"] is not None else 0
                    found["turn"] = row["turn"]
            if row["edit"] != "D":
                found["hash"].update(f"{chr(10) if found['lines'] else ''}{row['role']}:{row['text']}".encode())
                found["lines"] += 1
    if found:
        yield _line(conv, found)


def _line(conv_id: int, found: dict) -> pa.RecordBatch:
    counts = {name: pa.array([found[name]], pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return pa.record_batch({"conv_id": pa.array([conv_id], pa.int64()), **counts, "audit": ["".join(found["audit"])], "repaired_sha256": [found["hash"].hexdigest()]})


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    ``gaps`` (missing turn numbers), the number of ``blank, duplicate, truncated``
    turns, ``illegal`` (neighbours whose roles don't follow each other), ``cost``,
    ``audit`` (the edits' letters) and ``repaired_sha256`` (of the repaired turns as
    ``role:text`` lines). Turns pass one by one, so that a long conversation needs
    no more memory than its audit.
    """
    rows = edits.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "at")
    kinds = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return rows.mapInArrow(_report, f"conv_id long, {kinds}, audit string, repaired_sha256 string")
