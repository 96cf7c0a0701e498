"""Repair conversations so that user and assistant take turns, with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. Turns may be kept (K), given to the role that is
due (R), deleted (D), or inserted with an empty text (I). Every kind of turn,
its role and fault, is a transition between four states: nothing said yet, or
who spoke last. Transitions compose like matrices in which sums take the place
of products and minima that of sums. Equal consecutive turns are collapsed into
runs, and a run is passed in one go by the binary powers of its transition,
from the end of the conversation to its beginning. The edits are then unrolled
forwards; of equally cheap edits those come first whose letters do.

Faults are found by grouping digests of the texts. Then one task reads a
conversation in order, but holds no more of it than one letter per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cropcost.config import cut_lineage
from cropcost.llm import frames

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
_SPACE = " \t\n\x0b\x0c\r"

#: States: nothing said yet, or the role that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
ROLE_DUE = {USER: "user", ASSISTANT: "assistant"}
#: Faults. A symbol is four times the fault plus the role's place in ``_INITIALS``; other roles have place 3.
FINE, BLANK, DUPLICATE, OPEN_END = range(4)
_INITIALS = "sua"
_MAY_FOLLOW = {(0, 1), (1, 2), (2, 1)}
_NEVER = 1 << 40

Costs = tuple[int, int, int, int]


def _kept(symbol: int, state: int) -> int | None:
    """The state after keeping a turn, or None where its role isn't due."""
    role = symbol % 4
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if role < 3 and _NEXT[state] == role + 1 else None


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """How one turn may be edited, by letter: (letter, cost, next state)."""
    out, fault = [("D", DELETE, state)], symbol // 4
    if fault in (FINE, OPEN_END):
        extra = TRUNCATED * (fault == OPEN_END)
        if (kept := _kept(symbol, state)) is not None:
            out.append(("K", extra, kept))
        out.append(("R", REROLE + extra, _NEXT[state]))
    return out


def _compose(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum((a[:, :, None] + b[None, :, :]).min(1), _NEVER)


def _inserts() -> np.ndarray:
    """The costs of reaching each state from each other by insertions alone."""
    step = np.full((4, 4), _NEVER)
    np.fill_diagonal(step, 0)
    for state, after in enumerate(_NEXT):
        step[state, after] = min(step[state, after], INSERT)
    return _compose(_compose(step, step), _compose(step, step))


@lru_cache(maxsize=None)  # 16 symbols by the bits of a length
def power(symbol: int, exponent: int) -> np.ndarray:
    """The costs of passing 2 ** exponent equal turns, from each state to each state."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _compose(half, half)
    edit = np.full((4, 4), _NEVER)
    for state in range(4):
        for _, cost, after in _edits(symbol, state):
            edit[state, after] = min(edit[state, after], cost)
    return _compose(_inserts(), edit)


#: What it costs to end in each state, after insertions.
AT_END: Costs = tuple(int(x) for x in _inserts()[:, [START, ASSISTANT]].min(1))


@lru_cache(maxsize=1 << 16)
def before_run(symbol: int, length: int, after: Costs) -> Costs:
    """The least costs from the beginning of a run on, given those from its end on."""
    costs = np.array(after)
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = (power(symbol, exponent) + costs).min(1)
    return tuple(costs.tolist())


def _within_run(symbol: int, length: int, after: Costs) -> list[list[int]]:
    """The least costs with 0 to ``length`` turns of a run left, each power doubling how many are known."""
    known, exponent = np.array([after]), 0
    while len(known) <= length:
        known = np.concatenate([known, (power(symbol, exponent) + known[:, None, :]).min(2)])
        exponent += 1
    return known[: length + 1].tolist()


@lru_cache(maxsize=1 << 16)
def unroll(symbol: int, length: int, after: Costs, state: int) -> tuple[str, int]:
    """The edits of a run that begins in a state, and the state it ends in."""
    costs, letters, left = _within_run(symbol, length, after), [], length
    while left:
        options = [(letter, cost + costs[left - 1][to], to, 1) for letter, cost, to in _edits(symbol, state)]
        options.append(("I", INSERT + costs[left][_NEXT[state]], _NEXT[state], 0))
        letter, _, state, used = min(o for o in options if o[1] == costs[left][state])
        letters.append(letter)
        left -= used
    return "".join(letters), state


def plan(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """The least cost of repairing a conversation, given as (symbol, length) runs, and the letters of its edits."""
    # Costs are kept relative to the least one, so that the same few cases recur and are remembered.
    after, ends, total = AT_END, [], 0
    for symbol, length in reversed(runs):
        ends.append(after)
        after = before_run(symbol, length, after)
        total += min(after)
        after = tuple(min(x - min(after), _NEVER) for x in after)
    total += after[START]
    state, letters = START, []
    for (symbol, length), end in zip(runs, reversed(ends), strict=True):
        edits, state = unroll(symbol, length, end, state)
        letters.append(edits)
    while state not in (START, ASSISTANT):
        letters.append("I")
        state = _NEXT[state]
    return total, "".join(letters)


def _cleaned(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    spoken = F.coalesce(text, F.lit(" "))
    return turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
        spoken.alias("text"), F.unhex(F.md5(spoken)).alias("digest"),
    )


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """Conversations one after the other; their turns by number, role and digest, those without number first."""
    return turns.repartition("conversation").sortWithinPartitions("conversation", *first, F.asc_nulls_first("turn"), "role", "digest")


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple[int, int]], np.ndarray]]:
    """Per conversation of sorted rows: its id, its runs of symbols, and its known turn numbers."""
    current, runs, turns = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        own = batch.column("conversation").dictionary_encode()
        starts = np.flatnonzero(np.append(True, np.diff(own.indices.to_numpy()) != 0)).tolist()
        symbols, more, n = (batch.column(c).to_numpy().tolist() for c in ("symbol", "repeated", "n"))
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            name = own[a].as_py()
            if name != current:
                if runs:
                    yield current, runs, np.concatenate(turns)
                current, runs, turns = name, [], []
            for i in range(a, b):
                for symbol, length in ((symbols[i], 1), (more[i], n[i] - 1)):
                    if length and runs and runs[-1][0] == symbol:
                        runs[-1] = (symbol, runs[-1][1] + length)
                    elif length:
                        runs.append((symbol, length))
            # Sorted, so distinct numbers can be kept as they come.
            turns.append(np.unique(batch.column("turn").slice(a, b - a).drop_null().to_numpy()))
    if runs:
        yield current, runs, np.concatenate(turns)


def audit(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Per conversation: its faults, the least cost of a repair, and ``audit``, the letters of the edits in order.

    A turn without visible characters is ``blank``; one whose role and text came
    before is ``duplicate``; one that doesn't end in a full stop, question or
    exclamation mark is ``truncated``. The first of these that holds counts.
    ``gaps`` are turn numbers that are missing between the first and the last;
    ``illegal`` counts neighbours whose roles may not follow each other.

    Null roles and texts are one space. Turns without number come first; turns
    of the same number are ordered by role and digest. Rows without conversation
    are left out.
    """
    light = _cleaned(turns, conversation, turn, role, text)
    spoken = F.rtrim("text", F.lit(_SPACE))
    light = light.select("conversation", "turn", "role", "digest", (spoken == "").alias("blank"), (~F.right(spoken, F.lit(1)).isin(*".!?")).alias("open"))
    light = light.groupBy("conversation", "turn", "role", "digest", "blank", "open").agg(F.count(F.lit(1)).alias("n"))
    light = cut_lineage(light)
    said = ["conversation", "role", "digest"]
    number = F.struct(F.col("turn").isNotNull(), "turn")
    light = light.join(light.groupBy(*said).agg(F.min(number).alias("first")), said)
    place = F.when(F.col("role") == "", 3).otherwise(F.expr(f"coalesce(nullif(instr('{_INITIALS}', left(role, 1)), 0) - 1, 3)"))
    fault = F.when(F.col("blank"), BLANK).when(number != F.col("first"), DUPLICATE).when(F.col("open"), OPEN_END).otherwise(FINE)
    symbols = light.select(
        "conversation", "turn", "role", "digest", "n", (4 * fault + place).alias("symbol"),
        (F.when(F.col("blank"), 4 * BLANK).otherwise(4 * DUPLICATE) + place).alias("repeated"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema.names)

        for name, runs, numbers in _runs_of(batches):
            faults = [sum(n for s, n in runs if s // 4 == f) for f in (BLANK, DUPLICATE, OPEN_END)]
            illegal = sum(n - 1 for _, n in runs)  # no role may follow itself
            illegal += sum((a % 4, b % 4) not in _MAY_FOLLOW for (a, _), (b, _) in zip(runs, runs[1:], strict=False))
            distinct = len(np.unique(numbers))
            gaps = int(numbers.max() - numbers.min()) + 1 - distinct if distinct else 0
            rows.append((name, gaps, *faults, illegal, *plan(runs)))
            if len(rows) == 4096:
                yield flush()
                rows.clear()
        yield flush()

    kinds = T.StructType([
        T.StructField("conversation", symbols.schema["conversation"].dataType),
        *T.StructType.fromDDL("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string").fields,
    ])
    schema = to_arrow_schema(kinds)
    ordered = _in_order(symbols).select("conversation", "turn", "symbol", "repeated", "n")
    return frames.map_batches(ordered, run, kinds).withColumnRenamed("conversation", conversation)


def repair(
    turns: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: conversation, ``edit``, ``role`` and ``text``.

    ``audits`` is what :func:`audit` returns for the same turns. The turns of a
    conversation follow each other in one partition, in order.
    """
    said = _cleaned(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    empty = {c: F.lit(None).cast(said.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")}
    plans = audits.select(F.col(conversation).alias("conversation"), *empty.values(), "audit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state = "", 0, START
        for batch in batches:
            names, roles, texts, audits_ = (batch.column(c) for c in ("conversation", "role", "text", "audit"))
            source, letters, new_roles = [], [], []
            for i, (own, letters_of) in enumerate(zip(roles.to_pylist(), audits_.to_pylist(), strict=True)):
                if letters_of is not None:
                    edits, at, state, used = letters_of, 0, START, True
                else:
                    used = False
                while at < len(edits):
                    letter = edits[at]
                    if letter != "I" and used:
                        break
                    at += 1
                    if letter == "D":
                        used = True
                        continue
                    state = _NEXT[state] if letter != "K" or own[:1] != "s" else SYSTEM
                    source.append(i)
                    letters.append(letter)
                    new_roles.append(own if letter == "K" else ROLE_DUE[state])
                    used = used or letter != "I"
            rows = pa.array(source, pa.int64())
            inserted = pa.array([x == "I" for x in letters], pa.bool_())
            spoken = pc.if_else(inserted, pa.scalar("", texts.type), texts.take(rows))
            yield pa.RecordBatch.from_arrays([names.take(rows), pa.array(letters, pa.string()), pa.array(new_roles, pa.string()), spoken], columns)

    columns = [conversation, "edit", "role", "text"]
    kinds = T.StructType([
        T.StructField(conversation, said.schema["conversation"].dataType), *T.StructType.fromDDL("edit string, role string, text string").fields,
    ])
    ordered = _in_order(said.unionByName(plans), F.col("audit").isNull()).select("conversation", "role", "text", "audit")
    return frames.map_batches(ordered, run, kinds)


def digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation, written as lines of ``role:text``; takes what :func:`repair` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for name, role, text in zip(*(batch.column(c).to_pylist() for c in (conversation, "role", "text")), strict=True):
                if digest is None or name != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = name, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            names, found = zip(*done, strict=True) if done else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.column(conversation).type), pa.array(found, pa.string())], columns)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(conversation).type), pa.array([digest.hexdigest()])], columns)

    columns = [conversation, "sha256"]
    kinds = T.StructType([repaired.schema[conversation], T.StructField("sha256", T.StringType())])
    return frames.map_batches(repaired, run, kinds)
