"""Repair of damaged conversations with as few edits as possible.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns by pairs.  Turns are kept, deleted or given another role,
and empty turns are inserted.  Costs: another role 2, an inserted turn 2, a
deleted turn 3, a truncated turn that stays 1.  Blank and repeated turns must
go.  Among the cheapest repairs the one with the first audit string in
alphabetical order is taken (``D`` delete, ``I`` insert, ``K`` keep, ``R`` role).

Only four states matter between two turns: nothing yet, or the last role.  The
repair is found by Hirschberg's divide and conquer.  Four costs are carried
forward to the middle and four backward to it; the best crossing splits the
conversation, and both halves are solved in the same way, in linear space.

A long conversation is first cut into pieces of 4,096 turns.  Each piece is
reduced to its costs from state to state, in its own task.  The same search over
pieces then finds the states between them, and each piece is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import map_runs
from quarry.operators.ordering import global_row_number

PIECE_TURNS = 4_096
STATES = range(4)  # nothing yet, after system, after user, after assistant
START = DONE = 0
INSERTED = {0: "u", 1: "u", 2: "a", 3: "u"}  # the only role that may be inserted after each state
AFTER = {"s": 1, "u": 2, "a": 3}
LEGAL_PAIRS = ("su", "ua", "au")
NEVER = 10**15

Step = tuple[tuple[tuple[int, int], ...], ...]  # cost and alphabetical rank, by state before and after


@lru_cache(None)
def single_edits(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits for one turn by the states before and after it, inserted turns before it included.

    ``code`` is the role's initial, a capital for truncated turns, ``-`` for a
    turn that must go, and ``.`` for the end of the conversation.
    """
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state = before
        for inserted in range(3):
            cost, audit = 2 * inserted, "I" * inserted
            role, truncated = code.lower(), int(code.isupper())
            options = []
            if code == ".":
                options = [(DONE, cost, audit)] if state in (0, 3) else []
            else:
                options.append((state, cost + 3, audit + "D"))
                if code != "-":
                    options.append((AFTER[INSERTED[state]], cost + truncated + 2, audit + "R"))
                    if role == INSERTED[state] or (role == "s" and state == START):
                        options.append((AFTER[role], cost + truncated, audit + "K"))
            for after, total, edits in options:
                found[before, after] = min(found.get((before, after), (NEVER, "")), (total, edits))
            state = AFTER[INSERTED[state]]
    return found


@lru_cache(None)
def single_step(code: str) -> Step:
    """The costs of one turn, with the alphabetical rank of its edits among those from the same state."""
    edits = single_edits(code)
    rows = []
    for before in STATES:
        options = [edits.get((before, after), (NEVER, "")) for after in STATES]
        order = sorted(STATES, key=lambda q: options[q][1])
        rows.append(tuple((options[q][0], order.index(q)) for q in STATES))
    return tuple(rows)


def forward(steps: list[Step], start: int) -> list[tuple[int, int]]:
    """Cost and alphabetical rank of the best edits from ``start`` to each state after all steps."""
    best = [(0 if s == start else NEVER, s) for s in STATES]
    for step in steps:
        options = [min((best[s][0] + step[s][q][0], best[s][1], step[s][q][1]) for s in STATES) for q in STATES]
        order = sorted(STATES, key=lambda q: options[q][1:])
        best = [(min(options[q][0], NEVER), order.index(q)) for q in STATES]
    return best


def backward(steps: list[Step], end: int) -> list[int]:
    """Cost of the best edits from each state before all steps to ``end``."""
    cost = [0 if s == end else NEVER for s in STATES]
    for step in reversed(steps):
        cost = [min(step[s][q][0] + cost[q] for q in STATES) for s in STATES]
    return cost


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The states before each step, and ``end``, on the cheapest way; among equals the first in the alphabet."""
    if len(steps) < 2:
        return [start, end][:len(steps) + 1]
    middle = len(steps) // 2
    rest = backward(steps[middle:], end)
    best = forward(steps[:middle], start)
    cross = min(STATES, key=lambda q: (best[q][0] + rest[q], best[q][1]))
    return crossings(steps[:middle], start, cross) + crossings(steps[middle:], cross, end)[1:]


@lru_cache(5_000)
def edits_between(codes: str, start: int, end: int) -> tuple[int, str, str]:
    """Cost, audit and new roles of a piece; a role is ``=`` for a kept turn and ``-`` for a deleted one."""
    states = crossings([single_step(c) for c in codes], start, end)
    cost, audit, roles = 0, "", ""
    for code, state, after in zip(codes, states, states[1:]):
        part, edits = single_edits(code)[state, after]
        cost, audit = cost + part, audit + edits
        for edit in edits:
            roles += {"K": "=", "D": "-"}.get(edit, INSERTED[state])
            state = AFTER[INSERTED[state]]  # only insertions have edits after them
    return cost, audit, roles


def code_turns(placed: DataFrame) -> DataFrame:
    """Each turn's piece, role initial, first fault, and the code that the search reads; no texts."""
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    short = placed.select("conv_id", F.expr(f"place div {PIECE_TURNS}").alias("piece"), "place", "turn",
                          F.left("role", F.lit(1)).alias("initial"), said.alias("said"), last.alias("last"))
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("place")) > 1
    fault = (F.when(F.col("last") == "", "blank").when(again, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    return short.withColumn("fault", fault).withColumn("code", code).drop("said", "last")


PIECES = ("conv_id bigint, piece bigint, place bigint, codes string, ends string, low bigint, high bigint, costs array<bigint>, "
          "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint")


def cut_pieces(coded: DataFrame) -> DataFrame:
    """One row for each piece of a conversation: its faults, its codes, and its costs from state to state."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv, piece, places, turns, initials, faults, codes = zip(*rows)
        known = [t for t in turns if t is not None]
        low, high = min(known, default=None), max(known, default=None)
        steps = [single_step(c) for c in codes]
        costs = [value for start in STATES for pair in forward(steps, start) for value in pair]
        yield (conv[0], piece[0], places[0], "".join(codes), f"{initials[0] or ' '}{initials[-1] or ' '}", low, high, costs,
               high - low + 1 - len(set(known)) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
               sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])))

    columns = ["conv_id", "piece", "place", "turn", "initial", "fault", "code"]
    return map_runs(coded.select(columns), ["conv_id", "piece"], ["place"], PIECES, work)


SOLVED = ("conv_id bigint, piece bigint, place bigint, codes string, start int, end int, "
          "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The states between a conversation's pieces, and the gaps and role pairs across their borders."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        rows = list(rows)
        steps = [tuple(tuple(zip(c[i:i + 8:2], c[i + 1:i + 8:2])) for i in range(0, 32, 8)) for c in (row[7] for row in rows)]
        states = crossings([*steps, single_step(".")], START, DONE)
        high, ends = None, ""
        for row, start, end in zip(rows, states, states[1:]):
            conv, piece, place, codes, own_ends, low, own_high, _, gaps, *faults, illegal = row
            if high is not None and low is not None:
                gaps += max(low - high - 1, 0)
            illegal += bool(ends) and ends[1] + own_ends[0] not in LEGAL_PAIRS
            high, ends = high if own_high is None else own_high, own_ends
            yield conv, piece, place, codes + "." * (row is rows[-1]), start, end if row is not rows[-1] else DONE, gaps, *faults, illegal

    return map_runs(pieces, ["conv_id"], ["piece"], SOLVED, work)


EDITED = ("conv_id bigint, piece bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, turns array<struct<place: bigint, step: int, edit: string, role: string>>")
ROLES = {"u": "user", "a": "assistant"}


def edit_pieces(solved: DataFrame) -> DataFrame:
    """Audit string and resulting turns of every piece."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, piece, place, codes, start, end, *faults in rows:
            cost, audit, roles = edits_between(codes, start, end)
            turns, step = [], 0
            for edit, role in zip(audit, roles):
                if edit != "D":
                    turns.append((place, step, edit, ROLES.get(role)))
                place, step = (place, step + 1) if edit == "I" else (place + 1, 0)
            yield conv, piece, *faults, cost, audit, turns

    return map_runs(solved, ["conv_id", "piece"], [], EDITED, work)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and repair of every conversation, and the repaired turns.

    The first result has per ``conv_id`` the missing turn numbers (``gaps``), the
    turns by their first fault (``blank``, ``duplicate``, ``truncated``), the
    ``illegal`` pairs of neighbouring roles, and the repair's ``cost`` and ``audit``.
    The second has ``conv_id``, ``place`` and ``step`` (their order), ``edit``,
    ``role`` and ``text``.

    Turns without a number come first; equal numbers follow role and text.
    Null roles and texts count as empty, and a role other than system, user and
    assistant has to change.  Turns whose ``conv_id`` is null form one
    conversation.  An empty table gives empty results; other columns are left out.
    """
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    placed = global_row_number(plain, order, "place")
    edited = edit_pieces(join_pieces(cut_pieces(code_turns(placed)))).checkpoint()
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))), lambda p: p.audit), "")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = edited.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), audit.alias("audit"))
    left = edited.select("conv_id", F.inline("turns"))
    stayed = left.where("edit != 'I'").join(placed.select("place", F.col("role").alias("old"), "text"), "place")
    repaired = (left.where("edit = 'I'").withColumn("text", F.lit(""))
                .unionByName(stayed.select("conv_id", "place", "step", "edit", F.coalesce("role", "old").alias("role"), "text")))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, read in the order of ``place`` and ``step``."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        first, total = True, sha256()
        for conv, _, _, role, text in rows:
            total.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
        yield conv, total.hexdigest()

    return map_runs(turns.select("conv_id", "place", "step", "role", "text"), ["conv_id"], ["place", "step"],
                    "conv_id bigint, repaired_sha256 string", work)
