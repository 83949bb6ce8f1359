"""Repair the turn structure of chats by aligning them with the alternating pattern.

A sound chat is empty, or an optional system turn followed by pairs of user and assistant
turns.  Turns are aligned with the pattern's strings by Wagner-Fischer edit tables.  All
strings with the same last role share their endings, so one table, filled from the end,
holds the cost of every feasible length.  A first narrow band gives an incumbent cost;
a band as wide as that cost allows (Ukkonen) then holds every cheapest alignment.  Each
length that reaches the least cost is traced back, and the traced edits are compared.

Long chats are cut into pieces of a bounded number of turns.  A piece is aligned for each
state the chat can be in before and after it, and a short chain over the pieces picks the
states, so no task needs more than a piece's turns at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.storage import running_total
from tremorlake.sources.storage import written

PIECE_TURNS = 64

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Where a chat stands: nothing yet, or after a turn of one of the roles.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = "uuau"                 # the role that a pair needs next in each state
MISSING = (0, 2, 1, 0)            # turns to insert so that the chat may end in a state
FAR = 1 << 40

LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}


def edit_table(turns: list[tuple[str, bool, int]], last: str, band: int) -> list[dict[int, int]]:
    """``table[i][m]``: least cost of turning the turns from ``i`` on into ``m`` alternating ones ending in ``last``.

    A turn is its role's initial, whether it must go, and what keeping it costs.  Only
    cells within ``band`` of the diagonal are filled.  No turn is inserted after the last one.
    """
    other = "a" if last == "u" else "u"
    table: list[dict[int, int]] = [{} for _ in turns] + [{0: 0}]
    for i in range(len(turns) - 1, -1, -1):
        role, must_go, flaw = turns[i]
        below, row, left = table[i + 1], table[i], FAR
        for m in range(max(0, len(turns) - i - band), len(turns) - i + band + 1):
            cost = min(below.get(m, FAR) + DELETE, left + INSERT)
            if m and not must_go:
                wanted = last if m % 2 else other
                cost = min(cost, below.get(m - 1, FAR) + flaw + (0 if role == wanted else REROLE))
            if cost < FAR:
                row[m] = cost
            left = cost
    return table


def _trace(turns: list[tuple[str, bool, int]], table: list[dict[int, int]], m: int, last: str, i: int = 0) -> str:
    """The cheapest edits from cell ``(i, m)`` whose initials come first in ASCII order."""
    other, audit = "a" if last == "u" else "u", []
    while i < len(turns):
        here, (role, must_go, flaw) = table[i][m], turns[i]
        if table[i + 1].get(m, FAR) + DELETE == here:
            audit.append("D")
            i += 1
        elif m and table[i].get(m - 1, FAR) + INSERT == here:
            audit.append("I")
            m -= 1
        else:
            audit.append("K" if role == (last if m % 2 else other) else "R")
            i, m = i + 1, m - 1
    return "".join(audit)


def _options(turns: list[tuple[str, bool, int]], befores: range, band: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest cost and edits from each state before the turns to each state after them."""
    cells: dict[tuple[int, int], list] = {}

    def offer(before: int, after: int, cost: int, trace) -> None:
        held = cells.setdefault((before, after), [cost])
        if cost < held[0]:
            held[:] = [cost]
        if cost == held[0]:
            held.append(trace)

    for before in befores:
        offer(before, before, DELETE * len(turns), lambda: "D" * len(turns))
    for after, last in ((USER, "u"), (ASSISTANT, "a")):
        table = edit_table(turns, last, band)
        starts = lambda m, before: m and (m % 2 == 1) == (EXPECTED[before] == last)
        for m, cost in table[0].items():
            for before in befores:
                if starts(m, before):
                    offer(before, after, cost, lambda t=table, m=m, last=last: _trace(turns, t, m, last))
        if START in befores:  # a leading system turn, with all turns before it deleted
            for i, (role, must_go, flaw) in enumerate(turns):
                if role != "s" or must_go:
                    continue
                ahead = "D" * i + "K"
                if last == "u":
                    rest = len(turns) - i - 1
                    offer(START, SYSTEM, DELETE * (i + rest) + flaw, lambda a=ahead, r=rest: a + "D" * r)
                for m, cost in table[i + 1].items():
                    if starts(m, SYSTEM):
                        offer(START, after, DELETE * i + flaw + cost,
                              lambda a=ahead, t=table, m=m, last=last, i=i: a + _trace(turns, t, m, last, i + 1))
    return {states: (held[0], min(trace() for trace in held[1:])) for states, held in cells.items()}


def align(turns: list[tuple[str, bool, int]], befores: range = range(4)) -> dict[tuple[int, int], tuple[int, str]]:
    """All ways through a piece: ``(before, after)`` to the least cost and its first audit."""
    band = 2
    while True:
        found = _options(turns, befores, band)
        reachable = [(b, a) for b in befores for a in (USER, ASSISTANT)] if turns else []
        # Whoever leaves the band inserts or deletes more turns than the incumbent cost pays for.
        needed = max((found[s][0] if s in found else 2 * len(turns) + 6 for s in reachable), default=0) // min(INSERT, DELETE)
        if needed <= band:
            return found
        band = needed


def choose_states(pieces: list[dict[tuple[int, int], tuple[int, int]]]) -> list[tuple[int, int]]:
    """The states before and after each piece on the cheapest way through all of them.

    ``pieces`` map states to their cost and to the rank of their audit.  Audits of one
    piece are never the beginning of one another, as each ends with the edit of the last
    turn, so the first difference in any piece settles a tie.
    """
    ahead = [[INSERT * n for n in MISSING]]
    for options in reversed(pieces):
        ahead.append([min((cost + ahead[-1][after] for (b, after), (cost, _) in options.items() if b == before), default=FAR)
                      for before in range(4)])
    state, chosen = START, []
    for options, later in zip(pieces, ahead[-2::-1]):
        *_, after = min((cost + later[after], rank, after) for (b, after), (cost, rank) in options.items() if b == state)
        chosen.append((state, after))
        state = after
    return chosen


def _gather(conversations: DataFrame) -> DataFrame:
    """Turns gathered by chat and piece, in order, with what is wrong with each."""
    # As a struct, a missing id equals itself, so turns without one form a chat of their own.
    turns = conversations.select(F.struct("conv_id").alias("chat"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.withColumns({"key": F.xxhash64("role", "text"), "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"),
                               "cut": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")})
    long = turns.groupBy("chat").count().filter(F.col("count") > PIECE_TURNS).select("chat")
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    placed = running_total(turns.join(long, "chat", "left_semi"), "chat", order, F.lit(1), "at", "long-chats")
    first = placed.groupBy("chat", "key").agg(F.min("at").alias("at")).select("chat", "at", F.lit(False).alias("again"))
    placed = (placed.join(first, ["chat", "at"], "left").withColumn("again", F.coalesce("again", F.lit(True)))
              .withColumn("piece", F.floor(F.col("at") / PIECE_TURNS)).drop("at"))
    short = turns.join(long, "chat", "left_anti").withColumns({"again": F.lit(False), "piece": F.lit(0).cast("long")})
    return short.unionByName(placed).groupBy("chat", "piece").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "key", "blank", "cut", "again"))).alias("turns"))


INSPECTED = ("blank long, duplicate long, truncated long, illegal long, opens string, closes string, "
             "options array<struct<before:int,after:int,cost:long,rank:int,audit:string>>")
CHOSEN = "array<struct<piece:long,before:int,after:int,missing:int>>"
REPAIRED = "array<struct<role:string,text:string>>"


def _inspect(piece, roles, keys, blank, cut, again):
    """Faults of a piece's turns, and every way through it."""
    turns, counts, known = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), set()
    initials = [role[:1] for role in roles]
    for initial, key, is_blank, is_cut, seen in zip(initials, keys, blank, cut, again):
        fault = "blank" if is_blank else "duplicate" if seen or key in known else "truncated" if is_cut else None
        known.add(key)
        if fault:
            counts[fault] += 1
        turns.append((initial, fault in ("blank", "duplicate"), TRUNCATED if fault == "truncated" else 0))
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    found = align(turns, range(4) if piece else range(1))
    options = sorted((audit, *states, cost) for states, (cost, audit) in found.items())
    return (*counts.values(), illegal, initials[0], initials[-1],
            [(before, after, cost, rank, audit) for rank, (audit, before, after, cost) in enumerate(options)])


def _choose(pieces):
    """The states around each piece of a chat, and how many turns its end still lacks."""
    states = choose_states([{(o.before, o.after): (o.cost, o.rank) for o in p.options} for p in pieces])
    lacking = [0] * (len(states) - 1) + [MISSING[states[-1][1]]]
    return [(p.piece, *around, n) for p, around, n in zip(pieces, states, lacking)]


def _apply(state, audit, roles, texts):
    """The turns that the edits leave."""
    result, turns = [], zip(roles, texts)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[EXPECTED[state]]
        result.append((role, text))
        state = "sua".index(role[:1]) + 1
    return result


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Sound chats with the fewest changes; needs ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, nulls first, then by role and text.  Blank turns and
    turns that repeat an earlier one (same role and text) are deleted.  A null role or text
    counts as a space, and turns without a ``conv_id`` form one chat.  Returns a row for
    each ``piece`` of up to 64 turns of a chat: its fault counts (``blank``, ``duplicate``,
    ``truncated``), ``illegal`` successions within it, the initials of its first and last
    role (``opens``, ``closes``), the ``cost`` and ``audit`` of its edits (K keep, R change
    the role, D delete, I insert an empty turn) and the ``repaired`` turns.  Of equally
    cheap audits the first in ASCII order wins.
    """
    inspect, choose, apply = (F.udf(f, t, useArrow=True) for f, t in ((_inspect, INSPECTED), (_choose, CHOSEN), (_apply, REPAIRED)))
    pieces = _gather(conversations)
    of = lambda name: F.col(f"turns.{name}")
    inspected = written(pieces.withColumn("found", inspect("piece", *map(of, ("role", "key", "blank", "cut", "again"))))
                        .select("chat", "piece", of("role").alias("roles"), of("text").alias("texts"), "found.*"), "chat-pieces")
    narrow = F.transform("options", lambda o: o.dropFields("audit")).alias("options")
    chosen = (inspected.select("chat", F.struct("piece", narrow).alias("p")).groupBy("chat")
              .agg(F.sort_array(F.collect_list("p")).alias("pieces")).select("chat", F.inline(choose("pieces"))))
    joined = inspected.join(chosen, ["chat", "piece"])
    own = F.filter("options", lambda o: (o["before"] == F.col("before")) & (o["after"] == F.col("after")))[0]
    edited = joined.withColumn("own", own).withColumns({
        "cost": F.col("own.cost") + INSERT * F.col("missing"),
        "audit": F.concat("own.audit", F.expr("repeat('I', missing)"))})
    return edited.select("chat.conv_id", "piece", "blank", "duplicate", "truncated", "illegal", "opens", "closes", "cost", "audit",
                         apply("before", "audit", "roles", "texts").alias("repaired"))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of each chat, which arrive in order; holds one chat's sums at a time."""
    names = ("blank", "duplicate", "truncated", "illegal", "cost")
    chat, sums = None, {}

    def closed() -> dict:
        return {k: v for k, v in sums.items() if k in _SUMMARY.names} | {
            "audit": "".join(sums["audits"]), "repaired_sha256": sums["digest"].hexdigest()}

    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            if not sums or piece["conv_id"] != chat:
                if sums:
                    done.append(closed())
                chat = piece["conv_id"]
                sums = dict.fromkeys(names, 0) | {"conv_id": chat, "audits": [], "digest": hashlib.sha256(), "joint": b"", "closes": None}
            elif sums["closes"] + piece["opens"] not in LEGAL:
                sums["illegal"] += 1
            for name in names:
                sums[name] += piece[name]
            sums["audits"].append(piece["audit"])
            sums["closes"] = piece["closes"]
            for turn in piece["repaired"]:
                sums["digest"].update(sums["joint"] + f"{turn['role']}:{turn['text']}".encode())
                sums["joint"] = b"\n"
        if done:
            yield pa.RecordBatch.from_pylist(done, _SUMMARY)
    if sums:
        yield pa.RecordBatch.from_pylist([closed()], _SUMMARY)


_SUMMARY = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")),
                      ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per chat: missing turn numbers, faults, and the repair's cost, audit and digest.

    ``gaps`` counts the numbers between the lowest and the highest ``turn`` that no turn
    has.  ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.
    An empty table gives no rows; the ids must be numbers.
    """
    turns = conversations.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    pieces = repair_conversations(conversations.withColumn("conv_id", F.col("conv_id").cast("long")))
    summed = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        _summaries, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    return turns.withColumnRenamed("conv_id", "id").join(summed, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
