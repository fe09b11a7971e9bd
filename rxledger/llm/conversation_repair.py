"""Cheapest repair of conversations whose turns are lost, empty, repeated, cut off or mislabelled.

A repair is a derivation: a turn in its place is kept, given another role or
deleted, turns may be inserted, and the roles that remain must form an optional
system turn and whole exchanges of user and assistant. Knuth's generalisation
of Dijkstra's algorithm finds the lightest derivation: items wait in an agenda
by (cost, turns covered, edits), and an item taken from it is final.

Conversations of any length are cut into spans of bounded size. Each span is
solved on its own for every way to enter and leave it, the spans' solutions are
then joined by the same kind of deduction, and texts are only streamed past.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_TURNS = 1000
WHITE = " \t\n\x0b\x0c\r"

# Edits, their letters and costs.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5  # for a truncated turn that stays

# What may follow: nothing yet, a system turn, a user turn, a whole exchange.
STATES = range(4)
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}


def lightest(axioms: Iterable, deduce: Callable, goal=None) -> dict:
    """Least value of every item that can be deduced, or of those up to ``goal``.

    ``axioms`` are (value, item) pairs; ``deduce(item, value, final)`` yields
    the (value, item) pairs that follow from a newly final item and the items
    final before it. A deduction must not be worth less than any of its
    premises, nor less for a better premise.
    """
    agenda, final = list(axioms), {}
    heapq.heapify(agenda)
    while agenda and goal not in final:
        value, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = value
        for found in deduce(item, value, final):
            if found[1] not in final:
                heapq.heappush(agenda, found)
    return final


def _joined(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] + right[1], left[2] + right[2]


# Items: ("part", k, state) is a repair of the first k turns that ends in a state,
# ("turn", k, role) is turn k standing with a role, or with none once deleted.
def _turn_items(codes: str) -> Iterable:
    """The ways to treat each turn; a code is a role's initial (capital if cut off) or x for one that must go."""
    for k, code in enumerate(codes):
        yield (COSTS[DELETE], 1, DELETE), ("turn", k, "")
        if code == "x":
            continue
        extra, role = (CUT_OFF_COST if code.isupper() else 0), code.lower()
        if role in "sua":
            yield (extra + COSTS[KEEP], 1, KEEP), ("turn", k, role)
        for other in ROLES:
            if other != role:
                yield (extra + COSTS[REROLE], 1, REROLE), ("turn", k, other)


def _next_parts(item: tuple, value: tuple, final: dict) -> Iterable:
    kind, k, what = item
    if kind == "part":
        for role, after in FOLLOWS[what].items():
            if role in ROLES:
                yield _joined(value, (COSTS[INSERT], 0, INSERT)), ("part", k, after)
            if ("turn", k, role) in final:
                yield _joined(value, final["turn", k, role]), ("part", k + 1, after)
        if ("turn", k, "") in final:
            yield _joined(value, final["turn", k, ""]), ("part", k + 1, what)
    else:
        for state in STATES:
            after = FOLLOWS[state].get(what) if what else state
            if after is not None and ("part", k, state) in final:
                yield _joined(final["part", k, state], value), ("part", k + 1, after)


@lru_cache(1 << 16)
def span_repairs(codes: str, entry: int) -> dict[int, tuple]:
    """Lightest repair (cost, turns, edits) of a span entered in a state, by the state it ends in."""
    final = lightest([((0, 0, ""), ("part", 0, entry)), *_turn_items(codes)], _next_parts)
    return {state: final["part", len(codes), state] for state in STATES if ("part", len(codes), state) in final}


def _joined_spans(before: dict[int, tuple], span: dict[tuple[int, int], tuple]) -> dict[int, tuple]:
    """Lightest repairs up to a span's end, from those up to its start and the span's own."""
    if before == {0: (0, 0, "")}:
        return {after: value for (state, after), value in span.items() if state == 0}
    axioms = [(value, ("before", state, state)) for state, value in before.items()]
    axioms += [(value, ("span", state, after)) for (state, after), value in span.items()]

    def join(item, value, final):
        kind, state, after = item
        if kind == "before":
            for other in STATES:
                if ("span", state, other) in final:
                    yield _joined(value, final["span", state, other]), ("after", other, other)
        elif kind == "span" and ("before", state, state) in final:
            yield _joined(final["before", state, state], value), ("after", after, after)

    final = lightest(axioms, join)
    return {state: final["after", state, state] for state in STATES if ("after", state, state) in final}


_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_KEY = ["conv_id", "turn", "role", "digest"]
_REPAIR = "struct<entry:int,leave:int,cost:long,turns:long,edits:string>"
_SPAN = (
    f"part int, place int, repairs array<{_REPAIR}>, counts array<long>, initials string, "
    "first_turn long, last_turn long, n_turns long"
)


def _marked(turns: DataFrame) -> DataFrame:
    """What the search needs of every turn: its place, its role's initial and its first fault, but not its text."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = turns.select(
        "conv_id", "turn", "role", F.unhex(F.md5("text")).alias("digest"), F.left("role", F.lit(1)).alias("initial"),
        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("").alias("fault"))
    # Texts that recur in a later turn; repeats within one turn are neighbours in the order below.
    same = ("conv_id", "role", "digest")
    again = rows.where("fault <> 'b'").groupBy(*[F.col(name).alias(f"same_{name}") for name in same]).agg(
        F.min("turn").alias("first_turn"), F.max("turn").alias("final_turn"), F.bool_or(F.isnull("turn")).alias("unplaced"),
    ).where("final_turn > first_turn or (unplaced and final_turn is not null)")
    later = F.coalesce(F.col("turn").isNotNull() & (F.col("unplaced") | (F.col("turn") > F.col("first_turn"))), F.lit(False))
    return rows.join(again, [F.col(name).eqNullSafe(F.col(f"same_{name}")) for name in same], "left").select(
        *_KEY, "initial", "fault", later.alias("later"))


def _spans(batches):
    """Cut sorted turns into spans of one conversation and solve each."""
    part, place, state = TaskContext.get().partitionId(), 0, None

    def solved():
        codes = "".join(state["codes"])
        # Only a partition's first span can continue a conversation that starts elsewhere.
        entries = (0,) if state["opens"] else STATES
        return {
            "conv_id": state["conv_id"], "part": part, "place": place,
            "repairs": [
                dict(zip(("entry", "leave", "cost", "turns", "edits"), (entry, leave, *value)))
                for entry in entries for leave, value in span_repairs(codes, entry).items()],
            "counts": [state[name] for name in _COUNTS], "initials": state["first"] + state["last"],
            "first_turn": state["first_turn"], "last_turn": state["last_turn"], "n_turns": state["n_turns"],
        }

    for batch in batches:
        found = []
        for conv_id, turn, role, digest, initial, fault, later in zip(*(column.to_pylist() for column in batch.columns)):
            whole = state is None or state["conv_id"] != conv_id
            if whole or len(state["codes"]) >= SPAN_TURNS:
                if state:
                    found.append(solved())
                    place += 1
                state = {
                    "conv_id": conv_id, "opens": whole and state is not None, "codes": [], "first": initial or "-",
                    "last": None, "first_turn": None, "last_turn": None, "n_turns": 0, "previous": None if whole else state["previous"],
                } | dict.fromkeys(_COUNTS, 0)
            if fault != "b" and (later or (turn, role, digest) == state["previous"]):
                fault = "d"
            name = {"b": "blank", "d": "duplicate", "t": "truncated"}.get(fault)
            if name:
                state[name] += 1
            if state["last"] is not None and state["last"] + initial not in LEGAL:
                state["illegal"] += 1
            if turn is not None and turn != state["last_turn"]:
                state["n_turns"] += 1
                state["last_turn"] = turn
                if state["first_turn"] is None:
                    state["first_turn"] = turn
            role_code = initial if initial in ("s", "u", "a") else "o"
            state["codes"].append("x" if fault in ("b", "d") else role_code.upper() if fault == "t" else role_code)
            state["last"], state["previous"] = initial or "-", (turn, role, digest)
        yield pa.RecordBatch.from_pylist(found, _SPAN_ARROW)
    if state:
        yield pa.RecordBatch.from_pylist([solved()], _SPAN_ARROW)


_SPAN_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int32()),
    ("repairs", pa.list_(pa.struct([
        ("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("turns", pa.int64()), ("edits", pa.string())]))),
    ("counts", pa.list_(pa.int64())), ("initials", pa.string()),
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("n_turns", pa.int64()),
])




class _Conversation:
    """One conversation while its spans, and then its turns, are streamed past."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.repairs, self.counts = {0: (0, 0, "")}, [0] * len(_COUNTS)
        self.last = self.first_turn = self.last_turn = self.edits = None
        self.n_turns = self.at = self.state = 0

    def add_span(self, span: dict) -> None:
        repairs = {(r["entry"], r["leave"]): (r["cost"], r["turns"], r["edits"]) for r in span["repairs"]}
        self.repairs = _joined_spans(self.repairs, repairs)
        self.counts = [a + b for a, b in zip(self.counts, span["counts"])]
        first, last = span["initials"]
        if self.last is not None and self.last + first not in LEGAL:
            self.counts[_COUNTS.index("illegal")] += 1
        self.last = last
        if span["n_turns"]:
            self.n_turns += span["n_turns"] - (span["first_turn"] == self.last_turn)
            self.first_turn = span["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = span["last_turn"]

    def settle(self) -> None:
        """Choose the lightest repair of all turns."""
        if self.edits is None:
            self.cost, _, self.edits = min(self.repairs[state] for state in COMPLETE if state in self.repairs)
            self.repairs = None

    def _follow(self, role: str) -> None:
        self.state = FOLLOWS[self.state][role]

    def _changed(self) -> str:
        """The one role, user or assistant, that may stand here."""
        role = next(role for role in FOLLOWS[self.state] if role in ROLES)
        self._follow(role)
        return ROLES[role]

    def inserted(self):
        """Turns to insert before the next one, as (edit, role, text)."""
        while self.edits[self.at : self.at + 1] == INSERT:
            self.at += 1
            yield INSERT, self._changed(), ""

    def repaired(self, role: str, text: str):
        """What becomes of the next turn, with the turns inserted before it."""
        self.settle()
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit == KEEP:
            self._follow(role[0])
        elif edit == REROLE:
            role = self._changed()
        if edit != DELETE:
            yield edit, role, text

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0


def _repaired(turns: DataFrame):
    """Rows for :func:`_stream`: every conversation's spans in order, then its turns in order."""
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Equal keys share a partition, and a long conversation is dealt over several.
    ordered = _marked(turns).repartitionByRange(*_KEY).sortWithinPartitions(*_KEY)
    spans = ordered.mapInArrow(_spans, "conv_id long, " + _SPAN)
    spans = spans.select("conv_id", F.struct(*spans.columns[1:]).alias("span"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))])
    texts = turns.select("conv_id", F.lit(None).cast(spans.schema["span"].dataType).alias("span"), "turn", "role", "text")
    return spans.unionByName(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.isnull("span"), "span.part", "span.place", "turn", "role", F.unhex(F.md5("text")))


def _stream(batches, begin: Callable, visit: Callable, end: Callable, schema: pa.Schema):
    """Drive one conversation after the other; the callbacks append to the rows of a batch."""
    now = None
    for batch in batches:
        rows = []
        for conv_id, span, _, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now:
                    end(now, rows)
                now = begin(_Conversation(conv_id))
            if span is not None:
                now.add_span(span)
            else:
                visit(now, role, text, rows)
        yield pa.RecordBatch.from_pylist(rows, schema)
    if now:
        rows = []
        end(now, rows)
        yield pa.RecordBatch.from_pylist(rows, schema)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation of ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Turns are taken by turn, nulls first, ties by role and then by a digest of
    the text. A turn's first fault counts: blank, duplicate (role and text
    occur earlier) or truncated (its last visible character is none of ``.!?``).
    Keeping a turn costs 0, making it user or assistant 1, deleting it 2,
    inserting an empty turn 5, and a truncated turn that stays 5 more; blank
    and duplicate turns must go. Of equally cheap repairs the one whose edit
    letters (K, R, D, I) sort first is taken.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost, audit
    (the edit letters) and repaired_sha256 (of the repaired ``role:text``
    lines). Null roles and texts count as empty, turns without conv_id as one
    conversation, other columns are ignored, and an empty table gives no rows.
    A digest reads its conversation in order, so one task streams each
    conversation's texts; it holds only their edit letters.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64())] + [(name, pa.int64()) for name in _COUNTS] + [
        ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def begin(now):
        now.digest, now.started = hashlib.sha256(), False
        return now

    def add(now, found):
        for _, role, text in found:
            now.digest.update(f"{chr(10) if now.started else ''}{role}:{text}".encode())
            now.started = True

    def end(now, rows):
        now.settle()
        add(now, now.inserted())
        rows.append({
            "conv_id": now.conv_id, "gaps": now.gaps(), **dict(zip(_COUNTS, now.counts)), "cost": now.cost,
            "audit": now.edits, "repaired_sha256": now.digest.hexdigest()})

    return _repaired(turns).mapInArrow(
        lambda batches: _stream(batches, begin, lambda now, role, text, rows: add(now, now.repaired(role, text)), end, schema),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the repair of :func:`conversation_repairs`.

    Returns conv_id, place (from 0), role, text and edit (K, R or I).
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def begin(now):
        now.place = 0
        return now

    def add(now, found, rows):
        for edit, role, text in found:
            rows.append({"conv_id": now.conv_id, "place": now.place, "role": role, "text": text, "edit": edit})
            now.place += 1

    def end(now, rows):
        now.settle()
        add(now, now.inserted(), rows)

    return _repaired(turns).mapInArrow(
        lambda batches: _stream(
            batches, begin, lambda now, role, text, rows: add(now, now.repaired(role, text), rows), end, schema),
        "conv_id long, place long, role string, text string, edit string")
