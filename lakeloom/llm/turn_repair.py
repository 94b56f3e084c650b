"""Repair of damaged conversations by their cheapest edits.

A sound conversation is empty, or one optional system turn and then pairs of a user's and an
assistant's turn. Every turn is kept, given the other role or deleted, and empty turns may be
inserted. The states between edits form a lattice: turns done so far, and the last role kept. Two
Dijkstra searches cross it, one from each end. Where they meet, all crossings of least cost are
finished, and the one whose edits sort first is taken.
"""

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

#: Cost of each edit, and of a truncated turn that stays.
REROLED, DELETED, INSERTED, TRUNCATED = 1, 2, 5, 5

#: White space at the ends of a text.
BLANKS = " \t\n\v\f\r"

# The last role kept: none, system, user, assistant. Behind it, the role that must follow.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
LAST = (NONE, ASSISTANT)


def _edits(turns: list[tuple[str, str]], at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible with ``at`` turns done: letter, cost, turns done and last role after it."""
    follows = FOLLOWS[last]
    yield INSERT, INSERTED, at, follows
    if at == len(turns):
        return
    yield DELETE, DELETED, at + 1, last
    initial, fault = turns[at]
    if fault in ("b", "d"):
        return
    more = TRUNCATED if fault else 0
    yield REROLE, REROLED + more, at + 1, follows
    if initial == ROLES[follows][0]:
        yield KEEP, more, at + 1, follows
    elif initial == "s" and last == NONE:
        yield KEEP, more, at + 1, SYSTEM


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost of a repair, and the letters of its edits; of equal costs, the letters that sort first.

    A turn is the first letter of its role and its fault: ``b`` (blank) and ``d`` (duplicate) must be
    deleted, ``t`` (truncated) costs more to keep, and an empty fault is none.
    """
    n = len(turns)
    # Labels: cost, and the neighbour and letter that lead there. Costs never fall along a path, and where they
    # stay the same a turn is done, so (cost, turns done) puts every state behind those that lead to it.
    ahead: dict[tuple[int, int], tuple] = {(0, NONE): (0, None, "")}
    back: dict[tuple[int, int], tuple] = {(n, last): (0, None, "") for last in LAST}
    ahead_heap = [(0, 0, NONE)]
    back_heap = [(0, -n, last) for last in LAST]
    ahead_done: set[tuple[int, int]] = set()
    back_done: set[tuple[int, int]] = set()
    least = min([label[0] for state, label in back.items() if state in ahead], default=float("inf"))

    def sorts_first(a: tuple, a_letter: str, b: tuple, b_letter: str) -> bool:
        # Both ways lead back to a state that they share; the letters behind it decide.
        while a != b:
            if (ahead[a][0], a[0]) > (ahead[b][0], b[0]):
                _, a, a_letter = ahead[a]
            else:
                _, b, b_letter = ahead[b]
        return a_letter < b_letter

    def step_ahead() -> tuple[int, int]:
        nonlocal least
        cost, at, last = heappop(ahead_heap)
        state = (at, last)
        if state not in ahead_done:
            ahead_done.add(state)
            for letter, more, *to in _edits(turns, at, last):
                to = tuple(to)
                known = ahead.get(to)
                if known is None or cost + more < known[0]:
                    heappush(ahead_heap, (cost + more, *to))
                elif to in ahead_done or cost + more > known[0] or not sorts_first(state, letter, known[1], known[2]):
                    continue
                ahead[to] = (cost + more, state, letter)
                if to in back:
                    least = min(least, cost + more + back[to][0])
        return cost

    def step_back() -> None:
        nonlocal least
        cost, at, last = heappop(back_heap)
        at = -at
        if (at, last) in back_done:
            return
        back_done.add((at, last))
        for before in (at - 1, at):
            for role in range(4) if before >= 0 else ():
                for letter, more, *to in _edits(turns, before, role):
                    known = back.get((before, role))
                    if tuple(to) != (at, last) or known and (cost + more, letter) >= (known[0], known[2]):
                        continue
                    if known is None or cost + more < known[0]:
                        heappush(back_heap, (cost + more, -before, role))
                    back[before, role] = (cost + more, (at, last), letter)
                    if (before, role) in ahead:
                        least = min(least, cost + more + ahead[before, role][0])

    reached = 0
    while ahead_heap and back_heap and ahead_heap[0][0] + back_heap[0][0] < least:
        if ahead_heap[0][0] <= back_heap[0][0]:
            reached = step_ahead()
        else:
            step_back()
    while back_heap and back_heap[0][0] <= least - reached:
        step_back()

    # A cheapest way either ends within the states done from the start, or leaves them over one of their neighbours.
    crossing = None
    for state, (cost, *way) in ahead.items():
        if state in ahead_done:
            meets = cost == least and state[0] == n and state[1] in LAST
        else:
            meets = state in back_done and cost + back[state][0] == least
        if meets and (crossing is None or sorts_first(*way, *ahead[crossing][1:])):
            crossing = state
    letters = []
    state = crossing
    while ahead[state][1] is not None:
        _, state, letter = ahead[state]
        letters.append(letter)
    letters.reverse()
    state = None if crossing in ahead_done else crossing
    while state is not None and back[state][1] is not None:
        _, state, letter = back[state]
        letters.append(letter)
    return least, "".join(letters)


class _Conversation:
    """What is known of a conversation while its turns pass by."""

    def __init__(self, key):
        self.key = key
        self.turns: list[tuple[str, str]] = []
        self.seen: set[bytes] = set()
        self.numbers: list[int] = []

    def add(self, number: int | None, role: str, text: str) -> None:
        bare = text.rstrip(BLANKS)
        said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = "b" if not bare else "d" if said in self.seen else "t" if bare[-1] not in ".!?" else ""
        self.seen.add(said)
        self.turns.append((role[:1], fault))
        # Turns come by number.
        if number is not None and (not self.numbers or self.numbers[-1] != number):
            self.numbers.append(number)

    def result(self) -> tuple:
        faults = [fault for _, fault in self.turns]
        initials = "".join([initial or " " for initial, _ in self.turns])
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        gaps = self.numbers[-1] - self.numbers[0] + 1 - len(self.numbers) if self.numbers else 0
        return (self.key, gaps, *map(faults.count, "bdt"), illegal, *cheapest_edits(self.turns))


PLAN = "conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _turns(turns: DataFrame, conversation_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    return turns.select(
        F.col(conversation_column).alias("conv_id"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )


def plan_repairs(
    turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns``, one row each.

    Turns follow their number, those without one first, ties by role and text. ``gaps`` counts missing
    numbers. A turn has at most one fault: ``blank`` text, ``duplicate`` of an earlier role and text
    (repeated rows are such), or ``truncated``, with an end other than ``.``, ``!`` or ``?``. ``illegal`` counts
    neighbours whose roles don't follow each other. ``audit`` has a letter per edit, ``K``, ``R``, ``D`` or
    ``I``, and ``cost`` is their sum.

    Null texts are empty, null roles are no role, and turns without a conversation are one. Other
    columns are ignored. A task holds a few bytes of each turn of a conversation, not its text.
    """
    rows = _turns(turns, conversation_column, turn_column, role_column, text_column)
    schema = PLAN.format(key=rows.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = None, []

        def planned() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *[pa.array(c) for c in columns[1:]]], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, number, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if open_ is None or open_.key != key:
                    if open_ is not None:
                        done.append(open_.result())
                    open_ = _Conversation(key)
                open_.add(number, role, text)
            if len(done) > 1000:
                yield planned()
        if open_ is not None:
            done.append(open_.result())
            yield planned()

    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(plan, schema)


def repaired_turns(
    turns: DataFrame,
    plans: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The turns that remain when ``plans`` (by ``plan_repairs``, of the same turns) are carried out.

    Returns ``conv_id``, ``position`` (from 0), ``edit``, ``role`` and ``text``. Turns of a conversation stand
    together and in order. A conversation that loses all turns gives no row.
    """
    rows = _turns(turns, conversation_column, turn_column, role_column, text_column).withColumn("audit", F.lit(None).cast("string"))
    # The plan of a conversation comes before its turns, so texts pass by one at a time.
    heads = plans.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))], "audit")
    key = rows.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, last, position = "", 0, NONE, 0
        for batch in batches:
            done = []

            def insert() -> None:
                nonlocal at, last, position
                while edits[at : at + 1] == INSERT:
                    last = FOLLOWS[last]
                    done.append((conversation, position, INSERT, ROLES[last], ""))
                    at, position = at + 1, position + 1

            for conversation, _, role, text, audit in zip(*[c.to_pylist() for c in batch.columns]):
                if audit is not None:
                    edits, at, last, position = audit, 0, NONE, 0
                else:
                    edit = edits[at]
                    at += 1
                    if edit != DELETE:
                        last = SYSTEM if edit == KEEP and role[:1] == "s" else FOLLOWS[last]
                        done.append((conversation, position, edit, role if edit == KEEP else ROLES[last], text))
                        position += 1
                insert()
            if done:
                columns = list(zip(*done))
                types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "edit", "role", "text"])

    order = ["conv_id", F.col("audit").asc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "text"]
    ordered = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order)
    return ordered.mapInArrow(repair, f"conv_id {key}, position long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``conv_id`` and ``sha256``, in hex.

    ``repaired`` comes straight from ``repaired_turns``, whose order is relied on.
    """
    key = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = None, []

        def digested() -> pa.RecordBatch:
            keys, digests = zip(*done)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(digests)], ["conv_id", "sha256"])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for conversation, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if position == 0:
                    if open_ is not None:
                        done.append((open_[0], open_[1].hexdigest()))
                    open_ = (conversation, hashlib.sha256())
                else:
                    open_[1].update(b"\n")
                open_[1].update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            if len(done) > 1000:
                yield digested()
        if open_ is not None:
            done.append((open_[0], open_[1].hexdigest()))
            yield digested()

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, f"conv_id {key}, sha256 string")
