"""Repair of conversations: the cheapest edits that make turns alternate, with an audit of each.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Edits are K (keep), R (change the role to user or assistant), D (delete) and I
(insert an empty user or assistant turn); equally cheap repairs are decided by the alphabetic order
of their audits, the edits' letters in order.

The search is a dynamic programme over the role that the repaired conversation ends in. Its partial
audits are nodes that share their prefixes. Nodes keep ancestors at distances of powers of two, so
the longest common prefix of two audits is found in logarithmic time.

Long conversations are cut where Spark's range partitions end and after PIECE_TURNS turns. A piece
gives, for each role before it and each role at its end, the best audit, its cost and its alphabetic
place; costs and places are all it takes to choose among whole repairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.batches import batch_of, ddl, stored

BLANKS = " \t\n\x0b\x0c\r"
PIECE_TURNS = 10_000
NOTHING, SYSTEM, USER, ASSISTANT = "-sua"
FOLLOWER = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, CHANGE, DELETE, INSERT = "KRDI"
CHANGE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# What is still inserted after the last turn, by the role that the repair ends in so far.
CLOSING = {NOTHING: "", ASSISTANT: "", USER: INSERT, SYSTEM: 2 * INSERT}

ORDER = ["turn", "role", "beginning", "digest"]
PIECE_COLUMNS = {"conv_id": "bigint", "piece": "bigint", "entry": "string", "exit": "string",
                 "cost": "bigint", "place": "int", "audit": "string"}
CHOSEN_COLUMNS = {"conv_id": "bigint", "piece": "bigint", "entry": "string", "exit": "string",
                  "total": "bigint"}
TURN_COLUMNS = {"conv_id": "bigint", "position": "bigint", "role": "string", "text": "string"}
DIGEST_COLUMNS = {"conv_id": "bigint", "illegal": "bigint", "repaired_sha256": "string"}


class Audits:
    """Audits as nodes; equal audits are one node, so comparing numbers compares audits.

    Nodes are looked up by a rolling hash of their letters. A hit counts only if parent and letter
    are equal too; otherwise the hashes collide and the next free key is tried.
    """

    MODULUS, FACTOR = (1 << 61) - 1, 1_000_003

    def __init__(self):
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.ancestors: list[list[int]] = [[]]
        self.by_hash: dict[int, int] = {}

    def extend(self, parent: int, letter: str) -> int:
        """The audit ``parent`` with one more letter."""
        key = (self.hashes[parent] * self.FACTOR + ord(letter)) % self.MODULUS
        while (node := self.by_hash.get(key)) is not None:
            if self.letters[node] == letter and self.ancestors[node][0] == parent:
                return node
            key += 1
        node = self.by_hash[key] = len(self.letters)
        self.letters.append(letter)
        self.hashes.append(key)
        self.depths.append(self.depths[parent] + 1)
        up, power = [parent], 0
        while power < len(self.ancestors[up[power]]):
            up.append(self.ancestors[up[power]][power])
            power += 1
        self.ancestors.append(up)
        return node

    def lifted(self, node: int, depth: int) -> int:
        """The first ``depth`` letters of an audit."""
        while (rest := self.depths[node] - depth) > 0:
            node = self.ancestors[node][rest.bit_length() - 1]
        return node

    def compare(self, left: int, right: int) -> int:
        """Negative if ``left`` comes first in alphabetic order, 0 if both are equal."""
        depth = min(self.depths[left], self.depths[right])
        a, b = self.lifted(left, depth), self.lifted(right, depth)
        if a == b:
            return self.depths[left] - self.depths[right]
        for power in reversed(range(len(self.ancestors[a]))):
            if power < len(self.ancestors[a]) and self.ancestors[a][power] != self.ancestors[b][power]:
                a, b = self.ancestors[a][power], self.ancestors[b][power]
        return -1 if self.letters[a] < self.letters[b] else 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


def offer(audits: Audits, best: dict, state: str, cost: int, node: int, letter: str) -> None:
    """Keep the cheaper way to reach ``state``, on ties the one that comes first."""
    known = best.get(state)
    if known is None or cost <= known[0]:
        node = audits.extend(node, letter)
        if known is None or cost < known[0] or audits.compare(node, known[1]) < 0:
            best[state] = (cost, node)


def insert_turns(audits: Audits, best: dict) -> None:
    """Let turns be inserted: at most two make sense in a row, after nothing or a system turn."""
    for state in (NOTHING, SYSTEM, ASSISTANT, USER, ASSISTANT):
        if state in best:
            cost, node = best[state]
            offer(audits, best, FOLLOWER[state], cost + INSERT_COST, node, INSERT)


def piece_repairs(turns: str, entries: str) -> list[tuple[str, str, int, int, str]]:
    """Best repairs of consecutive turns: entry, exit, cost, alphabetic place, audit.

    A turn is the first letter of its role, in upper case if its text is cut short, or D if it must
    go. Every audit ends in the letter of the last turn, so none is the beginning of another.
    """
    out = []
    for entry in entries:
        audits = Audits()
        best = {entry: (0, 0)}
        for turn in turns:
            insert_turns(audits, best)
            reached: dict[str, tuple[int, int]] = {}
            role, cut = turn.lower(), TRUNCATED_COST * turn.isupper()
            for state, (cost, node) in best.items():
                offer(audits, reached, state, cost + DELETE_COST, node, DELETE)
                if turn != DELETE:
                    offer(audits, reached, FOLLOWER[state], cost + CHANGE_COST + cut, node, CHANGE)
                    if role == FOLLOWER[state] or (role == SYSTEM and state == NOTHING):
                        offer(audits, reached, role, cost + cut, node, KEEP)
            best = reached
        order = sorted(best, key=cmp_to_key(lambda a, b: audits.compare(best[a][1], best[b][1])))
        out += [(entry, state, best[state][0], place, audits.text(best[state][1]))
                for place, state in enumerate(order)]
    return out


def choose(pieces: list[list[tuple[str, str, int, int]]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the best whole repair and the entry and exit of each piece in it."""
    best = {NOTHING: (0, 0)}
    steps = []
    for piece in pieces:
        offers = {}
        for entry, end, cost, place in piece:
            if entry in best:
                made = (best[entry][0] + cost, best[entry][1], place, entry)
                offers[end] = min(offers.get(end, made), made)
        order = sorted(offers, key=lambda state: offers[state][1:3])
        best = {state: (offers[state][0], order.index(state)) for state in offers}
        steps.append({state: made[3] for state, made in offers.items()})
    cost, _, state = min((cost + INSERT_COST * len(CLOSING[state]), place, state)
                         for state, (cost, place) in best.items())
    path = []
    for entry_of in reversed(steps):
        path.append((entry_of[state], state))
        state = entry_of[state]
    return cost, path[::-1]


@lru_cache(100_000)
def whole_repair(turns: str) -> tuple[int, str]:
    """Cost and audit for a conversation that lies in one piece."""
    found = piece_repairs(turns, NOTHING)
    cost, [(_, state)] = choose([[repair[:4] for repair in found]])
    return cost, next(r[4] for r in found if r[1] == state) + CLOSING[state]


def repair_pieces(batches: Iterator[pa.RecordBatch],
                  piece_turns: int) -> Iterator[pa.RecordBatch]:
    """Whole repairs (``place`` null), and all repairs of pieces that may have neighbours.

    Only the first and the last conversation of a partition can continue in another one.
    """
    number = TaskContext.get().partitionId() << 32
    conversation, turns, first, cut = None, [], True, False
    out: list[tuple] = []

    def close(last: bool) -> None:
        nonlocal number
        text = "".join(turns)
        if first or cut or last:
            out.extend((conversation, number, *repair) for repair in
                       piece_repairs(text, NOTHING + SYSTEM + USER + ASSISTANT))
        else:
            cost, audit = whole_repair(text)
            out.append((conversation, number, None, None, cost, None, audit))
        number += 1

    for batch in batches:
        for conv_id, turn in zip(batch.column("conv_id").to_pylist(),
                                 batch.column("code").to_pylist()):
            if turns and conv_id != conversation:
                close(last=False)
                turns, first, cut = [], False, False
            elif len(turns) == piece_turns:
                close(last=True)
                turns, cut = [], True
            conversation = conv_id
            turns.append(turn)
        if out:
            yield batch_of(PIECE_COLUMNS, dict(zip(PIECE_COLUMNS, zip(*out))))
            out.clear()
    if turns:
        close(last=True)
        yield batch_of(PIECE_COLUMNS, dict(zip(PIECE_COLUMNS, zip(*out))))


def choose_pieces(table: pa.Table) -> pa.Table:
    """The entry and exit of each piece of one conversation; audits are not needed for it."""
    rows = table.to_pylist()
    numbers = sorted({r["piece"] for r in rows})
    pieces = {n: [] for n in numbers}
    for r in rows:
        pieces[r["piece"]].append((r["entry"], r["exit"], r["cost"], r["place"]))
    cost, path = choose(list(pieces.values()))
    return pa.Table.from_batches([batch_of(CHOSEN_COLUMNS, {
        "conv_id": [rows[0]["conv_id"]] * len(path), "piece": numbers, "total": [cost] * len(path),
        "entry": [entry for entry, _ in path], "exit": [state for _, state in path]})])


def prepared(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and what orders the turns of a conversation."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    return (turns.select(turns["conv_id"].cast("bigint").alias("conv_id"),
                         turns["turn"].cast("bigint").alias("turn"), role.alias("role"),
                         text.alias("text"))
            .where("conv_id IS NOT NULL")
            .withColumns({"beginning": F.substring("text", 1, 40),
                          "digest": F.md5(F.concat_ws(":", "role", "text"))}))


def faults(turns: DataFrame) -> DataFrame:
    """A row without text for each prepared turn: order, ``fault`` and ``code`` for the repair."""
    rest = F.rtrim("text", F.lit(BLANKS))
    facts = stored(turns.select(
        "conv_id", *ORDER, F.monotonically_increasing_id().alias("row"),
        F.when(rest == "", "blank").when(~F.right(rest, F.lit(1)).isin(*".!?"), "truncated")
        .alias("seen")))
    repeated = (facts.groupBy("conv_id", "digest")
                .agg(F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("conv_id", "digest", F.col("first.row").alias("first")))
    fault = (F.when(F.col("seen") == "blank", "blank").when(F.col("row") != F.col("first"), "duplicate")
             .otherwise(F.col("seen")))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), DELETE)
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    return (facts.join(repeated, ["conv_id", "digest"], "left").withColumn("fault", fault)
            .select("conv_id", *ORDER, "row", "fault", code.alias("code")))


def repairs(facts: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """``conv_id, cost, audit`` of the best repair of every conversation."""
    order = ["conv_id", *ORDER, "row"]
    pieces = stored(facts.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "code").mapInArrow(lambda batches: repair_pieces(batches, piece_turns),
                                                        ddl(PIECE_COLUMNS)))
    parts = pieces.where("place IS NOT NULL")
    chosen = parts.drop("audit").groupBy("conv_id").applyInArrow(choose_pieces, ddl(CHOSEN_COLUMNS))
    joined = (parts.join(chosen, ["conv_id", "piece", "entry", "exit"]).groupBy("conv_id")
              .agg(F.max("total").alias("cost"),
                   F.array_sort(F.collect_list(F.struct("piece", "audit", "exit"))).alias("parts")))
    closing = F.create_map(*[F.lit(x) for pair in CLOSING.items() for x in pair])
    audit = F.concat(F.array_join("parts.audit", ""), closing[F.element_at("parts.exit", -1)])
    return (pieces.where("place IS NULL").select("conv_id", "cost", "audit")
            .union(joined.select("conv_id", "cost", audit)))


def with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation in order in one partition: its audit, then its turns."""
    rows = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)
    return (rows.withColumn("later", F.col("audit").isNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", "later", *ORDER)
            .select("conv_id", "role", "text", "audit"))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str, str, str]]:
    """Every turn and insertion: conversation, edit, old role, new role, text.

    A conversation starts with an empty edit.
    """
    conversation, letters, state = None, iter(""), NOTHING

    def insertions() -> Iterator[tuple[int, str, str, str, str]]:
        """Up to the next edit of a turn, which stays in ``letter``."""
        nonlocal letter, state
        while (letter := next(letters, "")) == INSERT:
            state = FOLLOWER[state]
            yield conversation, INSERT, "", ROLES[state], ""

    letter = ""
    for batch in batches:
        for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in
                                                ("conv_id", "role", "text", "audit"))):
            if audit is not None:
                yield from insertions()
                conversation, letters, state = conv_id, iter(audit), NOTHING
                yield conv_id, "", "", "", ""
                continue
            yield from insertions()
            new_role = role
            if letter == KEEP:
                state = role[0]
            elif letter == CHANGE:
                state = FOLLOWER[state]
                new_role = ROLES[state]
            yield conv_id, letter, role, new_role, text
    yield from insertions()


def in_batches(columns: dict[str, str], rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most PIECE_TURNS."""
    while part := list(islice(rows, PIECE_TURNS)):
        yield batch_of(columns, dict(zip(columns, zip(*part))))


def repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        position = 0
        for conv_id, edit, _, role, text in edited(batches):
            if edit and edit != DELETE:
                yield conv_id, position, role, text
                position += 1
            elif not edit:
                position = 0

    return in_batches(TURN_COLUMNS, rows())


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation the illegal neighbours before the repair and a hash of the repaired turns."""
    def rows() -> Iterator[tuple]:
        conversation, illegal, before, found, empty = None, 0, None, hashlib.sha256(), True
        for conv_id, edit, old_role, role, text in edited(batches):
            if not edit:
                if conversation is not None:
                    yield conversation, illegal, found.hexdigest()
                conversation, illegal, before, found, empty = conv_id, 0, None, hashlib.sha256(), True
                continue
            if edit != INSERT:
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if edit != DELETE:
                found.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                empty = False
        if conversation is not None:
            yield conversation, illegal, found.hexdigest()

    return in_batches(DIGEST_COLUMNS, rows())


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (``conv_id, turn, role, text``) as rows.

    Returns ``conv_id, position, role, text`` with positions from 0. Turns follow in order of
    ``turn``, nulls first; turns with the same number follow by role and the start of their text.
    A null role or text is empty. Blank turns, and turns that repeat an earlier one's role and text,
    are always deleted. Rows without ``conv_id`` are left out; other columns are not read.
    """
    rows = prepared(turns)
    return with_audits(rows, repairs(faults(rows))).mapInArrow(repaired_rows, ddl(TURN_COLUMNS))


def repair_report(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row per conversation: what was wrong, and the cheapest repair's cost, edits and hash.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` (no final
    ``.``, ``!`` or ``?``) count turns by their first fault; ``illegal`` counts neighbours whose
    roles may not follow each other. ``repaired_sha256`` is over the repaired turns as
    ``role:text``, one a line; it needs a conversation's turns in order, so one task streams them,
    in bounded memory. Rows are read as by ``repair_turns``. At most ``piece_turns`` turns of a
    conversation are searched at a time.
    """
    rows = prepared(turns)
    facts = stored(faults(rows))
    audits = stored(repairs(facts, piece_turns))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = facts.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name)
          for name in ("blank", "duplicate", "truncated")])
    hashed = with_audits(rows, audits).mapInArrow(digests, ddl(DIGEST_COLUMNS))
    return (counts.join(audits, "conv_id").join(hashed, "conv_id")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    "repaired_sha256"))
