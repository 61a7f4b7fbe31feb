"""Repair of the turns of conversations by the cheapest edits.

A sound conversation is empty, or starts with an optional system turn and then alternates between
user and assistant, who has the last word. A Viterbi search over the rows keeps the cheapest edits
for every state of that rule. The survivors share a tree of backpointers with reference counts.
Once all of them go through one node, the edits up to it are final and leave the tree, so a very
long conversation takes little memory. Equally cheap edits are compared by all of their letters
that are still open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits. A turn that breaks off costs more if it stays.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
GAP = " \t\n\x0b\f\r"
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may be inserted before a row, and where it leads; more would come back to the same state.
_INSERTS = {START: ((START, 0), (USER, 1), (ASSISTANT, 2)), SYSTEM: ((SYSTEM, 0), (USER, 1), (ASSISTANT, 2)), USER: ((USER, 0), (ASSISTANT, 1)), ASSISTANT: ((ASSISTANT, 0), (USER, 1))}
#: Insertions that end a conversation. One that has not begun stays empty.
_ENDS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: From any state, two insertions and a deletion make good for any other state.
_HOPELESS = 2 * INSERT + DELETE
#: Row codes: 3 * role + what may happen to the row.
_ROLES, _SOUND, _BROKEN, _GONE = "sua", 0, 1, 2
#: Conversations up to this length are solved once for all that have the same codes.
_SHORT = 32


def _moves(code: int) -> list[list[tuple[int, int, str]]]:
    """For each state the (state, cost, letters) that a row with this code can lead to."""
    role, fate = divmod(code, 3)
    out: list[list[tuple[int, int, str]]] = [[] for _ in range(4)]
    for state, inserts in _INSERTS.items():
        for at, n in inserts:
            cost, letters = n * INSERT, "I" * n
            out[state].append((at, cost + DELETE, letters + "D"))
            if fate == _GONE:
                continue
            cost += BROKEN_OFF if fate == _BROKEN else 0
            to = ASSISTANT if at == USER else USER
            same = role < 3 and _ROLES[role] == ("a" if to == ASSISTANT else "u")
            out[state].append((to, cost + (KEEP if same else REROLE), letters + ("K" if same else "R")))
            if at == START and role == 0:
                out[state].append((SYSTEM, cost + KEEP, letters + "K"))
    return out


_MOVES = [_moves(code) for code in range(12)]


class _Node:
    """The edits of one row, and how many nodes of the next row build on them."""

    __slots__ = ("before", "letters", "users")

    def __init__(self, before: _Node | None, letters: str) -> None:
        self.before, self.letters, self.users = before, letters, 0


class Repair:
    """The cheapest edits of one conversation, row by row."""

    def __init__(self) -> None:
        self.root = _Node(None, "")
        #: (state, cost, node) in the order of their letters. No survivor's letters begin another's,
        #: as each has one closing letter a row; so this order decides ties for good.
        self.survivors = [(START, 0, self.root)]
        self.rows, self.settled, self.look = 0, 0, 16

    def add(self, code: int) -> None:
        best: dict[int, tuple[int, int, str]] = {}
        for rank, (state, cost, _) in enumerate(self.survivors):
            for to, more, letters in _MOVES[code][state]:
                found = (cost + more, rank, letters)
                if to not in best or found < best[to]:
                    best[to] = found
        limit = min(b[0] for b in best.values()) + _HOPELESS
        chosen = sorted((rank, letters, cost, to) for to, (cost, rank, letters) in best.items() if cost <= limit)
        before, least = self.survivors, min(c[2] for c in chosen)
        self.survivors = []
        for rank, letters, cost, to in chosen:
            node = before[rank][2]
            node.users += 1
            self.survivors.append((to, cost - least, _Node(node, letters)))
        for _, _, node in before:
            while node.users == 0 and node.before is not None:
                node.before.users -= 1
                node.before, node = None, node.before
        self.rows += 1

    def final(self) -> list[str]:
        """The letters of further rows on which all survivors agree; the last row is never among them."""
        if self.root.users != 1 or self.rows < self.look:
            return []
        path, node = [], self.survivors[0][2]
        while node is not self.root:
            path.append(node)
            node = node.before
        out = []
        while len(path) > 1 and self.root.users == 1:
            self.root = path.pop()
            self.root.before = None
            out.append(self.root.letters)
        self.settled += len(out)
        # Walking the open rows again only after as many new ones keeps the search linear.
        self.look = self.rows + max(16, self.rows - self.settled)
        return out

    def close(self) -> tuple[list[str], str]:
        """The letters of all other rows, and those behind the last row."""
        ends = [(cost + INSERT * len(_ENDS[state]), rank) for rank, (state, cost, _) in enumerate(self.survivors)]
        state, _, node = self.survivors[min(ends)[1]]
        out = []
        while node is not self.root:
            out.append(node.letters)
            node = node.before
        return out[::-1], _ENDS[state]


@lru_cache(maxsize=1 << 16)
def _solved(codes: bytes) -> tuple[list[str], str]:
    search = Repair()
    for code in codes:
        search.add(code)
    return search.close()


def _with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` in order, with their fault, their code for the search, and whether they open a conversation."""
    keys = {"same": F.xxhash64("conv_id", "role", "text"), "also": F.hash("text", "role", "conv_id")}
    named = rows.withColumns(keys)
    first = named.groupBy("same", "also").agg(F.min(F.struct("turn")).alias("seen"), F.count("*").alias("n")).filter("n > 1").drop("n")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "same")
    # Rows that agree in everything lie side by side, so each but the first follows an equal one.
    behind = (F.lag("same").over(order) == F.col("same")) & (F.lag("also").over(order) == F.col("also"))
    repeats = F.coalesce((F.struct("turn") > F.col("seen")) | behind, F.lit(False))
    bare = F.rtrim("text", F.lit(GAP))
    fault = F.when(F.coalesce(bare, F.lit("")) == "", BLANK).when(repeats, DUPLICATE).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fate = F.when(F.col("fault").isNull(), _SOUND).when(F.col("fault") == TRUNCATED, _BROKEN).otherwise(_GONE)
    found = named.join(first, ["same", "also"], "left").withColumns({"fault": fault, "opens": F.row_number().over(order) == 1})
    return found.select(*rows.columns, "fault", "opens", (role * 3 + fate).cast("int").alias("code"))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The edits that make every conversation sound at the least cost, in order: one row for each.

    ``conversations`` has conv_id, turn, role and text; further columns are left out. Rows are taken
    by turn, nulls first, and rows of one turn by role and text. Only the first letter of a role
    counts; a null role must change. The result has

    * conv_id, turn, role, text: the row after its edit. An inserted row has no turn and an empty
      text. A deleted row is as it was.
    * edit: K (kept, free), R (other role, 1), D (deleted, 2) or I (inserted, 5). Of equally cheap
      edits those whose letters come first in the alphabet are taken.
    * fault: ``blank`` (also for a null text), ``duplicate`` (role and text as in an earlier row),
      ``truncated`` (does not end in ``.``, ``!`` or ``?``) or null. Blank and repeated rows are
      deleted; a truncated row costs 5 more if it stays.
    * was: the role before the edit.

    The rows of a conversation come one after the other, in one partition. A null conv_id is a
    conversation of its own. An empty table stays empty. A task reads its conversations as a
    stream and holds only rows whose edits are still open.
    """
    types = {f.name: f.dataType.simpleString() for f in conversations.schema.fields}
    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, edit string, fault string, was string"
    return _with_faults(conversations.select("conv_id", "turn", "role", "text")).mapInArrow(_repaired, schema)


class _Plan:
    """What becomes of the rows of a table: for each edit its row, its letter and a new role, if any."""

    def __init__(self, codes: np.ndarray, after_user: bool) -> None:
        self.codes, self.after_user = codes.tolist(), after_user
        self.rows: list[int] = []
        self.edits: list[str] = []
        self.roles: list[str | None] = []

    def write(self, row: int, letters: str) -> None:
        for edit in letters:
            role = None
            if edit == "K":
                self.after_user = self.codes[row] // 3 == _ROLES.index("u")
            elif edit != "D":
                role = "assistant" if self.after_user else "user"
                self.after_user = not self.after_user
            self.rows.append(row)
            self.edits.append(edit)
            self.roles.append(role)

    def applied(self, table: pa.Table) -> pa.RecordBatch:
        inserted = pa.array([e == "I" for e in self.edits], pa.bool_())
        found = table.take(pa.array(self.rows, pa.int64())).combine_chunks()

        def own(name: str, other: str | None = None) -> pa.ChunkedArray:
            """The column, but ``other`` in inserted rows."""
            return pc.if_else(inserted, pa.scalar(other, found[name].type), found[name])

        was = own("role")
        role = pc.coalesce(pa.array(self.roles, pa.string()), was)
        columns = [found["conv_id"], own("turn"), role, own("text", ""), pa.chunked_array([pa.array(self.edits, pa.string())]), own("fault"), was]
        return pa.table(columns, ["conv_id", "turn", "role", "text", "edit", "fault", "was"]).combine_chunks().to_batches()[0]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Rows of the last conversation that the search has read, but whose edits are open.
    held: pa.Table | None = None
    search, after_user = Repair(), False
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows or batch is held is None:
            continue
        read = held.num_rows if held is not None else 0
        parts = ([held] if held is not None else []) + ([pa.Table.from_batches([batch])] if batch is not None else [])
        table = pa.concat_tables(parts)
        codes = table["code"].to_numpy().astype(np.uint8)
        opens = np.flatnonzero(table["opens"].to_numpy())
        edges = [0, *opens[opens > 0].tolist(), len(codes)]
        plan, done = _Plan(codes, after_user), 0
        for start, stop in pairwise(edges):
            ended = stop < len(codes) or batch is None
            if ended and not read and stop - start <= _SHORT:
                letters, end = _solved(codes[start:stop].tobytes())
            else:
                for code in codes[start + read : stop].tolist():
                    search.add(code)
                letters, end = search.close() if ended else (search.final(), "")
            for row, some in enumerate(letters, start):
                plan.write(row, some)
            done = start + len(letters)
            if ended:
                plan.write(stop - 1, end)
                search, read, plan.after_user = Repair(), 0, False
        held, after_user = table.slice(done), plan.after_user
        if plan.rows:
            yield plan.applied(table)
