"""Finds faults in the structure of conversations and repairs them at least cost.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant. For every conversation the cheapest
edits that make it sound are found in one pass over its turns. Edit strings that
start alike share their nodes; ties between equally cheap ones are broken by the
first letter in which they differ, found over skip links in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.llm.ordered import in_order
from stepgate.operators.scans import prefix_scan
from stepgate.session import materialize

#: Costs of edits; turns that break off cost extra unless they are deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: What follows an output turn of each role, from each state of the output so far:
#: nothing, a system turn, a user turn, an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The turn that an inserted or relabelled turn must be in each state.
WANTED = ("user", "user", "assistant", "user")
COMPLETE = (0, 3)
#: Characters that count as white space, and those that end a sentence.
BLANKS, STOPS = " \t\n\x0b\x0c\r", (".", "!", "?")
#: Turns of one conversation that are numbered as one piece.
PIECE = 4096


class EditStrings:
    """Strings of edits as linked nodes, each with its last letter and the rest.

    Every node has one skip link, whose span depends on its length only, so two
    strings of one length can be followed back side by side.
    """

    def __init__(self) -> None:
        self.letter, self.before, self.skip, self.length, self.hash = [""], [0], [0], [0], [0]

    def add(self, node: int, letter: str) -> int:
        """The string ``node`` with one more letter."""
        one = self.skip[node]
        two = self.skip[one]
        even = self.length[node] - self.length[one] == self.length[one] - self.length[two]
        self.letter.append(letter)
        self.before.append(node)
        self.skip.append(two if even else node)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % ((1 << 61) - 1))
        return len(self.letter) - 1

    def _same(self, a: int, b: int) -> bool:
        """Equal strings; equal hashes are confirmed letter by letter up to a shared node."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.before[a], self.before[b]
        return True

    def _cut(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self.skip[node] if self.length[self.skip[node]] >= length else self.before[node]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether string a comes before string b in the order of their letters."""
        short = min(self.length[a], self.length[b])
        x, y = self._cut(a, short), self._cut(b, short)
        if self._same(x, y):
            return self.length[a] < self.length[b]
        while not self._same(self.before[x], self.before[y]):
            far = self.skip[x], self.skip[y]
            x, y = (self.before[x], self.before[y]) if self._same(*far) else far
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.before[node]
        return "".join(reversed(letters))


def cheapest_edits(turns: Iterator[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits (Keep, Rerole, Delete, Insert), in order.

    A turn is the first letter of its role, whether it must be deleted and whether
    it breaks off. Of equally cheap edit strings the first in letter order is taken.
    For one state of the output and one cost, neither of two strings can start the
    other, as it would hold inserted turns more; so the lesser start stays the lesser.
    """
    strings = EditStrings()
    best: dict[int, tuple[int, int]] = {0: (0, 0)}

    def offer(into: dict, state: int, cost: int, node: int, letter: str) -> None:
        if state not in into or cost <= into[state][0]:
            new = strings.add(node, letter)
            if state not in into or cost < into[state][0] or strings.less(new, into[state][1]):
                into[state] = cost, new

    def with_inserts(found: dict) -> dict:
        for _ in range(2):  # two inserted turns lead to every state that inserts can reach
            for state, (cost, node) in list(found.items()):
                offer(found, NEXT[state][WANTED[state][0]], cost + INSERT, node, "I")
        return found

    best = with_inserts(best)
    for role, must_go, broken in turns:
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE, node, "D")
            if not must_go:
                extra = cost + BROKEN_OFF * broken
                if role in NEXT[state]:
                    offer(after, NEXT[state][role], extra, node, "K")
                offer(after, NEXT[state][WANTED[state][0]], extra + REROLE, node, "R")
        best = with_inserts(after)
    cost = min(best[s][0] for s in COMPLETE if s in best)
    ends = [best[s][1] for s in COMPLETE if s in best and best[s][0] == cost]
    if len(ends) == 2 and strings.less(ends[1], ends[0]):
        ends.reverse()
    return cost, strings.text(ends[0])


def _ends_with(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))


def number_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of all conversations with their ``place`` in order, from 1.

    Ordered by turn number, null first, then role and text. Null roles and texts
    become empty; rows with a null conversation are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    plain = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).where("conv is not null")
    piece = F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(1 << 62)))
    placed = prefix_scan(plain, ["conv"], ["turn", "role", "text"], piece, {"place": ("count", None)})
    last = _ends_with(F.col("text"))
    return placed.select("conv", "place", "turn", "role", "text", F.md5("text").alias("digest"), (last == "").alias("blank"), (~last.isin(*STOPS)).alias("broken"))


def audit_conversations(numbered: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in a table of ``number_turns``.

    Counts turns by their first fault: ``blank`` (nothing but white space),
    ``duplicate`` (role and text came before), ``truncated`` (no full stop, question or
    exclamation mark at the end). ``gaps`` are turn numbers missing between the
    smallest and the largest, ``illegal`` neighbours whose roles cannot follow each
    other. ``audit`` holds the edits' first letters, ``cost`` what they cost together.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, rows = None, []
        for batch in batches:
            done = []
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != conv and rows:
                    done.append((conv, *_judge(rows)))
                    rows = []
                conv = key
                rows.append(row)
            if done:
                yield _audits(done, batch.column(0).type)
        if rows:
            yield _audits([(conv, *_judge(rows))], batch.column(0).type)

    light = numbered.select("conv", "place", "turn", F.substring("role", 1, 1).alias("initial"), F.md5(F.concat_ws(":", F.length("role"), "role", "digest")).alias("said"), "blank", "broken")
    id_type = numbered.schema["conv"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in AUDIT_COUNTS)
    return in_order(light, ["conv"], ["place"]).drop("place").mapInArrow(audit, f"conv {id_type}, {counts}, audit string")


AUDIT_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _audits(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * len(AUDIT_COUNTS), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["conv", *AUDIT_COUNTS, "audit"])


def _judge(rows: list[list]) -> tuple:
    """The counts, cost and edits of one conversation's turns (turn, initial, said, blank, broken)."""
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1] + b[1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    seen: set[str] = set()
    faults, judged = {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, initial, said, blank, broken in rows:
        fault = "blank" if blank else "duplicate" if said in seen else "truncated" if broken else None
        seen.add(said)
        if fault:
            faults[fault] += 1
        judged.append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
    return gaps, *faults.values(), illegal, *cheapest_edits(judged)


def repaired_turns(numbered: DataFrame, audits: DataFrame) -> DataFrame:
    """Applies the edits: the turns of every conversation after repair, as
    ``conv, place, role, text``, each conversation together and in order.

    Texts pass by one at a time behind their conversation's edits. A conversation
    of which nothing is left has no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place = "", 0, 0, 0
        for batch in batches:
            out = []

            def put(role: str, text: str) -> None:
                nonlocal state, place
                state, place = NEXT[state][role[0]], place + 1
                out.append((conv, place, role, text))

            for conv, before, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if before == 0:
                    edits, at, state, place = text, 0, 0, 0
                elif edits[at] == "D":
                    at += 1
                else:
                    put(role if edits[at] == "K" else WANTED[state], text)
                    at += 1
                while edits[at : at + 1] == "I":
                    put(WANTED[state], "")
                    at += 1
            if out:
                types = [batch.column(0).type, pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["conv", "place", "role", "text"])

    id_type = numbered.schema["conv"].dataType.simpleString()
    first = audits.select("conv", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = first.union(numbered.select("conv", F.col("place").cast("long"), "role", "text"))
    return in_order(both, ["conv"], ["place"]).mapInArrow(repair, f"conv {id_type}, place long, role string, text string")


def repair_conversations(turns: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """Audits and repaired turns of all conversations; see ``audit_conversations``
    and ``repaired_turns``. ``columns`` go to ``number_turns``."""
    numbered = materialize(number_turns(turns, **columns), "turns")
    audits = materialize(audit_conversations(numbered), "audits")
    return audits, repaired_turns(numbered, audits)
