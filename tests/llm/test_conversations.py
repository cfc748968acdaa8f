"""Prefix trie and structure repair against brute force, on made-up conversations."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from stepgate.llm import conversation_repair, prefix_trie
from stepgate.llm.conversation_repair import EditStrings, cheapest_edits, repair_conversations
from stepgate.llm.queries import conversation_audits, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, conv string, depth int, place int"


def _turns(spark, rows):
    return spark.createDataFrame([(*r, "x", 7, 7) for r in rows], SCHEMA)


def _sorted(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [r[2:] for r in sorted(t)] for c, t in found.items()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _trie(rows, ids):
    convs = {c: [] for c in ids} | _sorted(rows)
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
         _sha(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(n))))
        for n, m in members.items()
    }


ODD = [
    (None, 0, "user", "lost"), (7, None, "user", "first"), (7, 0, None, None), (7, 0, None, None), (8, None, "user", "first"),
    (9, 0, "user", "é" * 50_000), (10, 0, "user", "é" * 50_000), (10, 1, "assistant", ""), (-3, 0, "", "a\x00b"), (-9000, 0, "", "a\x00b"),
]


def _random_rows(seed, convs=60):
    """Conversations drawn from few texts, so that they share openings."""
    draw = random.Random(seed)
    return [(c, t, draw.choice(["user", "assistant"]), draw.choice(["yes.", "no", "why?"])) for c in range(convs) for t in range(draw.choice([1, 2, 3, 9]))]


@pytest.mark.parametrize("cells", [1 << 26, 8])
def test_trie_equals_brute_force(spark, monkeypatch, cells):
    """A sketch that is far too small sends all prefixes to the exact grouping."""
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "PIECE", 4)
    rows = ODD + [(c + 100, t, r, x) for c, t, r, x in _random_rows(1)]
    ids = [1, 2, *{r[0] for r in rows if r[0] is not None}]
    found = prefix_nodes(_turns(spark, rows), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(_trie(rows, ids), key=lambda r: (r[0], r[1]))


def test_empty_trie(spark):
    none = _turns(spark, [])
    assert prefix_nodes(none, none.select("conv_id")).collect() == []
    only = prefix_nodes(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 1, 0, 1, 0, _sha("4"))]


def _all_edits(turns, most_inserts=2):
    """Every edit string with its cost that makes the roles sound."""
    for inserts in range(most_inserts + 1):
        for letters in itertools.product("DIKR", repeat=len(turns) + inserts):
            if letters.count("I") != inserts:
                continue
            cost, roles, rest = 0, "", iter(turns)
            for letter in letters:
                want = "a" if roles.endswith("u") else "u"
                if letter == "I":
                    cost, roles = cost + 5, roles + want
                    continue
                role, must_go, broken = next(rest)
                if letter == "D":
                    cost += 2
                    continue
                if must_go:
                    break
                cost += 5 * broken + (letter == "R")
                roles += role if letter == "K" else want
            else:
                body = roles[1:] if roles[:1] == "s" else roles
                if roles == "" or (body and body == "ua" * (len(body) // 2)):
                    yield cost, "".join(letters)


def test_edits_are_cheapest_and_first_in_order():
    draw = random.Random(3)
    for _ in range(150):
        turns = [(draw.choice("suua ax"), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randrange(6))]
        assert cheapest_edits(turns) == min(_all_edits(turns)), turns


@pytest.mark.parametrize("weights", [(1, 9, 1, 0), (2, 2, 2, 2), (1, 1, 3, 1)])
def test_inserted_turns_where_they_are_cheap(monkeypatch, weights):
    """With other costs, turns are inserted, and long strings tie."""
    for name, cost in zip(("REROLE", "DELETE", "INSERT", "BROKEN_OFF"), weights, strict=True):
        monkeypatch.setattr(conversation_repair, name, cost)
    cost, edits = cheapest_edits([("u", False, False)] * 400)
    assert len(edits.replace("I", "")) == 400 and cost <= 400 * max(weights[0], weights[2])


def test_edit_strings_compare_like_strings(monkeypatch):
    draw = random.Random(5)
    strings = EditStrings()
    nodes = [0]
    for _ in range(400):
        nodes.append(strings.add(draw.choice(nodes[-30:]), draw.choice("DK")))
    for _ in range(2000):
        a, b = draw.choice(nodes), draw.choice(nodes)
        assert strings.less(a, b) == (strings.text(a) < strings.text(b))
    strings.hash = [0] * len(strings.hash)  # every hash collides
    for _ in range(300):
        a, b = draw.choice(nodes), draw.choice(nodes)
        assert strings.less(a, b) == (strings.text(a) < strings.text(b))


def test_repairs_on_odd_rows(spark):
    rows = ODD + [
        (20, 0, "system", "Be kind."), (20, 1, "user", "Hi."), (20, 1, "user", "Hi."), (20, 2, "assistant", " \n\t"), (20, 5, "assistant", "Hello."),
        (21, 0, "user", "One."), (21, 1, "user", "Two."), (22, 0, "user", " "),
    ]
    audits, repaired = repair_conversations(_turns(spark, rows))
    found = {r.conv: tuple(r)[1:] for r in audits.collect()}
    assert found[20] == (2, 1, 1, 0, 2, 4, "KKDDK")
    assert found[21] == (0, 0, 0, 0, 1, 1, "KR")
    assert found[22] == (0, 1, 0, 0, 0, 2, "D")
    assert set(found) == {r[0] for r in rows if r[0] is not None}
    texts = {(r.conv, r.place): (r.role, r.text) for r in repaired.collect()}
    assert [texts[20, k] for k in (1, 2, 3)] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    assert texts[21, 2] == ("assistant", "Two.") and (22, 1) not in texts


def test_audit_columns_of_conversations(spark):
    rows = [(c, t, r, x) for c, t, r, x in _random_rows(2, 40)]
    ids = spark.createDataFrame([(c,) for c in [*range(40), 99]], "conv_id long")
    found = {r.conv_id: r for r in conversation_audits(_turns(spark, rows), ids).collect()}
    assert found[99][1:] == (0, 0, 0, 0, 0, 0, "", _sha(""))
    for conv, turns in _sorted(rows).items():
        lines, role = [], ""
        for edit, (own, text) in zip(found[conv].audit, turns, strict=True):
            if edit != "D":
                role = own if edit == "K" else "assistant" if role[:1] == "u" else "user"
                lines.append(f"{role}:{text}")
        assert found[conv].repaired_sha256 == _sha("\n".join(lines))
        assert found[conv].duplicate == len(turns) - len(set(turns))


def test_no_conversations_to_repair(spark):
    none = _turns(spark, [])
    assert conversation_audits(none, none.select("conv_id")).collect() == []
