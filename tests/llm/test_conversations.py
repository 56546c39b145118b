import itertools
import random

from fraudmart.llm import conversations as C
from fraudmart.llm.conversations import best_paths, cheapest_route, faults, repair_conversations, whole_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, part int"


def is_repaired(roles):
    return not roles or roles[roles[0] == "s" :] in ["ua" * n for n in range(1, 9)]


def all_repairs(turns, found):
    """Every way to edit the turns with up to two insertions in a row, by brute force."""
    for gaps in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            roles, audit, cost = "", "", 0
            for gap, edit, turn, fault in zip(gaps, [*edits, ""], [*turns, None], [*found, ""]):
                for _ in range(gap):
                    roles += "u" if not roles or roles[-1] in "sa" else "a"
                    audit, cost = audit + "I", cost + 3
                if not edit:
                    continue
                if edit != "D" and fault in ("blank", "duplicate"):
                    cost += 1000
                cost += {"D": 4, "K": 0, "R": 3}[edit] + 3 * (edit != "D" and fault == "truncated")
                audit += edit
                if edit == "K":
                    roles += turn[0][:1] or "?"
                elif edit == "R":
                    roles += "u" if not roles or roles[-1] in "sa" else "a"
            if is_repaired(roles):
                yield cost, audit


def test_cheapest_repair_matches_brute_force(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for conv in range(60):
        # Made-up turns: most are well-formed, some blank, cut short, repeated or of no known role.
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "and", " ", "Why?"])) for _ in range(rng.randrange(1, 5))]
        expected[conv] = min(all_repairs(turns, faults(turns, set())))
        rows += [(conv, i, role, text, "x", 1) for i, (role, text) in enumerate(turns)]
    found = whole_conversations(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.conv_id: (r.cost, r.audit) for r in found} == expected
    for r in found:
        assert is_repaired("".join(t.role[0] for t in r.repaired))


def test_parts_give_the_repair_of_the_whole(spark):
    rng = random.Random(6)
    rows, convs = [], {}
    for conv in range(12):
        turns = [(rng.choice(["user", "assistant", "user", "assistant", "system"]), f"{rng.randrange(60)}{rng.choice('..,')}") for _ in range(70)]
        convs[conv] = turns
        rows += [(conv, 40 * i, role, text, None, 0) for i, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in whole_conversations(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv, turns in convs.items():
        kinds = faults(turns, set())
        cost, digits = min((c + C.ENDINGS[q][0], d << C.BITS | C.ENDINGS[q][1]) for q, (c, d) in best_paths(turns, kinds, C.START).items())
        row = found[conv]
        assert (row.cost, row.audit) == (cost, C.letters(digits, len(turns) + 1))
        assert (row.blank, row.duplicate, row.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        assert row.gaps == 40 * 69 + 1 - 70
        assert [tuple(t) for t in row.repaired] == C.apply_edits(turns, row.audit, C.START)


def test_odd_turns(spark):
    rows = [
        (1, None, None, None, "", 1), (1, None, "user", "Hi.", "", 1), (1, 3, "user", "Hi.", "", 1), (1, 3, "assistant", "x" * 200_000, "", 1),
        (2, None, "system", "Be kind.", "", 1), (3, 7, "user", " \t", "", 1), (3, 7, "user", " \t", "", 1),
    ]
    found = {r.conv_id: r for r in whole_conversations(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert tuple(found[1])[1:8] == (0, 1, 1, 1, 1, 11, "DKKD")
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 0, 4, "D") and found[2].repaired == []
    assert tuple(found[3])[1:8] == (0, 2, 0, 0, 1, 8, "DD")
    empty = whole_conversations(repair_conversations(spark.createDataFrame([], SCHEMA)))
    assert empty.count() == 0 and "audit" in empty.columns


def test_route_with_one_part_is_its_best_path():
    turns = [("user", "a.")]
    part = {s: best_paths(turns, [""], s) for s in range(4)}
    assert cheapest_route([part]) == [(C.START, C.USER)]
