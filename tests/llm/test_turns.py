import random
from hashlib import sha256

from timeslice.llm.turns import INITIALS, cheapest_edits, plan_repairs, repair_turns, transcript_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def every_list_of_edits(turns):
    """Least cost and first list of edits, by trying every edit at every place."""

    def sound(roles):
        rest = roles[1:] if roles[:1] == "s" else roles
        return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))

    limit = 4 * len(turns)
    best = (limit, "D" * len(turns))
    stack = [(0, 0, "", "")]
    while stack:
        at, cost, edits, roles = stack.pop()
        if cost > best[0]:
            continue
        if at == len(turns) and sound(roles):
            best = min(best, (cost, edits))
        stack += [(at, cost + 3, edits + "I", roles + role) for role in "ua"]
        if at < len(turns):
            initial, fault = INITIALS[turns[at] // 3], turns[at] % 3
            stack.append((at + 1, cost + 4, edits + "D", roles))
            if fault != 1:
                extra = 3 * (fault == 2)
                stack.append((at + 1, cost + extra, edits + "K", roles + initial))
                stack += [(at + 1, cost + extra + 3, edits + "R", roles + role) for role in "ua"]
    return best


def test_edits_are_cheapest_and_first():
    rng = random.Random(2)
    for _ in range(300):
        turns = bytes(rng.choice([0, 2, 3, 3, 3, 4, 5, 6, 6, 6, 7, 8, 9]) for _ in range(rng.randint(0, 4)))
        assert cheapest_edits(turns) == every_list_of_edits(turns), list(turns)


def test_checkpoints_do_not_change_the_edits():
    turns = bytes([0] + [3, 6] * 5000)
    assert cheapest_edits(turns) == (0, "K" * len(turns))
    assert cheapest_edits(turns[:-1]) == (3, "K" * (len(turns) - 1) + "I")


# Made-up turns with one fault each.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, None, "user", "First."), (2, 1, "user", "First."), (2, 4, "assistant", "Cut off"), (2, 4, "assistant", "Cut off"),
    (3, 1, None, None), (3, 3, "assistant", " \t"),
    (4, 1, "tool", "Result!"), (4, 2, "assistant", "Done.\n"),
    (None, 1, "user", "No id."),
]


def test_repair(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "1 as audit", "2 as digest", "3 as position").repartition(3)
    plans = plan_repairs(turns)
    assert sorted(map(tuple, plans.collect()), key=repr) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 0, 2, 1, 2, 11, "KDKD"),
        (3, 1, 2, 0, 0, 1, 8, "DD"),
        (4, 0, 0, 0, 0, 1, 3, "RK"),
        (None, 0, 0, 0, 0, 0, 3, "KI"),
    ]
    repaired = repair_turns(turns, plans)
    rows = {}
    for r in repaired.collect():
        rows.setdefault(r.conv_id, []).append((r.position, r.edit, r.role, r.text))
    assert rows == {
        1: [(1, "K", "system", "Be kind."), (2, "K", "user", "Hi?"), (3, "K", "assistant", "Hello.")],
        2: [(1, "K", "user", "First."), (2, "K", "assistant", "Cut off")],
        4: [(1, "R", "user", "Result!"), (2, "K", "assistant", "Done.\n")],
        None: [(1, "K", "user", "No id."), (2, "I", "assistant", "")],
    }
    digests = {r.conv_id: r.digest for r in transcript_digests(repaired).collect()}
    assert digests == {k: sha256("\n".join(f"{role}:{text}" for _, _, role, text in v).encode()).hexdigest() for k, v in rows.items()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(turns).count() == transcript_digests(repair_turns(turns, plan_repairs(turns))).count() == 0
