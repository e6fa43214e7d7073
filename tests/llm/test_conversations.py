"""The conversation repair against a search of every edit sequence. All turns here are made up."""

import hashlib
import itertools
import random
import re

from corpuskit.llm.conversations import Repair, audit_conversations, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit int"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def cheapest(turns):
    """(cost, edits) by trying all edits; ``turns`` are (initial, fault)."""
    best = {("", ""): 0}
    inserts = ["", "u", "a", "ua", "au"]
    for initial, fault in [*turns, (None, None)]:
        following = {}
        for (roles, edits), cost in best.items():
            for more in inserts:
                options = [("", "D", 4)]
                if initial is None:
                    options = [("", "", 0)]
                elif fault not in ("blank", "duplicate"):
                    extra = 3 if fault else 0
                    options += [(initial, "K", extra), ("u", "R", 3 + extra), ("a", "R", 3 + extra)]
                for role, edit, price in options:
                    now = roles + more + role
                    if re.fullmatch(r"s?(ua)*u?", now):
                        state = "s" if now == "s" else now[-1:]
                        key, total = (state, edits + "I" * len(more) + edit), cost + 3 * len(more) + price
                        if total < following.get(key, 99999):
                            following[key] = total
        # Only states matter from here on, but every sequence of edits is kept.
        best = {({"": "", "s": "s", "u": "u", "a": "ua"}[s], e): c for (s, e), c in following.items()}
    return min((c, e) for (roles, e), c in best.items() if roles in ("", "ua"))


def searched(turns):
    repair = Repair()
    return "".join([repair.read(r, f) for r, f in turns] + [repair.finish()])


def test_equals_trying_every_edit():
    for size in range(4):
        for roles in itertools.product("sua ", repeat=size):
            turns = [(r, None) for r in roles]
            assert searched(turns) == cheapest(turns)[1], turns
    rng = random.Random(13)
    for _ in range(300):
        turns = [(rng.choice("suuaa "), rng.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(5)]
        assert searched(turns) == cheapest(turns)[1], turns


def test_settled_turns_leave_memory():
    repair, open_, longest = Repair(), 0, 0
    for k in range(20000):
        open_ += 1 - len(repair.read("user" if k % 2 == 0 else "assistant", None))
        longest = max(longest, open_)
    assert longest < 5 and repair.finish() == "K" * open_


def audit(spark, rows):
    got = audit_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len({r["conv_id"] for r in got}) == len(got)
    return {r["conv_id"]: tuple(r)[1:] for r in got}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_audit_of_faulty_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Why?", 0), (1, 2, "assistant", "So.", 0),
        (2, 0, "user", "Hi.", 0), (2, 0, "user", "Hi.", 0), (2, 5, "assistant", "Well", 0), (2, 7, "assistant", " \t", 0),
        (3, 4, None, None, 0), (3, None, "user", "Long.", 0),
        (4, 1, "user", "A.", 0), (4, 2, "user", "B.", 0), (4, 3, "assistant", "C.", 0),
        (None, 1, "user", "x" * 3_000_000 + "!", 0), (None, 2, "assistant", "y.", 0),
    ]
    found = audit(spark, rows)
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Why?\nassistant:So."))
    assert found[2] == (5, 1, 1, 1, 2, 11, "KDKD", digest("user:Hi.\nassistant:Well"))
    assert found[3] == (0, 1, 0, 0, 1, 7, "KDI", digest("user:Long.\nassistant:"))
    assert found[4] == (0, 0, 0, 0, 1, 3, "KIKK", digest("user:A.\nassistant:\nuser:B.\nassistant:C."))
    assert found[None][6] == "KK"


def test_rows_keep_their_order_and_an_empty_table_works(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", f"Line {t}.", 9) for t in range(1, 3000)]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["turn"] for r in got][:-1] == list(range(1, 3000)) and got[-1]["edit"] == "I"
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert audit(spark, []) == {}
