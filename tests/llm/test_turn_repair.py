"""Repair of conversations against every possible way to edit small ones; all chat turns are invented for these tests."""

import hashlib
import random
import re
from itertools import product

from sightline.llm import turn_repair

TABLE = "conv_id long, turn long, role string, text string, audit string, row string"


def brute_edits(initials, faults):
    """Cheapest edits, then the ASCII-least, among all with up to two inserted messages in a row."""
    gaps = [""] + ["".join(p) for n in (1, 2) for p in product("ua", repeat=n)]
    ways = {("", "", 0)}
    for initial, fault in [*zip(initials, faults), (None, None)]:
        wider = {(said + gap, audit + "I" * len(gap), cost + 3 * len(gap)) for said, audit, cost in ways for gap in gaps}
        if initial is not None:
            options = [("", "D", 4)]
            if fault != turn_repair.UNUSABLE:
                extra = 3 * (fault == turn_repair.CUT_OFF)
                options += [(initial, "K", extra), ("u", "R", 3 + extra), ("a", "R", 3 + extra)]
            wider = {(said + s, audit + a, cost + c) for said, audit, cost in wider for s, a, c in options}
        ways = {way for way in wider if re.fullmatch(r"(s?(ua)*u?)?", way[0])}
    return min((cost, audit) for said, audit, cost in ways if re.fullmatch(r"(s?(ua)+)?", said))


def test_edits_are_the_cheapest_and_first():
    for n, every in enumerate((1, 1, 1, 13)):
        for number, (initials, faults) in enumerate(product(product("sua ", repeat=n), product(range(3), repeat=n))):
            if number % every == 0:
                assert turn_repair.cheapest_edits("".join(initials), bytes(faults)) == brute_edits(initials, faults), (initials, faults)


def test_long_conversation():
    cost, audit = turn_repair.cheapest_edits("ua" * 3000 + "u", bytes(6001))
    assert (cost, audit) == (3, "K" * 6001 + "I")


def test_reports_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"), (1, 5, "assistant", "And"),
        (2, None, "user", "\t "), (2, None, None, None), (3, 7, "user", "Why?"), (3, 8, "assistant", "So."), (None, 1, "tool", "x."), (None, None, "user", "y."),
    ]
    table = spark.createDataFrame([(*row, "z", "9") for row in rows], TABLE).repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_digests(table).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 2, 8, "KKDKD", sha("system:Be kind.\nuser:Hi!\nassistant:Hello. \n")),
        2: (0, 2, 0, 0, 1, 8, "DD", sha("")),
        3: (0, 0, 0, 0, 0, 0, "KK", sha("user:Why?\nassistant:So.")),
        None: (0, 0, 0, 0, 1, 3, "KR", sha("user:y.\nassistant:x.")),
    }
    messages = turn_repair.repaired_messages(table, turn_repair.find_repairs(table))
    assert sorted(tuple(r) for r in messages.where("conv_id = 1").collect()) == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n")]
    assert turn_repair.repair_digests(table.where("false")).collect() == []


def test_any_order_of_rows_gives_the_same(spark):
    rng = random.Random(4)
    rows = [(c, t // 2, rng.choice(["user", "assistant"]), rng.choice(["a.", "b", " ", "c?"])) for c in range(30) for t in range(12)]
    one, two = (
        sorted(turn_repair.repair_digests(spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string").repartition(n)).collect())
        for n in (1, 9)
    )
    assert one == two and len(one) == 30
