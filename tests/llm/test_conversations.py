"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import heapq
import itertools
import random
import re
from hashlib import sha256

from termweave.llm import conversations as C

LETTERS = C.WHOLE + C.BROKEN_OFF + C.REPEATED[0]


def searched(letters):
    """The cheapest (cost, edits) by trying edits in order of cost; roles must read (s?(ua)+)?."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (at, roles[-1:])
        if (state, edits) in seen or not re.match("(s?(ua)*u?)$", roles):
            continue
        seen.add((state, edits))
        if edits[-3:] != "III":
            for role in "ua":
                heapq.heappush(waiting, (cost + 5, edits + "I", at, roles + role))
        if at < len(letters):
            letter = letters[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, roles))
            if letter.isalpha():
                extra = 5 * letter.isupper()
                if letter.lower() != "o":
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, roles + letter.lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + extra + 1, edits + "R", at + 1, roles + role))
    raise AssertionError("no repair")


def test_repair_is_the_cheapest_with_and_without_symbols():
    grammar = C.Grammar()
    short = [("".join(t)) for n in range(4) for t in itertools.product(LETTERS, repeat=n)]
    rng = random.Random(3)
    short += ["".join(rng.choices(LETTERS, k=rng.randint(4, 7))) for _ in range(150)]
    plain = {text: grammar.repair(text) for text in short}
    assert plain == {text: searched(text) for text in short}
    grammar = C.Grammar()
    for pair in ("ua", "su", "aU", "0u"):
        symbol = grammar.add(pair)
    grammar.add(symbol + grammar.rules["ua"])
    assert {text: grammar.repair(text) for text in short} == plain


def test_symbols_stand_for_ever_longer_stretches(spark):
    rows = spark.createDataFrame([("uaua" * 50,), ("uaua" * 50,), ("s" + "ua" * 30,), ("a",), ("",)], "letters string")
    grammar = C.learn_grammar(rows, pairs=4, rounds=5)
    letters = "ua" * 64
    for pair, symbol in grammar.rules.items():
        letters = letters.replace(pair, symbol)
    assert len(letters) <= 8
    assert C.learn_grammar(rows.where("false")).rules == {}


# Made-up turns for the test.
ROWS = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye"),
        (2, 0, "system", "Rules."), (2, 1, "assistant", "Well."), (2, None, "user", " \t"),
        (3, 0, "user", None), (3, 1, None, "x."), (4, 1, "user", "A."), (4, 2, "user", "B."), (4, 3, "user", "A."),
        (4, 4, "assistant", "C!\n"), (5, 9, "assistant", "Only."), (None, 1, "user", "Q?"), (None, 2, "assistant", "A.")]


def test_conversations_are_checked_and_repaired(spark):
    rows = spark.createDataFrame([(*r, "clash") for r in ROWS], "conv_id long, turn long, role string, text string, audit string")
    checked = C.check_conversations(rows)
    assert {tuple(r) for r in checked.collect()} == {
        (1, 2, 0, 1, 1, 1, 4, "KKDD"), (2, 0, 1, 0, 0, 2, 3, "DRK"), (3, 0, 1, 0, 0, 1, 4, "DD"),
        (4, 0, 0, 1, 0, 2, 4, "DKDK"), (5, 0, 0, 0, 0, 0, 2, "D"), (None, 0, 0, 0, 0, 0, 0, "KK")}
    repaired = C.repair_conversations(rows, checked).orderBy("conv_id", "place").collect()
    told = {}
    for r in repaired:
        told.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert told == {1: ["user:Hi.", "assistant:Hello."], 2: ["user:Rules.", "assistant:Well."],
                    4: ["user:B.", "assistant:C!\n"], None: ["user:Q?", "assistant:A."]}
    digests = dict(map(tuple, C.repaired_digests(rows, checked).collect()))
    assert digests == {i: sha256("\n".join(lines).encode()).hexdigest() for i, lines in told.items()}
    assert C.check_conversations(rows.where("false")).collect() == []


def test_new_turns_are_added(spark):
    text = [(7, i, r, "Go on." + str(i) + ".") for i, r in enumerate(["user", "assistant", "assistant", "user", "assistant"])]
    rows = spark.createDataFrame(text, "conv_id long, turn long, role string, text string")
    checked = spark.createDataFrame([(7, "KKIKKKII"), (8, "II")], "conv_id long, audit string")
    repaired = C.repair_conversations(rows, checked).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.text != "") for r in repaired] == [
        (7, "user", True), (7, "assistant", True), (7, "user", False), (7, "assistant", True), (7, "user", True),
        (7, "assistant", True), (7, "user", False), (7, "assistant", False), (8, "user", False), (8, "assistant", False)]
