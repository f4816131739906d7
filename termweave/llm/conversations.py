"""Repairing the order of speakers in conversations with the fewest edits.

A conversation should be an optional system turn followed by pairs of a user
and an assistant turn.  Blank turns and repetitions must go; a turn that
breaks off costs as much to keep as a new turn.  Every turn becomes one
letter for its role and fault.  The letter pairs that conversations share
most often are replaced by symbols, again and again (Re-Pair); each symbol
has one table of the cheapest edits between any two states, so work done for
one conversation serves all others that hold the same stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from termweave.llm.storage import stored, text_of

#: What each edit costs; keeping a turn that breaks off costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Roles that may follow the last one kept; a conversation may end after none or an assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Letters of turns by role (system, user, assistant, other), for each fault.
WHOLE, BROKEN_OFF, REPEATED, BLANK = "suao", "SUAO", "0123", "4567"
#: Turns in a row that are gathered into one string at a time.
BLOCK_BITS = 12
#: Pairs replaced in one round, and rounds; more only shorten the sequences further.
PAIRS, ROUNDS = 32, 12
_BLANKS = r"\x20\x09-\x0D"


def _flat(rope) -> str:
    """The text of a rope, which is a string or a pair of ropes."""
    parts, left = [], [rope]
    while left:
        top = left.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            left += [top[1], top[0]]
    return "".join(parts)


def _cheaper(new: tuple, old: tuple | None) -> bool:
    """Whether ``new`` (cost, rope) costs less, or as much with edits that come first in the alphabet."""
    return old is None or new[0] < old[0] or (new[0] == old[0] and _flat(new[1]) < _flat(old[1]))


def _then(first: dict, second: dict) -> dict:
    """The cheapest way between any two states over both tables."""
    out = {}
    for (start, middle), (cost, rope) in first.items():
        for end in NEXT:
            if (middle, end) in second:
                more, rest = second[middle, end]
                way = (cost + more, (rope, rest))
                if _cheaper(way, out.get((start, end))):
                    out[start, end] = way
    return out


def _insertions() -> dict:
    """No, one or two new turns."""
    out = {(state, state): (0, "") for state in NEXT}
    one = {(state, role): (INSERT, "I") for state, roles in NEXT.items() for role in roles if role in ROLES}
    for ways in (one, _then(one, one)):
        out |= {ends: way for ends, way in ways.items() if ends not in out}
    return out


def _turn(letter: str) -> dict:
    """The edits of one turn, after any insertions before it."""
    out = {(state, state): (DELETE, "D") for state in NEXT}
    if letter.isalpha():
        extra = CUT_OFF if letter.isupper() else 0
        for state, roles in NEXT.items():
            for role in roles:
                if role == letter.lower():
                    out[state, role] = (extra, "K")
                elif role in ROLES:
                    out[state, role] = (extra + REROLE, "R")
    return _then(_insertions(), out)


class Grammar:
    """Symbols for frequent pairs of letters or symbols, each with its table of cheapest edits."""

    def __init__(self) -> None:
        self.rules: dict[str, str] = {}
        self.tables = {letter: _turn(letter) for letter in WHOLE + BROKEN_OFF + REPEATED[0]}
        self.known: dict[str, tuple[int, str]] = {}

    def add(self, pair: str) -> str:
        """The new symbol that stands for ``pair``."""
        symbol = chr(0xE000 + len(self.rules))
        self.rules[pair] = symbol
        self.tables[symbol] = _then(self.tables[pair[0]], self.tables[pair[1]])
        return symbol

    def repair(self, letters: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; of several, the first in the alphabet."""
        if letters not in self.known:
            short = reduce(lambda text, rule: text.replace(*rule), self.rules.items(), letters)
            tables = [self.tables[symbol] for symbol in short]
            while len(tables) > 1:
                tables = [_then(*tables[i:i + 2]) if i + 1 < len(tables) else tables[i] for i in range(0, len(tables), 2)]
            ways = _then(tables[0], _insertions()) if tables else {("", ""): (0, "")}
            cost, audit = min((ways["", end][0], _flat(ways["", end][1])) for end in ("", "a") if ("", end) in ways)
            if len(self.known) > 100_000:
                self.known.clear()
            if len(letters) > 1_000:
                return cost, audit
            self.known[letters] = cost, audit
        return self.known[letters]


def learn_grammar(sequences: DataFrame, pairs: int = PAIRS, rounds: int = ROUNDS) -> Grammar:
    """Symbols for the most frequent pairs in the column ``letters``.

    Each round counts the pairs of all sequences in Spark and replaces up to
    ``pairs`` of those that occur more than once, so symbols come to stand
    for ever longer stretches.  Only the chosen pairs reach the driver.
    """
    grammar = Grammar()
    left = sequences.groupBy("letters").agg(F.count(F.lit(1)).alias("n"))
    for _ in range(rounds):
        left = stored(left.where(F.length("letters") > 1), "sequences")
        at = F.explode(F.sequence(F.lit(1), F.length("letters") - 1))
        found = (left.select("letters", "n", at.alias("at")).groupBy(F.expr("substring(letters, at, 2)").alias("pair"))
                 .agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(pairs).collect())
        if not found:
            break
        shorter = reduce(lambda text, row: F.replace(text, F.lit(row.pair), F.lit(grammar.add(row.pair))), found, F.col("letters"))
        left = left.select(shorter.alias("letters"), "n").groupBy("letters").agg(F.sum("n").alias("n"))
    return grammar


def _checked(rows: DataFrame) -> DataFrame:
    """Turns with their text's digest and place of their letter among those of a fault; null role and text count as empty."""
    role, text = text_of("role"), text_of("text")
    initial = F.substring(role, 1, 1)
    return rows.select(
        F.col("conv_id").alias("conv_id"), F.col("turn").alias("turn"), role.alias("role"), F.sha2(text, 256).alias("digest"),
        F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4).alias("letter"),
        (~text.rlike(f"[^{_BLANKS}]")).alias("blank"), text.rlike(rf"[.!?][{_BLANKS}]*+\z").alias("ends"), text.alias("text"))


def _joined(order: str, letters: str) -> Column:
    """Strings of a group put together in order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, letters))), lambda x: x[letters]), "")


def conversation_letters(rows: DataFrame) -> DataFrame:
    """``(conv_id, letters)``: a letter for role and fault of each turn, in order.

    Turns follow by number, null first, then by role and by their text's
    digest.  Equal rows are counted before they are sorted, and letters are
    put together in blocks of up to 4,096, so no task holds the turns of a
    very long conversation; only its letters end up in one row.
    """
    key = ["conv_id", "turn", "role", "digest"]
    turns = _checked(rows).groupBy(*key, "letter", "blank", "ends").agg(F.count(F.lit(1)).alias("copies"))
    turns = stored(turns, "turns")
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("turns"))
    again = first.where("turns > 1").select(F.struct("conv_id", "role", "digest").alias("said"), "first")
    told = turns.join(again, F.struct("conv_id", "role", "digest").eqNullSafe(F.col("said")), "left")
    earlier = F.col("first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("first"))

    def letter(of: str) -> Column:
        return F.expr(f"substring('{of}', letter, 1)")

    whole = F.when(F.col("ends"), letter(WHOLE)).otherwise(letter(BROKEN_OFF))
    letters = F.when(F.col("blank"), F.repeat(letter(BLANK), F.col("copies").cast("int"))).otherwise(
        F.concat(F.when(earlier, letter(REPEATED)).otherwise(whole), F.repeat(letter(REPEATED), F.col("copies").cast("int") - 1)))
    placed = (told.select(*key, letters.alias("letters")).repartitionByRange(*key).sortWithinPartitions(*key)
              .select("conv_id", "letters", F.monotonically_increasing_id().alias("place")))
    blocks = placed.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(_joined("place", "letters").alias("letters"))
    return blocks.groupBy("conv_id").agg(_joined("block", "letters").alias("letters"))


def check_conversations(rows: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for ``rows(conv_id, turn, role, text)``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    may not follow each other.  A turn counts for its first fault: blank,
    said before by the same role, or without an end mark.  ``audit`` has a
    letter for each edit: keep, change role, delete or insert.
    """
    found = stored(conversation_letters(rows), "conversation-letters")
    same = F.translate("letters", REPEATED + BLANK, REPEATED[0] * 8)
    grammar = rows.sparkSession.sparkContext.broadcast(learn_grammar(found.select(same.alias("letters"))))

    @F.pandas_udf("cost long, audit string")
    def repair(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([grammar.value.repair(text) for text in letters], columns=["cost", "audit"])

    def number(pattern: str, text: str | Column = "letters") -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    roles = F.translate("letters", BROKEN_OFF + REPEATED + BLANK, WHOLE * 3)
    illegal = F.length("letters") - 1 - number("s(?=u)|u(?=a)|a(?=u)", roles)
    numbers = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    repaired = found.select(F.struct("conv_id").alias("conversation"), number(f"[{BLANK}]").alias("blank"),
                            number(f"[{REPEATED}]").alias("duplicate"), number(f"[{BROKEN_OFF}]").alias("truncated"),
                            illegal.alias("illegal"), repair(same).alias("repair"))
    return (numbers.join(repaired, F.struct("conv_id").eqNullSafe(F.col("conversation")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Apply the edits to turns in order; a row with ``audit`` opens each conversation."""
    conversation, edits, last, place = None, iter(""), "", 0

    def add(role: str, text: str) -> None:
        nonlocal last, place
        out.append((conversation, place, role, text))
        last, place = role[:1], place + 1

    def next_edit() -> str | None:
        """Make the new turns that come next, and return the edit after them."""
        while (edit := next(edits, None)) == "I":
            add(ROLES["a" if last == "u" else "u"], "")
        return edit

    for batch in batches:
        out: list[tuple] = []
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                next_edit()
                conversation, edits, last, place = conv_id, iter(audit), "", 0
            elif (edit := next_edit()) == "K":
                add(role, text)
            elif edit == "R":
                add(ROLES["a" if last == "u" else "u"], text)
        yield out
    out = []
    next_edit()
    yield out


def _with_edits(rows: DataFrame, checked: DataFrame) -> DataFrame:
    """Turns in order, each conversation led by a row with its edits; texts are shuffled once."""
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "digest"]
    turns = _checked(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "digest", "text")
    none = [F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "digest", "text")]
    return turns.union(checked.select("conv_id", "audit", *none)).repartition("conv_id").sortWithinPartitions(*order)


def repair_conversations(rows: DataFrame, checked: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns after the edits that ``check_conversations`` chose.

    Each conversation passes through one task in order, a batch at a time.
    """
    led = _with_edits(rows, checked)
    schema = led.select("conv_id", F.lit(0).cast("long").alias("place"), "role", "text").schema

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_schema(schema)
        for turns in _repaired(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, turn)) for turn in turns], fields)

    return led.mapInArrow(repair, schema)


def repaired_digests(rows: DataFrame, checked: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each repaired conversation as lines ``role:text``; none for one without turns.

    A digest needs its text in order, so the texts of a conversation are read
    by one task, which holds a batch of them.
    """
    led = _with_edits(rows, checked)
    schema = led.select("conv_id", F.lit("").alias("sha256")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, conversation, hashed = to_arrow_schema(schema), None, None
        for turns in _repaired(batches):
            done = []
            for conv_id, place, role, text in turns:
                if place == 0:
                    done += [(conversation, hashed.hexdigest())] if hashed else []
                    conversation, hashed = conv_id, hashlib.sha256()
                hashed.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, d)) for d in done], fields)
        if hashed:
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, (conversation, hashed.hexdigest())))], fields)

    return led.mapInArrow(digest, schema)
