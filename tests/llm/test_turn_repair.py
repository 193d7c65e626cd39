"""Repair of conversations on made-up chat turns, compared with a shortest-path search over all edits."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from airtime.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, run int, place string, edits string"


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and lines of the cheapest edits; the first in alphabetical order of several."""
    queue, seen = [(0, "", 0, 0, ())], set()
    while queue:
        cost, letters, at, state, lines = heapq.heappop(queue)
        if at == len(turns) and state in (0, 3):
            return cost, letters, list(lines)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        name, following = ("assistant", 3) if state == 2 else ("user", 2)
        heapq.heappush(queue, (cost + 3, letters + "I", at, following, (*lines, name + ":")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, state, lines))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                if role[:1] == name[0] or (role[:1] == "s" and state == 0):
                    heapq.heappush(queue, (cost, letters + "K", at + 1, 1 if role[:1] == "s" else following, (*lines, f"{role}:{text}")))
                heapq.heappush(queue, (cost + 3, letters + "R", at + 1, following, (*lines, f"{name}:{text}")))


def expected(turns: list[tuple]) -> tuple:
    """Report and digest of one conversation."""
    turns = sorted(((n, r or "", t or "") for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
    found, counts, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, set()
    for _, role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] += 1
        found.append((role, text, fault))
    numbers = [n for n, *_ in turns if n is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, lines = cheapest(found)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, counts["blank"], counts["duplicate"],
            counts["truncated"], illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def repaired(spark, conversations: dict[int, list[tuple]]) -> dict[int, tuple]:
    table = spark.createDataFrame([(c, *t, 1, "x", "y") for c, turns in conversations.items() for t in turns], SCHEMA)
    report, turns = turn_repair.repair_conversations(table)
    digests = turn_repair.text_digests(turns.where("edit <> 'D'"))
    return {r[0]: tuple(r)[1:] for r in report.join(digests, "conv_id", "left").fillna(hashlib.sha256(b"").hexdigest(), "sha256").collect()}


def random_conversations() -> dict[int, list[tuple]]:
    draw = random.Random(6)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t\n", None, "Fine. \n", "wait...", "é", "Done.\x85"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User"]
    return {c: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.7 else f"{c} {i}.")
                for i in range(draw.randrange(1, 14))] for c in range(150)}


@pytest.mark.parametrize("run_bits", [turn_repair.RUN_BITS, 1])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, run_bits):
    """Also where every conversation is cut into runs of two turns."""
    monkeypatch.setattr(turn_repair, "RUN_BITS", run_bits)
    conversations = random_conversations()
    assert repaired(spark, conversations) == {c: expected(turns) for c, turns in conversations.items()}


def test_a_long_conversation_with_a_very_long_text(spark):
    turns = [(i, ("user", "assistant", "assistant")[i % 3], "word " * 50_000 + "." if i == 7 else f"Turn {i}.") for i in range(20_000)]
    found = repaired(spark, {1: turns, 2: [(0, "user", None)]})
    assert found[2] == (0, 1, 0, 0, 0, 4, "D", hashlib.sha256(b"").hexdigest())
    assert found[1][:5] == (0, 0, 0, 0, 6666) and found[1][6][:2990] == expected(turns[:3000])[6][:2990]


def test_turns_without_a_conversation_and_an_empty_table(spark):
    table = spark.createDataFrame([(None, 1, "user", "Hello.", 1, "x", "y")], SCHEMA)
    for rows in (table, table.limit(0)):
        report, turns = turn_repair.repair_conversations(rows)
        assert report.count() == turns.count() == turn_repair.text_digests(turns).count() == 0


def test_repaired_turns_say_what_was_done(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.", 1, "x", "y"), (1, 1, "user", "", 1, "x", "y"), (1, 2, "tool", "Hello.", 1, "x", "y"),
                                   (1, 3, "user", "Bye.", 1, "x", "y")], SCHEMA)
    _, turns = turn_repair.repair_conversations(table)
    assert [tuple(r) for r in turns.orderBy("place").select("edit", "role", "text").collect()] == [
        ("K", "user", "Hi."), ("D", "user", ""), ("R", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", "")]
    assert turns.where(F.col("edit") == "I").count() == 1
