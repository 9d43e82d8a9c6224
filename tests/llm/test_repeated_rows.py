"""Whole rows that come twice change nothing for the other rows, and get the result that the row has alone."""

import re
from collections import Counter

import pytest

from goldleaf.llm import decontamination, near_duplicates, quality, repeated_text, sharding

DDL = "doc_id long, text string"


def sentence(seed: int, n: int) -> str:
    """Made-up words that follow from a number."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n))


ITEMS = [(1, sentence(1, 30)), (2, sentence(2, 12)), (3, "Capital of Atlantis?"), (4, "zyzzyva"), (5, ""), (6, None)]
DOCS = [
    (1, sentence(50, 80) + " " + sentence(1, 30) + " " + sentence(51, 40)), (2, sentence(52, 90)),
    (3, sentence(2, 12).upper()), (4, "What is the capital of Atlantis, they asked."), (5, sentence(52, 90) + " tail"),
    (6, "A zyzzyva sat there."), (7, None), (8, sentence(53, 30) + " " + sentence(1, 28) + " x y")]


def plain_leaks(docs, items):
    """Every window of every document against every item, by weighted shingles."""
    words = lambda t: re.sub(r"[.,;:!?\"'()\[\]]", "", (t or "").lower()).split()
    bag = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    found = set()
    for key, text in docs:
        w = words(text)
        for item, known in items:
            k = words(known)
            if 0 < len(k) < 5:
                hit = any(w[i:i + len(k)] == k for i in range(len(w)))
            else:
                b = bag(k)
                hit = bool(k) and any(
                    5 * sum((b & a).values()) >= 4 * sum((b | a).values()) for a in (bag(w[i:i + len(k)]) for i in range(len(w))))
            if hit:
                found.add((key, item))
    return found


@pytest.mark.parametrize("times", [1, 2, 3])
def test_leaks_match_plain_search(spark, times):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(DOCS * times, DDL), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(plain_leaks(DOCS, ITEMS))
    assert len(found) >= 5


@pytest.mark.parametrize("operator", [
    near_duplicates.group_near_duplicates, quality.measure_quality,
    lambda docs: sharding.assign_shards(docs), repeated_text.remove_repeated_text])
def test_repeated_rows_get_the_result_of_one(spark, operator):
    once = {r.doc_id: r for r in operator(spark.createDataFrame(DOCS, DDL)).collect()}
    twice = operator(spark.createDataFrame(DOCS + DOCS[:5], DDL)).collect()
    assert Counter(r.doc_id for r in twice) == Counter(key for key, _ in DOCS + DOCS[:5])
    assert all(r == once[r.doc_id] for r in twice)
