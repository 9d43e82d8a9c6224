"""Periodic runs against a search of every period at every place."""

import hashlib
import random

import pytest

from goldleaf.llm import periodic_runs
from goldleaf.llm.periodic_runs import collapse_runs, run_digest


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), period by period; a longer period never names a stretch again."""
    found, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and (i, j + q) not in seen:
                seen.add((i, j + q))
                found.append((i, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts(seed: int) -> list[str]:
    """Made-up texts of few different words, with planted repeats of any period."""
    draw = random.Random(seed)
    made = ["", " \t\n ", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "x " * 5000, "x y x y x x y x y x " * 300]
    for _ in range(300):
        words = []
        for _ in range(draw.randint(1, 5)):
            block = [draw.choice("abcdefgh"[:draw.randint(1, 8)]) for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 40, 100]))]
            times = draw.choice([1, 1, 3, 4, 5, 9])
            words += (block * times)[:len(block) * times - draw.randint(0, 3)]
        made.append(draw.choice([" ", "\n", "  "]).join(words))
    return made


@pytest.mark.parametrize("batch", [8_000_000, 3000])
def test_runs_match_plain_search(spark, monkeypatch, batch):
    monkeypatch.setattr(periodic_runs, "BATCH_BYTES", batch)
    made = texts(batch)
    found = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()}
    assert len(found) == len(made)
    for i, text in enumerate(made):
        words = text.split()
        runs = plain_runs(words)
        assert [(r.start, r.length, r.period) for r in found[i].runs] == runs, (i, text[:200])
        kept = " ".join(w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs))
        assert found[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert found[i].collapsed == kept or found[i].collapsed is None and not runs


def test_digest_shows_the_run_that_repeats_most(spark):
    # "a b" five times (10 / 2), then "c" five times over and once more (6 / 1).
    rows = [(1, "a b a b a b a b a b c c c c c c"), (2, "no run here"), (2, None)]
    found = sorted(map(tuple, run_digest(collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()), key=repr)
    digest = hashlib.sha256(b"0,10,2\n10,6,1\n").hexdigest()
    assert found[0] == (1, 2, 10, 6, 1, 6000, digest, hashlib.sha256(b"a b c").hexdigest())
    empty = hashlib.sha256(b"").hexdigest()
    assert {r[-1] for r in found[1:]} == {hashlib.sha256(b"no run here").hexdigest(), empty}
    assert all(r[:7] == (2, 0, None, None, None, None, empty) for r in found[1:])


def test_odd_rows_and_empty_tables(spark):
    ddl = "doc_id long, text string, runs string, row string"
    rows = [(None, "a a a a a a", "x", None), (3, "same", None, "y"), (3, "same", None, "y"), (4, None, "z", "z")]
    found = collapse_runs(spark.createDataFrame(rows, ddl)).collect()
    assert sorted((r.doc_id or 0, len(r.runs)) for r in found) == [(0, 1), (3, 0), (3, 0), (4, 0)]
    assert collapse_runs(spark.createDataFrame([], ddl)).collect() == []
