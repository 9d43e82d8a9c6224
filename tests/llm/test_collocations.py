"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from goldleaf.llm import collocations
from goldleaf.llm.collocations import find_collocations, sorted_phrases


def plain_collocations(rows, least, most):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        n = sum(v for k, v in found.items() if len(k) == 1)
        frequent = {k: v for k, v in found.items() if len(k) > 1 and v >= least}
        inside = set()
        for phrase, v in frequent.items():
            for k in range(2, len(phrase)):
                inside |= {phrase[i:i + k] for i in range(len(phrase) - k + 1) if 100 * v >= 80 * found[phrase[i:i + k]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def made_up(seed: int) -> list[tuple]:
    """Made-up texts of frequent words, set phrases and odd characters in several languages."""
    draw = random.Random(seed)
    words = ["the", "The", "of", "été", "a", "new", "york", "times", "x", "don't", "(b)", "\xa0", "中文", "I"]
    phrases = ["new york times square", "in spite of", "et cetera", "ad hoc", "a a a a a a"]
    rows = [(None, None), ("en", ""), ("en", " .,\t\n"), ("fr", None)]
    for _ in range(400):
        parts = [draw.choice(phrases if draw.random() < 0.3 else words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"])
                 for _ in range(draw.randint(1, 60))]
        rows.append((draw.choice(["en", "en", "en", "fr", None, ""]), "".join(parts)))
    return rows


@pytest.mark.parametrize("least,most,small", [(30, 2000, False), (3, 25, True)])
def test_matches_plain_counts(spark, monkeypatch, least, most, small):
    if small:  # many blocks and sorts
        monkeypatch.setattr(collocations, "BLOCK_BYTES", 2000)
        monkeypatch.setattr(collocations, "SORT_ROWS", 50)
    rows = made_up(least)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = sorted(map(tuple, find_collocations(docs, least, most).collect()))
    assert found == plain_collocations(rows, least, most) and len(found) > 20


def test_rare_pairs_of_frequent_words_are_never_sorted(spark):
    """Frequent words in ever new pairs: of the suffixes only the frequent pair goes to the sort."""
    draw = random.Random(7)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(200)) + " . so called" for _ in range(100)]
    docs = spark.createDataFrame([("en", text.encode()) for text in texts], "lang string, text binary")
    blocks = docs.coalesce(1).mapInArrow(collocations._blocks, collocations.BLOCK_DDL).cache()
    words = blocks.selectExpr("inline(words)").where("n >= 30")
    filters = [collocations.HashFilter(words, "hash")]
    filters += [collocations.HashFilter(collocations._frequent_hashes(blocks, filters, 5, 30), "hash")]
    filters += [collocations.HashFilter(collocations._frequent_hashes(blocks, filters, 5, 30), "hash")]
    suffixes = collocations._suffixes(blocks, filters).collect()
    assert words.count() == 302 and [(r.w3, r.w4, r.n) for r in suffixes] == [(0, 0, 100)]


def test_quicksort_counts_every_frequent_beginning():
    draw = np.random.default_rng(5)
    words = draw.integers(1, 5, (3000, 4)) * (np.arange(4) < draw.integers(1, 5, (3000, 1)))
    counts = draw.integers(1, 4, 3000)
    plain = Counter()
    for row, n in zip(words.tolist(), counts.tolist()):
        for k in range(1, 5):
            if row[k - 1]:
                plain[tuple(row[:k])] += n
    found = {tuple(words[i, :k].tolist()): n for i, k, n in sorted_phrases(words, counts, 40)}
    assert found == {k: n for k, n in plain.items() if n >= 40}


def test_empty_tables_and_extra_columns(spark):
    ddl = "lang string, text string, n long, hash string"
    assert find_collocations(spark.createDataFrame([], ddl)).collect() == []
    rows = [("en", "so called")] * 30 + [(None, None)]
    found = find_collocations(spark.createDataFrame([(*r, 1, "x") for r in rows], ddl)).collect()
    assert [tuple(r) for r in found] == [("en", 1, "so called", 30, 30, 30, 60, 1000000)]
