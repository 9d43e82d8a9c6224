"""Fingerprints of documents: entropy by plain counting, and likeness that follows what texts share."""

import random
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from goldleaf.llm import fingerprints
from goldleaf.llm.fingerprints import fingerprint, fingerprint_likeness, likeness, window_ranks


def made_up(seed: int, n: int) -> str:
    """A made-up text of ``n`` words, a few of them frequent."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9)))
    common = [word() for _ in range(20)]
    return " ".join(draw.choice(common) if draw.random() < 0.5 else word() for _ in range(n))


def test_entropy_classes_match_plain_counts():
    data = (made_up(1, 200) + "a" * 100 + "".join(map(chr, range(128)))).encode()
    found = fingerprints.entropy_classes(np.frombuffer(data, np.uint8))
    for i in range(len(data) - 63):
        entropy = -sum(n / 64 * log2(n / 64) for n in Counter(data[i:i + 64]).values())
        assert abs(found[i] - entropy / 6 * 1000) <= 1.001
    assert len(fingerprints.entropy_classes(np.frombuffer(data[:63], np.uint8))) == 0


@pytest.fixture(scope="module")
def docs(spark):
    texts = [made_up(i, n) for i, n in enumerate([3, 20, 40, 100, 400, 3000, 3000, 20000])]
    return spark.createDataFrame(list(enumerate([None, "", *texts, texts[4]])), "doc_id long, text string")


def test_likeness_follows_shared_text(docs):
    ranks = np.array(window_ranks(docs))
    assert sorted(ranks.tolist()) == list(range(fingerprints.CLASSES + 1))
    texts = [r.text for r in docs.collect() if r.text]
    prints = lambda some: fingerprints.fingerprints([t.encode() for t in some], ranks)
    whole = prints(texts)
    half = prints([t[:len(t) // 2] + made_up(99, len(t))[:len(t) // 2] for t in texts])
    moved = prints([made_up(98, 30) + " " + t for t in texts])
    for i, text in enumerate(texts):
        assert prints([text]) == [whole[i]]  # whatever stands beside it
        assert likeness(whole[i], whole[i]) == 1
        assert likeness(whole[i], prints([made_up(97, len(text) // 6)])[0]) < 0.1
        if len(text) > 100:
            assert 0.25 < likeness(whole[i], half[i]) < 0.95
        if len(text) > 2000:
            assert likeness(whole[i], moved[i]) > 0.7


def test_columns_with_odd_rows(spark, docs):
    ranks = window_ranks(docs)
    found = docs.withColumn("f", fingerprint("text", ranks)).withColumn("same", fingerprint_likeness("f", "f"))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[0].f == rows[1].f and rows[6].f == rows[10].f
    assert len({r.f for r in rows.values()}) == len(rows) - 2
    assert {r.same for r in rows.values()} == {1.0}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert len(window_ranks(empty)) == fingerprints.CLASSES + 1
    assert empty.select(fingerprint("text", ranks)).collect() == []
    null = docs.select(fingerprint_likeness(F.lit(None).cast("string"), F.lit("AAAA")).alias("x")).first()
    assert null.x is None
