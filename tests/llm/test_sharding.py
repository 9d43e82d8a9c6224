"""Shards on storage hold every row once, under names that survive reading."""

from collections import Counter

import pytest

from goldleaf.llm import sharding

DDL = "doc_id long, text string, shard int, place string"
# Made-up rows: ids and texts missing or repeated, one text over the limit, and columns named like those made here.
ROWS = [*((i, "x" * (i % 90), i, "here") for i in range(400)), *[(7, "y" * 50, 0, None)] * 60, *[(None, "z" * 50, None, "there")] * 60,
        (1000, "w" * 3000, 1, "here"), (1001, None, 1, "here"), (1002, "", 1, "here")]


@pytest.mark.parametrize("limit", [1000, 1 << 20])
def test_written_shards_give_back_every_row(spark, tmp_path, limit):
    sharding.write_shards(spark.createDataFrame(ROWS, DDL).repartition(3), str(tmp_path / "shards"), limit)
    found = sharding.read_shards(spark, str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.text, r.place) for r in found) == Counter((key, text, place) for key, text, _, place in ROWS)
    sizes, counts = Counter(), Counter(r.shard for r in found)
    for r in found:
        assert r.n_bytes == len(r.text or "")
        sizes[r.shard] += r.n_bytes
    assert all(name.startswith("h") and set(name[1:]) <= {"0", "1"} for name in sizes)
    assert all(size <= limit or counts[name] == 1 for name, size in sizes.items())
    assert len(sizes) == 1 if limit > 1000 else len(sizes) > 20


def test_an_empty_table_has_no_shards(spark, tmp_path):
    assert sharding.assign_shards(spark.createDataFrame([], DDL)).collect() == []
