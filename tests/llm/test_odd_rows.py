"""Every operator over null and empty texts, repeated texts, clashing column names and empty tables."""

import os

import pytest

from goldleaf.llm import (
    conversations, quality, toxicity)

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LONG = "one two three four five six seven eight nine ten eleven twelve. " * 400
# Made-up texts; the extra columns have names that operators use inside.
ROWS = [(1, None, "a", "x"), (2, "", "a", "x"), (3, " \n\t ", None, "x"), (4, "ok", "b", None), (5, LONG, "b", "x"),
        (6, "The same short text, twice in the table.", "b", "x"), (7, "The same short text, twice in the table.", "b", "x")]
DDL = "doc_id LONG, text STRING, words STRING, hash STRING"
MODEL = toxicity.fit(["you idiot", "good day"] * 4, [1, 0] * 4)


EXPECTED = {"quality": 7, "quality stage": 0, "secrets": 7, "secrets stage": 7, "toxicity": 7, "shards": 7, "leaks": 3,
            "leaks stage": 4, "repeats": 7, "near-duplicates": 7, "near-duplicates stage": 4}


def test_conversations_with_odd_rows(spark):
    # Made-up chat turns: 2 repeats 1, 3 continues them, 4 has nulls, and one row is logged twice.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "bot", "hello"), (3, 1, "bot", "hello"),
            (4, None, None, None), (5, 0, "user", "bye"), (6, 0, "user", "bye")]
    ddl = "conv_id LONG, turn INT, role STRING, text STRING"
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.format_conversations(spark.createDataFrame(rows, ddl)).collect()}
    assert found == {
        3: (2, 1, "<|user|>\nhi<|end|>\n<|bot|>\nhello<|end|>\n"), 4: (1, 1, "<||>\n<|end|>\n"),
        5: (1, 2, "<|user|>\nbye<|end|>\n")}
    assert conversations.format_conversations(spark.createDataFrame([], ddl)).collect() == []
