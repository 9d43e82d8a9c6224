"""Line-first quality rules for documents, in Spark's own functions.

Each line is judged by itself: it must end like a sentence, must not be a
navigation menu and must not be boilerplate. Failing lines are removed, and a
document that loses more than ``MAX_LOST`` of its characters is rejected.
Before that, whole-text measures reject documents that are too short or repeat
themselves (``base_failed``).

Null and empty texts have no words: every count is 0, and they are rejected.
Rows are independent, so repeated rows give repeated results, and columns
other than ``doc_id`` and ``text`` have no influence.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = ("\t", "\n", "\x0b", "\x0c", "\r")  # and the space itself
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The largest share of its characters that a document may lose with its failing lines.
MAX_LOST = 0.5
# A line ends a sentence with one of these, white space, closing quotes and brackets aside.
SENTENCE_ENDS = (".", "!", "?", ";", ":", "…", "。", "！", "？")
CLOSING = " \t\x0b\x0c\r\"'”’»)]"
# Menus and breadcrumbs: three or more entries between separators.
SEPARATORS = ("|", " > ", " » ", "•", "·")
# Phrases of legal notices, consent banners and templates, in any letter case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under", "cookie policy", "accept cookies", "accept all cookies",
    "terms of use", "terms of service", "privacy policy", "lorem ipsum", "enable javascript", "copyright ©",
)


def _without(text: Column, parts: Iterable[str]) -> Column:
    return reduce(lambda c, part: F.replace(c, F.lit(part), F.lit("")), parts, text)


def is_boilerplate(text: Column) -> Column:
    # The array holds the lower-cased text, so that it is computed once for all phrases.
    return F.exists(F.array(F.lower(text)), lambda lower: reduce(or_, [lower.contains(phrase) for phrase in BOILERPLATE]))


def is_navigation(line: Column) -> Column:
    return reduce(or_, [
        F.length(line) - F.length(_without(line, [s])) >= 2 * len(s) for s in SEPARATORS])


def is_sentence(line: Column) -> Column:
    end = F.rtrim(line, F.lit(CLOSING))
    return reduce(or_, [end.endswith(mark) for mark in SENTENCE_ENDS])


def _add(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    A plain projection may be merged into the expressions and filters above it,
    which would split a text anew for each of its words; a generator never is.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside any 5-word window that the text holds twice or more.

    Windows are compared by hash. Only texts whose windows are not all distinct
    sort them; the positions found then cover their words once each.
    """
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    df = _add(df, windows=F.when(F.size("hashes") >= WINDOW, windows)).drop("hashes")
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = _add(df, by_hash=F.when(F.size(F.array_distinct("windows")) < F.size("windows"), by_hash))
    twice = F.filter("by_hash", lambda x, k: (
        F.get("by_hash", k - 1)["h"].eqNullSafe(x["h"]) | F.get("by_hash", k + 1)["h"].eqNullSafe(x["h"])))
    covered = F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + WINDOW - 1)))
    return _add(df, n_repeat_words=F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"))


def measure_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the base rules reject it, and the verdict.

    ``kept_text`` is the text without its failing lines, for documents kept or not.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spaced = reduce(lambda c, space: F.replace(c, F.lit(space), F.lit(" ")), SPACES, F.col("text"))
    df = _add(df, words=F.array_remove(F.split(spaced, " "), ""), lines=F.split("text", "\n"))
    df = _add(
        df, hashes=F.transform("words", lambda word: F.xxhash64(word)), n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long")).drop("words")
    df = _repeated_words(df).drop("windows", "by_hash")
    df = _add(df, worded=F.filter("lines", lambda x: F.length(_without(x, (" ", *SPACES))) > 0), boilerplate=is_boilerplate(F.col("text")))
    passing = F.filter("worded", lambda x: is_sentence(x) & ~is_navigation(x) & ~(F.col("boilerplate") & is_boilerplate(x)))
    df = _add(df, kept_text=F.array_join(passing, "\n"))
    characters = F.length("text")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = characters - F.length("kept_text") > MAX_LOST * characters
    return _add(
        df, n_symbols=(characters - F.length(_without(F.col("text"), SYMBOLS))).cast("long"),
        n_dup_lines=(F.size("worded") - F.size(F.array_distinct("worded"))).cast("long"),
        base_failed=base_failed, kept=~base_failed & ~lost,
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "kept_text")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, all their columns, with failing lines removed from their texts."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc_id"), "text")
    good = measure_quality(whole).where("kept")
    replaced = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return good.select(*[replaced.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns])
