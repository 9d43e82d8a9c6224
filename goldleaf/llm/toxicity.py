"""Toxicity scores from character n-grams, so that misspelt insults score like the known ones.

A word is the bag of its character n-grams, each with an embedding; a passage is
the average over its words, read by a softmax layer trained jointly with the
embeddings. A document scores as its most toxic passage, because a few words
make a long text toxic. Labels exist for documents only, so training goes in
rounds: each round takes, from every document, the passage that scored highest.

After training, a word's part in the softmax is one number, which is what the
workers hold and look up.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.tokens import arrow_rows

BUCKETS = 1 << 17
DIMENSIONS = 8
SHORTEST, LONGEST = 3, 6
PASSAGE = 8
ROUNDS, EPOCHS, BATCH, RATE = 4, 3, 256, 0.5
# Small samples are gone through more often, up to this many batches a round.
LEAST_BATCHES = 100
# Labelled documents used to fit the model, a quarter of them toxic where there are enough.
MAX_EXAMPLES = 6000
THRESHOLD = 0.3
MAX_WORDS = 500_000


def ngrams(word: str) -> list[int]:
    """Buckets of a word's character n-grams and of the word itself, without case and outer signs."""
    core = f"<{word.lower().strip('.,;:!?()|' + chr(34) + chr(39))}>"
    if core.isascii():
        letters = core.encode()
        parts = [letters[i:i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(letters) - n + 1)] + [letters]
    else:
        parts = [core[i:i + n].encode("utf-8", "replace")
                 for n in range(SHORTEST, LONGEST + 1) for i in range(len(core) - n + 1)] + [core.encode("utf-8", "replace")]
    return [bucket % BUCKETS for bucket in map(zlib.crc32, parts)]


def words_of(text: str) -> list[str]:
    """The words of a text, a word that repeats at once taken once; an empty text has an empty word."""
    return [word for word, _ in groupby(text.split())] or [""]


def _passages(n: int) -> np.ndarray:
    """Where passages of a text of ``n`` words start; each covers the next ``PASSAGE`` words, every second half."""
    return np.arange(0, max(n - PASSAGE // 2, 1), PASSAGE // 2)


def passage_logits(word_scores: np.ndarray) -> np.ndarray:
    """Average word score of each passage; what a short one lacks counts as neutral."""
    starts = _passages(len(word_scores))
    ends = np.minimum(starts + PASSAGE, len(word_scores))
    sums = np.concatenate([[0.0], np.cumsum(word_scores)])
    return (sums[ends] - sums[starts]) / PASSAGE


class Examples:
    """Labelled texts as numbers: words of each text, n-grams of each word."""

    def __init__(self, texts: list[str], labels: list[int]):
        vocabulary: dict[str, int] = {}
        self.texts = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)]) for t in texts]
        self.labels = np.array(labels)
        # Flat arrays of small numbers: lists of them would fill the driver's memory.
        grams, sizes = array("i"), array("i")
        for word in vocabulary:
            found = ngrams(word)
            grams.extend(found)
            sizes.append(len(found))
        self.sizes = np.array(sizes, np.int64)
        self.ends = np.cumsum(self.sizes)
        self.grams = np.frombuffer(grams, np.int32)

    def bags(self, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """N-grams of the passages in a row, the passage of each, and its weight in the passage's average."""
        words = np.concatenate(passages)
        of = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
        sizes = self.sizes[words]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        weights = 1.0 / (sizes * PASSAGE)
        return self.grams[np.repeat(self.ends[words] - sizes, sizes) + within], np.repeat(of, sizes), np.repeat(weights, sizes)


def fit(texts: list[str], labels: list[int]) -> tuple[np.ndarray, float]:
    """Each n-gram bucket's part in the logit of "toxic", and the bias. Without both classes, no bucket has a part."""
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS), 6.0 if labels and labels[0] else -6.0
    data, random = Examples(texts, labels), np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    speeds = [np.full(BUCKETS, 1e-8), np.full(layer.shape, 1e-8), np.full(2, 1e-8)]  # sums of squares, for Adagrad
    for turn in range(ROUNDS):
        parts = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
        scores = np.add.reduceat(parts[data.grams], data.ends - data.sizes) / data.sizes
        chosen, classes = [], []
        for words, label in zip(data.texts, data.labels):
            starts = _passages(len(words))
            # At first any passages; later the one most like a toxic one, and for clean texts some others too.
            order = random.permutation(len(starts)) if not turn else np.argsort(-passage_logits(scores[words]))
            for i in order[:8 if not turn else 1 if label else 4]:
                chosen.append(words[starts[i]:starts[i] + PASSAGE])
                classes.append(label)
        classes = np.array(classes)
        for _ in range(max(EPOCHS, LEAST_BATCHES * BATCH // len(chosen))):
            shuffled = random.permutation(len(chosen))
            for at in range(0, len(shuffled), BATCH):
                picked = shuffled[at:at + BATCH]
                grams, of, weights = data.bags([chosen[i] for i in picked])
                means = np.stack([np.bincount(of, weights * vectors[grams, d], len(picked)) for d in range(DIMENSIONS)], 1)
                logits = means @ layer + bias
                odds = np.exp(logits - logits.max(1, keepdims=True))
                errors = odds / odds.sum(1, keepdims=True)
                errors[np.arange(len(picked)), classes[picked]] -= 1
                unique, place = np.unique(grams, return_inverse=True)
                back = errors @ layer.T
                slopes = [np.stack([np.bincount(place, weights * back[of, d], len(unique)) for d in range(DIMENSIONS)], 1),
                          means.T @ errors / len(picked), errors.mean(0)]
                speeds[0][unique] += (slopes[0] ** 2).mean(1)
                vectors[unique] -= RATE * slopes[0] / np.sqrt(speeds[0][unique])[:, None]
                for value, speed, slope in zip((layer, bias), speeds[1:], slopes[1:]):
                    speed += slope ** 2
                    value -= RATE * slope / np.sqrt(speed)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``most`` labelled documents, chosen by a hash of their ids."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ranked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for c, n in ((0, most - most // 4), (1, most // 4))]
    rows = docs.select("doc_id", "text").join(F.broadcast(ranked[0].unionAll(ranked[1])), "doc_id")
    found = sorted((r["doc_id"], r["text"] or "", int(r["toxic"])) for r in rows.select("doc_id", "text", "toxic").collect())
    return [text for _, text, _ in found], [label for _, _, label in found]


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` of each document; null texts count as empty."""
    spark = docs.sparkSession
    parts, bias = model
    shared = spark.sparkContext.broadcast((parts.astype(np.float32), bias))

    def score(batches) -> Iterator[pa.RecordBatch]:
        parts, bias = shared.value
        parts = parts.tolist()
        known: dict[str, float] = {}
        for batch in batches:
            rows = []
            for key, text in arrow_rows([batch]):
                if len(known) > MAX_WORDS:
                    known.clear()
                words = words_of(text or "")
                for word in words:
                    if word not in known:
                        grams = ngrams(word)
                        known[word] = sum(map(parts.__getitem__, grams)) / len(grams)
                highest = float(passage_logits(np.fromiter(map(known.__getitem__, words), float, len(words))).max())
                rows.append((key, 1 / (1 + np.exp(-np.clip(highest + bias, -500, 500)))))
            keys, scores = zip(*rows) if rows else ((), ())
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents outside the held-out quarter and score all documents."""
    def held_out(key: Column) -> Column:
        return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))

    model = fit(*training_rows(docs, labels.where(~held_out(F.col("doc_id")))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
