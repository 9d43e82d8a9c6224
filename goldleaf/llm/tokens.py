"""Token ids of whole texts, remembering the ids of words seen before.

Tokenizers of this kind split a text into words before they merge characters,
so a word's ids do not depend on its neighbours. Most words of a corpus repeat;
looking them up is many times faster than merging them again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# White space after a space; only the last space before a word belongs to the word.
SPACE_RUN = re.compile(r" \s")
# Signs after letters are a word of their own.
SIGNS = ".,;:!?%*$&#|<>()[]\""
# About 250 MB of words and ids; the memory is emptied when full.
MAX_WORDS = 1_000_000
# Texts are encoded in slices of about this many characters.
SLICE_CHARS = 4_000_000

ID_TYPE = np.dtype("<u4")


def _strings(array: pa.Array) -> list[str]:
    """A list of an array's strings (by way of NumPy, which is several times faster)."""
    return array.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts to the ids that the tokenizer file gives them, without adding special tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # A text that names special tokens is encoded whole, as such a name ends the word before it.
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[str, bytes] = {}  # of words that follow a space
        self.broken: set[str] = set()  # letters that normalizing turns into more than letters
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.gap = self.bytes.pre_tokenize_str(" ")[0][0]
        normalizer = self.tokenizer.normalizer
        self.letters = str.maketrans({x: normalizer.normalize_str(x) if normalizer else x for x in ascii_letters})
        # Whether a word's space belongs to it or is dropped.
        self.space = len(self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0]) == 2

    def _learn_letters(self, words: list[str]) -> None:
        """Add the ids of words of letters, which go to the merges as they are; leave out what normalizing breaks up."""
        ascii = [word for word in words if word.isascii()]
        others = [word for word in words if not word.isascii()]
        text = " ".join(others)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        plain = (" ".join(ascii).translate(self.letters).split(" ") if ascii else []) + text.split(" ")
        # All words take one call; a space becomes a sign that no other character does. Letters of ASCII stay.
        mapped = plain[:len(ascii)] + (self.bytes.pre_tokenize_str(text)[0][0].split(self.gap) if text else [])
        tokenize, lead = self.tokenizer.model.tokenize, self.gap if self.space else ""
        learned, ids, ends = [], [], [0]
        for word, letters, known in zip(ascii + others, plain, mapped):
            if not letters.isalpha():
                self.broken.add(word)
            else:
                learned.append(word)
                ids += [token.id for token in tokenize(lead + known)]
                ends.append(len(ids) * ID_TYPE.itemsize)
        packed = np.array(ids, ID_TYPE).tobytes()
        self.ids.update((word, packed[a:b]) for word, a, b in zip(learned, ends, ends[1:]))

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words."""
        stems = [word.rstrip(SIGNS) for word in words]
        self._learn_letters([stem for stem in set(stems) if stem.isalpha() and stem not in self.ids])
        signs = {word[len(stem):] for word, stem in zip(words, stems)}
        tails = dict(zip(signs, self._encode(list(signs))))
        others = []
        for word, stem in zip(words, stems):
            if not stem.isalpha() or stem in self.broken:
                others.append(word)
            elif stem != word:
                self.ids[word] = self.ids[stem] + tails[word[len(stem):]]
        self.ids.update(zip(others, self._encode([" " + word for word in others])))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, ID_TYPE).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = [i for i, t in enumerate(texts) if SPACE_RUN.search(t) or any(name in t for name in self.names)]
        encoded = dict(zip(whole, self._encode([texts[i] for i in whole])))
        texts = ["" if i in encoded else t for i, t in enumerate(texts)] if whole else texts
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        distinct, places = _strings(words.dictionary), words.indices.to_numpy().copy()
        if len(self.ids) > MAX_WORDS:
            self.ids.clear()
        new = [word for word in distinct if word not in self.ids]
        if new:
            self._learn(new)
        found = [self.ids[word] for word in distinct]
        # A text's first word follows no space.
        places[bounds[:-1]] = len(found) + np.arange(len(texts))
        found += self._encode([text.partition(" ")[0] for text in texts])
        sizes = np.fromiter(map(len, found), np.int64) // ID_TYPE.itemsize
        starts, taken = np.cumsum(sizes) - sizes, sizes[places]
        ends = np.cumsum(taken)
        at = np.repeat(starts[places] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)
        ids = np.frombuffer(b"".join(found), ID_TYPE)[at].tobytes()
        cuts = (np.append(0, ends)[bounds] * ID_TYPE.itemsize).tolist()
        return [encoded[i] if i in encoded else ids[a:b] for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks; its cores are busy with other tasks already."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_file)


def encode_rows(rows: Iterable[tuple], tokenizer_file: str, end_id: int) -> Iterator[tuple]:
    """Turn (key, text) into (key, ids), with the end id after each text; a null text is empty."""
    end = np.array([end_id], ID_TYPE).tobytes()

    def encoded(part: list[tuple]) -> Iterator[tuple]:
        ids = encoder(tokenizer_file).encode([text for _, text in part])
        return ((key, found + end) for (key, _), found in zip(part, ids))

    part, chars = [], 0
    for key, text in rows:
        part.append((key, text or ""))
        chars += len(text or "")
        if chars >= SLICE_CHARS or len(part) >= 4096:
            yield from encoded(part)
            part, chars = [], 0
    if part:
        yield from encoded(part)


def arrow_rows(batches: Iterable) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)
