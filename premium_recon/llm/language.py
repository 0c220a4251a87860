"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward
pass gives without listing them; a text's is the product over its words.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premium_recon.llm import words as W
from premium_recon.llm.frames import add_columns
from premium_recon.llm.toxicity import trimmed
from premium_recon.llm.vocabulary import read_pieces

#: Texts to learn from are read with words cut into runs of RUN bytes; after as many bytes, sums are scaled up again.
RUN = 32
UNKNOWN = "und"
RESULTS = "lang_pred string, score double"
#: Words whose segmentations are summed at once, which bounds a task's memory.
WORDS_AT_ONCE = 1 << 13


class Starts(NamedTuple):
    """All starts of pieces that have one length: their sorted hashes, and the piece that each is (-1: none)."""

    hashes: np.ndarray
    pieces: np.ndarray


def longer(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The hashes of strings that go on with one more byte."""
    return W.mix(hashes * W.MIX + byte.astype(np.uint64) + np.uint64(1))


def piece_starts(pieces: list[bytes]) -> list[Starts]:
    """The vocabulary as a trie, by length from 1 on."""
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text, first = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size
    left, hashes, levels = np.flatnonzero(size), np.zeros(int((size > 0).sum()), np.uint64), []
    while len(left):
        n = len(levels) + 1
        hashes = longer(hashes, text[first[left] + n - 1])
        known, at = np.unique(hashes, return_inverse=True)
        found = np.full(len(known), -1, np.int32)
        whole = size[left] == n
        found[at[whole]] = left[whole]
        levels.append(Starts(known, found))
        left, hashes = left[~whole], hashes[~whole]
    return levels


class Lattice:
    """All pieces at all places of a list of words, each led by a space.

    The words are taken whole, or cut into runs of `run` bytes. A run of n
    bytes has n + 1 borders; each piece found leads from one to a later one.
    """

    def __init__(self, vocabulary: pa.Array, starts: list[Starts], run: int | None = None):
        words = vocabulary.cast(pa.binary())
        text = np.frombuffer(b" " + b" ".join(words.to_numpy(zero_copy_only=False)), np.uint8) if len(words) else np.zeros(0, np.uint8)
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        run = run or int(sizes.max(initial=1))
        runs = -(-sizes // run)
        self.word = np.repeat(np.arange(len(words)), runs)
        nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        self.size = np.minimum(run, np.repeat(sizes, runs) - nth * run)
        start = np.cumsum(self.size) - self.size
        self.place = start + np.arange(len(start))
        self.borders, self.longest = len(text) + len(start), len(starts)
        owner = np.repeat(np.arange(len(start), dtype=np.int32), self.size)
        room = np.repeat(start + self.size, self.size) - np.arange(len(text))
        at, hashes, found = np.arange(len(text)), np.zeros(len(text), np.uint64), []
        for n, known in enumerate(starts, 1):
            fits = room[at] >= n
            at, hashes = at[fits], hashes[fits]
            hashes = longer(hashes, text[at + n - 1])
            place = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
            fits = known.hashes[place] == hashes
            at, hashes, piece = at[fits], hashes[fits], known.pieces[place[fits]]
            whole = piece >= 0
            found.append((at[whole], np.full(whole.sum(), n), piece[whole]))
            if not len(at):
                break
        at, length, piece = (np.concatenate(c) for c in zip(*found, strict=True)) if found else np.zeros((3, 0), np.int64)
        # Pieces in the order in which they end: by bytes from the start of their run, then by run.
        ends, source = at + length - start[owner[at]], at + owner[at]
        order = np.lexsort((source + length, ends))
        self.source, self.target, self.piece = (c[order].astype(np.int32) for c in (source, source + length, piece))
        self.steps = np.searchsorted(ends[order], np.arange(1, self.size.max(initial=0) + 2)).tolist()

    def forward(self, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The summed probability of each run up to each of its borders, by language.

        In runs beyond RUN bytes the sums are scaled up on the way; the
        second result is the logarithm of what was taken out of each run.
        """
        sums, scale = np.zeros((self.borders, chance.shape[1])), np.zeros((len(self.size), chance.shape[1]))
        sums[self.place] = 1
        for j, (a, b) in enumerate(zip(self.steps, self.steps[1:], strict=False), 1):
            if a < b:
                target = self.target[a:b]
                first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
                sums[target[first]] = np.add.reduceat(sums[self.source[a:b]] * chance[self.piece[a:b]], first)
            if j % RUN == 0:
                live = np.flatnonzero(self.size > j)
                recent = self.place[live, None] + np.arange(max(0, j - self.longest), j + 1)
                top = np.maximum(sums[recent[:, -1]], 1e-290)
                with np.errstate(over="ignore"):
                    sums[recent] = np.minimum(sums[recent] / top[:, None], 1e280)
                scale[live] += np.log(top)
        return sums, scale

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in words that occur `counts` times, by language, over all segmentations.

        For words in runs of RUN bytes at most.
        """
        (ahead, _), back = self.forward(chance), np.zeros((self.borders, chance.shape[1]))
        total = ahead[self.place + self.size]
        back[self.place + self.size] = counts[self.word] / np.maximum(total, 1e-300)
        used = np.zeros_like(chance)
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1], strict=True):
            source, piece = self.source[a:b], self.piece[a:b]
            part = back[self.target[a:b]] * chance[piece]
            back[source] += part
            part *= ahead[source]
            for k in range(chance.shape[1]):
                used[:, k] += np.bincount(piece, part[:, k], len(chance))
        return used

    def log_chances(self, chance: np.ndarray, n_words: int) -> np.ndarray:
        sums, scale = self.forward(chance)
        runs = np.log(np.maximum(sums[self.place + self.size], 1e-300)) + scale
        return np.stack([np.bincount(self.word, runs[:, k], n_words) for k in range(chance.shape[1])], 1)


class Model(NamedTuple):
    languages: list[str]
    starts: list[Starts]
    chance: np.ndarray


def lettered(words: W.Words) -> tuple[W.Words, np.ndarray]:
    """Words without punctuation at their edges, and which vocabulary entries have a letter."""
    words = trimmed(words)
    return words, pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False)


def learn(texts: pa.Array, languages: np.ndarray, pieces: list[bytes], rounds: int = 4) -> Model:
    """Piece probabilities of each language by expectation-maximisation over all segmentations."""
    names = sorted(set(languages))
    words, has_letter = lettered(W.split_words(texts))
    language = np.searchsorted(names, languages)[words.owner]
    counts = np.bincount(words.codes * np.int64(len(names)) + language, minlength=len(words.vocabulary) * len(names)).reshape(-1, len(names))
    counts = counts * has_letter[:, None]
    starts = piece_starts(pieces)
    parts = [slice(i, i + WORDS_AT_ONCE) for i in range(0, len(words.vocabulary), WORDS_AT_ONCE)]
    lattices = [Lattice(words.vocabulary[part], starts, RUN) for part in parts]
    size = np.array([len(p) for p in pieces], np.float64)
    chance = np.repeat((10.0 ** -np.minimum(size, RUN))[:, None], len(names), 1)
    for _ in range(rounds):
        chance, used = chance / chance.sum(0), np.full_like(chance, 0.01)
        for part, lattice in zip(parts, lattices, strict=True):
            used += lattice.expected(chance, counts[part])
        chance = used / used.sum(0)
    return Model(names, starts, chance)


def predict(texts: pa.Array, model) -> list[pa.Array]:
    model = model.value
    words, has_letter = lettered(W.split_words(texts))
    logs = np.zeros((len(words.vocabulary) + 1, len(model.languages)))
    kept = np.flatnonzero(has_letter)
    for i in range(0, len(kept), WORDS_AT_ONCE):
        some = kept[i : i + WORDS_AT_ONCE]
        logs[some] = Lattice(words.vocabulary.take(pa.array(some)), model.starts).log_chances(model.chance, len(some))
    codes = np.append(words.codes, len(words.vocabulary))  # so that an empty last text has a place
    totals = np.add.reduceat(logs[codes], words.starts[:-1], axis=0) * (words.counts > 0)[:, None]
    letters = np.bincount(words.owner, has_letter[words.codes], len(texts)) > 0
    share = np.exp(totals - totals.max(1, keepdims=True))
    best = totals.argmax(1)
    score = np.where(letters, 1 / share.sum(1), 0.0)
    names = pa.array([*model.languages, UNKNOWN]).take(pa.array(np.where(letters, best, len(model.languages))))
    return [names, pa.array(score)]


def draw_examples(labelled: DataFrame, sample: int, chars: int) -> DataFrame:
    """(text, lang) of up to `sample` different texts of each language, drawn by hash.

    Of a text with more than `chars` characters there is a stretch of that
    length, from a place given by its hash.
    """
    keyed = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    different = keyed.select("lang", "key").distinct()
    counts = different.groupBy("lang").count()
    # About twice as many as needed, then exactly as many.
    some = different.join(F.broadcast(counts), "lang").where((F.col("key") / 2.0**64 + 0.5) * F.col("count") < 2 * sample + 20)
    drawn = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).where(F.col("rank") <= sample)
    stretch = F.substr("text", (1 + F.pmod("key", F.greatest(F.lit(1), F.length("text") - chars + 1))).cast("int"), F.lit(chars))
    return keyed.join(F.broadcast(drawn.select("lang", "key")), ["lang", "key"]).groupBy("lang", "key").agg(F.min(stretch).alias("text")).select("text", "lang")


def identify_language(
    spark: SparkSession,
    documents: DataFrame,
    labelled: DataFrame,
    vocabulary: str | None = None,
    sample: int = 300,
    keep_text: bool = False,
    sample_chars: int = 10_000,
) -> DataFrame:
    """Predict the language of each text.

    documents: text and any other columns, which are returned (the text only with `keep_text`) with lang_pred
    and score (the language's posterior probability under equal priors).
    A text that is null or has no letter gets `und` and 0. labelled: text and
    lang, from which up to `sample` different texts of each language are drawn
    by hash, with up to `sample_chars` characters of each; that bounds what
    the driver reads. Without any labelled text all results are `und`.
    vocabulary: path of the piece file.
    """
    rows = draw_examples(labelled, sample, sample_chars).toPandas().sort_values(["lang", "text"])
    if rows.empty:
        return add_columns(documents, RESULTS, lambda t: [pa.array([UNKNOWN] * len(t)), pa.array([0.0] * len(t))], keep=keep_text)
    model = spark.sparkContext.broadcast(learn(pa.array(rows["text"], pa.string()), rows["lang"].to_numpy(str), read_pieces(vocabulary)))
    return add_columns(documents, RESULTS, partial(predict, model=model), keep=keep_text)
