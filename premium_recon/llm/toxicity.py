"""Toxicity by compression distance.

Two Zstandard dictionaries are trained, one on the wording that only toxic
texts use in many different places and one on the common wording of ordinary
texts. Each word of a text is a window. It counts as toxic if the toxic
dictionary makes it shorter than the ordinary one by a calibrated number of
bytes, which also catches unseen forms of a known stem.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.llm import words as W
from premium_recon.llm.frames import add_columns

#: Known text around a word. Both dictionaries end with it, so a window's length depends on its word alone.
BEFORE, AFTER = b"0123456789ABCDEFGHIJ", b"KLMNOPQRSTUVWXYZ@[]^"
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WINDOW = 56
LEVELS = 4
RESULTS = "toxic_words long, score double"
MAX_GAIN = 12


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content + BEFORE + AFTER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    tables = max(9, min(14, len(content).bit_length()))
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=tables, chain_log=tables, search_log=4, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_GREEDY, write_checksum=0, write_content_size=0, write_dict_id=0,
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def lengths(tool: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, map(tool.compress, windows)), np.int64, len(windows))


class Wording(NamedTuple):
    """The content of both dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, for each word (0 at least).

        A word beyond WINDOW bytes is compared in pieces; its best piece counts. Pieces overlap
        by the longest toxic word, so wherever one stands in the word, a piece holds it.
        """
        overlap = min(max(map(len, self.toxic.split()), default=0), WINDOW - 8)
        toxic, ordinary = compressor(self.toxic), compressor(self.ordinary)
        pieces, owner = [], []
        for i, word in enumerate(vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)):
            for k in range(0, len(word) and max(1, len(word) - overlap), WINDOW - overlap):
                pieces.append(b"%b %b %b" % (BEFORE, word[k : k + WINDOW], AFTER))
                owner.append(i)
        size, owner = lengths(toxic, pieces), np.array(owner, np.int64)
        plain = len(toxic.compress(BEFORE + b"  " + AFTER)) - len(BEFORE + AFTER) - 2
        matched = np.flatnonzero(size < np.fromiter(map(len, pieces), np.int64, len(pieces)) + plain - 1)
        saved = lengths(ordinary, [pieces[i] for i in matched]) - size[matched]
        gains = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(gains, owner[matched], saved)
        return np.minimum(gains, MAX_GAIN)


def trimmed(words: W.Words) -> W.Words:
    """The words without punctuation at their edges."""
    coded = pc.ascii_trim(words.vocabulary, EDGES).dictionary_encode()
    return W.Words(coded.indices.to_numpy(zero_copy_only=False)[words.codes], words.starts, coded.dictionary)


def uses(texts: Iterable[str]) -> Counter:
    """In how many different places each word stands: after how many different words. Copies of a text add nothing."""
    codes, pairs = {b"": 0}, array("q")
    for text in texts:
        before = 0
        for word in re.split(rb"[^0-9a-z\x80-\xff]+", text.encode().lower()):
            code = codes.setdefault(word, len(codes))
            if code:
                pairs.append(before << 32 | code)
            before = code
    counts = np.bincount(np.unique(np.array(pairs, np.int64)) & 0xFFFFFFFF, minlength=len(codes))
    return Counter({word: n for word, n in zip(codes, counts.tolist(), strict=True) if n})


def learn_wording(toxic: list[str], ordinary: list[str], places: int = 6, ratio: float = 20.0, common: int = 3000) -> Wording:
    """Toxic wording: words in `places` places or more of toxic texts, `ratio` times as usual there as in ordinary ones."""
    bad, good = uses(toxic), uses(ordinary)
    scale = ratio * sum(bad.values()) / max(1, sum(good.values()))
    ranked = lambda counts: sorted(counts, key=lambda w: (counts[w], w))
    only = [w for w in ranked(bad) if bad[w] >= places and bad[w] > scale * (good[w] + 0.5)]
    return Wording(b" " + b" ".join(only) + b" ", b" " + b" ".join(ranked(good)[-common:]) + b" ")


def hits(wording: Wording, texts: pa.Array) -> np.ndarray:
    """For each text and gain from 0 to MAX_GAIN the number of its words that gain as much or more."""
    words = trimmed(W.split_words(texts))
    gains = wording.gains(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.int64)
    some = np.flatnonzero(gains)
    counts = np.bincount(words.owner[some] * (MAX_GAIN + 1) + gains[some], minlength=len(texts) * (MAX_GAIN + 1))
    return counts.reshape(len(texts), MAX_GAIN + 1)[:, ::-1].cumsum(1)[:, ::-1]


def calibrate(found: np.ndarray, toxic: np.ndarray) -> tuple[int, list[float]]:
    """The gain that tells labelled texts apart best, and the share of toxic ones by number of such words."""
    best = max(range(1, MAX_GAIN + 1), key=lambda g: (found[toxic, g] > 0).mean() - (found[~toxic, g] > 0).mean())
    level = np.minimum(found[:, best], LEVELS)
    share = [(toxic[level == k].sum() + 0.5 * (k > 0)) / ((level == k).sum() + 1) for k in range(LEVELS + 1)]
    return best, np.maximum.accumulate(share).tolist()


def score_texts(texts: pa.Array, model) -> list[pa.Array]:
    wording, gain, share = model.value
    found = hits(wording, texts)[:, gain]
    return [pa.array(found), pa.array(np.array(share)[np.minimum(found, LEVELS)])]


def toxicity(
    spark: SparkSession, documents: DataFrame, examples: DataFrame, labels: DataFrame, sample: int = 1500, keep_text: bool = False
) -> DataFrame:
    """Score how likely each text is toxic.

    documents: text and any other columns, which are returned (the text only
    with `keep_text`) with toxic_words (words that the toxic dictionary suits
    better) and score (0 to 1). Null and empty texts score as texts without
    such words. The model learns from the examples (doc_id, text) that have
    labels (doc_id, toxic: 0 or 1; of several the greatest counts): up to
    `sample` ids of each class, drawn by hash, which bounds what the driver
    reads. With examples of one class only, every score is 1 if that is the
    toxic one, else 0.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    labels = labels.join(examples.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    drawn = [labels.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in ("toxic", "not toxic")]
    chosen = drawn[0].union(drawn[1])
    # The chosen labels are few by design, so they can be sent to where the texts are.
    rows = examples.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = rows.select("text", "toxic").toPandas()
    is_toxic = rows["toxic"].to_numpy(bool)
    if is_toxic.all() or not is_toxic.any():
        score = float(len(is_toxic) > 0 and is_toxic.all())
        return add_columns(documents, RESULTS, lambda t: [pa.array([0] * len(t)), pa.array([score] * len(t))], keep=keep_text)
    wording = learn_wording(rows["text"][is_toxic].tolist(), rows["text"][~is_toxic].tolist())
    texts = pa.array(rows["text"], pa.string())
    found = np.concatenate([hits(wording, texts.slice(i, 500)) for i in range(0, len(texts), 500)])
    model = spark.sparkContext.broadcast((wording, *calibrate(found, is_toxic)))
    return add_columns(documents, RESULTS, partial(score_texts, model=model), keep=keep_text)
