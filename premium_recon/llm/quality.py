"""Quality rules combined by weak supervision.

Each rule votes for or against a text or abstains. Expectation-maximisation
over the counts of all vote patterns estimates how often each rule is right,
without labels, and a text is kept if it is probably good given its votes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.llm import words as W
from premium_recon.llm.frames import add_columns
from premium_recon.llm.scratch import Scratch

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE = b"\t\n\v\f\r "
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lettered", "n_ends", "n_upper", "n_distinct"]


def repeated_words(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run of WINDOW words which the text holds twice or more."""
    found, at = W.window_hashes(hashes, starts, WINDOW)
    text = np.searchsorted(starts, at, side="right") - 1
    bits = np.uint64(max(1, len(starts).bit_length()))
    keys = (text.astype(np.uint64) << (np.uint64(64) - bits)) | (found >> bits)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys) + 1, bool)
    again[:-1][order[1:][same]] = True
    again[:-1][order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[at[again[:-1]]] += 1
    edges[at[again[:-1]] + WINDOW] -= 1  # starts of runs are distinct, and so are their ends
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return covered[starts[1:]] - covered[starts[:-1]]


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip("\t\n\v\f\r ")]
    return len(lines) - len(set(lines))


def measure(column: pa.Array) -> list[pa.Array]:
    """The MEASURES of each text."""
    texts = pc.fill_null(column, "").to_numpy(zero_copy_only=False)
    words = W.split_words(column, fold_case=False)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)

    def matching(pattern: str) -> np.ndarray:
        marks = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(zero_copy_only=False)
        return np.bincount(words.owner, marks[words.codes], len(texts)).astype(np.int64)

    raw = [t.encode() for t in texts]
    columns = [
        words.counts,
        [len(t) - len(b) + len(b.translate(None, WHITE)) for t, b in zip(texts, raw, strict=True)],
        [len(b) - len(b.translate(None, SYMBOLS)) for b in raw],
        [repeated_lines(t) for t in texts],
        repeated_words(hashes, words.starts),
        matching(r"\p{L}"),
        matching(r"[.!?]$"),
        matching(r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"),
        np.diff(np.searchsorted(*distinct_words(words))),
    ]
    return [pa.array(c, pa.int64()) for c in columns]


def distinct_words(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """The texts of all distinct (text, word) pairs in order, and the numbers to look up there for each text's range."""
    size = max(1, len(words.vocabulary))
    return np.unique(words.owner * np.int64(size) + words.codes) // size, np.arange(len(words.starts))


def vote(bad: Column, good: Column | None = None) -> Column:
    against = F.when(bad, -1)
    return (against if good is None else against.when(good, 1)).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules: -1 against a text, 1 for it, 0 if it can't tell. A fault speaks against a text; its absence says little."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    per_word = lambda c: F.col(c) / n
    return {
        "length": vote(F.col("n_words") < 20, F.col("n_words") >= 50),
        "word_length": vote((per_word("word_chars") < 2.5) | (per_word("word_chars") > 12), per_word("word_chars").between(3.5, 9)),
        "symbols": vote(per_word("n_symbols") > 0.1),
        "characters": vote(F.col("n_symbols") > 0.1 * F.col("word_chars")),
        "lines": vote(F.col("n_dup_lines") >= 3),
        "repeats": vote(per_word("n_repeat_words") > 0.2),
        "letters": vote(per_word("n_lettered") < 0.8),
        "sentences": vote(per_word("n_ends") > 0.5, per_word("n_ends").between(0.01, 0.3)),
        "capitals": vote(per_word("n_upper") > 0.3),
        "variety": vote(F.col("n_distinct") < 3 * F.sqrt(n), F.col("n_distinct") > 5 * F.sqrt(n)),
    }


#: How good and bad texts are expected to fare with any rule: shares of votes against, abstentions and votes for.
#: Abstaining says nothing until the corpus shows that it does.
EXPECTED = np.array([[0.02, 0.48, 0.5], [0.3, 0.48, 0.22]])
#: How many texts these shares count as, however large the corpus.
BELIEF = 100


def posterior(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of a good text for each vote pattern (a row of -1, 0 and 1), by expectation-maximisation.

    Each rule has its own shares of votes among good and among bad texts. They
    start at EXPECTED, which counts as BELIEF texts more of each class, so that
    few texts lean on it and many outweigh it.
    """
    outcome = np.stack([votes == v for v in (-1, 0, 1)], 2).astype(np.float64)
    good_share, shares = 0.8, np.repeat(EXPECTED[:, None], votes.shape[1], 1)
    for _ in range(rounds):
        odds = np.tensordot(outcome, np.log(shares[1]) - np.log(shares[0]), 2) + np.log((1 - good_share) / good_share)
        chance = 1 / (1 + np.exp(np.clip(odds, -500, 500)))
        for k, weight in enumerate((counts * chance, counts * (1 - chance))):
            shares[k] = (np.tensordot(weight, outcome, 1) + BELIEF * EXPECTED[k]) / (weight.sum() + BELIEF)
        good_share = ((counts * chance).sum() + 0.8 * BELIEF) / (counts.sum() + BELIEF)
    return chance


def judge_quality(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Measure every text and keep those that are probably good.

    documents: text and any other columns, which are returned with the
    MEASURES, base_failed (fewer than 20 words, or over 30 percent of them
    repeated in runs), quality (posterior probability, 0 to 1) and kept (not
    base_failed, and quality at least 0.5). Null texts count as empty.
    """
    scratch = Scratch(spark, "quality")
    rules = rule_votes()
    # One number for a pattern; there are 3 ** len(rules) patterns at most, however many texts.
    pattern = sum(((v + 1) * 3**i for i, v in enumerate(rules.values())), F.lit(0))
    rows = scratch.save(add_columns(documents.drop("quality", "votes", "base_failed", "kept"), ", ".join(f"{m} long" for m in MEASURES), measure).withColumn("votes", pattern.cast("int")))
    seen = rows.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([[r[0] // 3**i % 3 - 1 for i in range(len(rules))] for r in seen], np.int64).reshape(-1, len(rules))
    chances = posterior(votes, np.array([r[1] for r in seen], np.float64)) if seen else []
    known = spark.createDataFrame([(r[0], float(c)) for r, c in zip(seen, chances, strict=True)], "votes int, quality double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        rows.join(F.broadcast(known), "votes", "left")
        .drop("votes")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= 0.5))
    )
