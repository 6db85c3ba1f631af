"""Quality filtering by weak supervision.

Each rule votes that a text is good or bad, or abstains. Expectation-maximisation
over the votes of all documents estimates how often each rule is right, without
labels, and the posterior probability of being good decides. Nothing depends on
a text passing every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Stage
from tillroll.llm.words import blocks_of, find_words, mix, text_bytes, window_hashes, windows_within_texts

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
LEAST_QUALITY = 0.5
#: Rules are taken to be right this often at least when they vote.
LEAST_ACCURACY = 0.9

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct", "n_stops", "n_plain"]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in characters]] = True
    return out


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words in windows that it holds twice or more."""
    own = windows_within_texts(first, WINDOW_WORDS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[own]
    key = mix(window_hashes(hashes, WINDOW_WORDS)[own] + mix(text.astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    change[own[twice]] += 1
    np.subtract.at(change, own[twice] + WINDOW_WORDS, 1)
    return _per_text(np.cumsum(change)[:-1] > 0, first)


def _repeated_lines(text: str | None) -> int:
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\v\f\r"):
            repeated += line in seen
            seen.add(line)
    return repeated


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gap, symbol = _table(" \t\n\v\f\r"), _table(SYMBOLS)
    capital, mark, stop = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("!"), _table(".?!")
    plain = _table(".,;:?'\")" + "".join(chr(b) for b in range(256) if b >= 128 or chr(b).isalnum()))
    for batch in batches:
        for block in blocks_of(batch, "text"):
            column = block.column("text")
            words = find_words(column)
            data, bounds = text_bytes(column)
            text = words.text_of_word().astype(np.uint64)
            distinct = np.unique(mix(words.hashes + mix(text)), return_index=True)[1]
            last = data[words.end - 1]
            values = [
                np.diff(words.first),
                _per_text(~gap[data] & ((data & 0xC0) != 0x80), bounds),
                _per_text(symbol[data], bounds),
                np.array([_repeated_lines(t.as_py()) for t in column], np.int64),
                _repeated_words(words.hashes, words.first),
                _per_text(capital[data], bounds),
                _per_text(mark[data], bounds),
                np.bincount(text[distinct].astype(np.int64), minlength=len(column)),
                _per_text(stop[last], words.first),
                _per_text(plain[last], words.first),
            ]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in values)], ["doc_id", *MEASURES])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Word, line and character counts of each text; a null text has none."""
    return docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))


def rule_votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 to abstain; shares are of a text's words or characters.

    Most rules look for one fault and abstain without it, since its absence says
    little; the last two recognise prose and vote both ways.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def fault(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    def prose(share: Column, least: float, most: float) -> Column:
        return F.when(share >= least, 1).when(share < most, -1).otherwise(0)

    return {
        "symbols": fault(F.col("n_symbols") / words > 0.15),
        "repeated_words": fault(F.col("n_repeat_words") / words > 0.2),
        "repeated_lines": fault(F.col("n_dup_lines") / words > 0.05),
        "capitals": fault(F.col("n_capitals") / chars > 0.4),
        "exclamations": fault(F.col("n_marks") / words > 0.2),
        "word_length": fault(~(F.col("word_chars") / words).between(2, 15)),
        "variety": fault(F.col("n_distinct") / F.sqrt(words) < 1.5),
        "sentences": F.when(F.col("n_symbols") / words > 0.15, 0).otherwise(prose(F.col("n_stops") / words, 0.03, 0.01)),
        "plain_words": prose(F.col("n_plain") / words, 0.85, 0.7),
    }


def estimate_accuracies(votes: np.ndarray, times: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float, np.ndarray]:
    """Accuracy of each rule, share of good texts and posterior of each pattern of votes, from the patterns and their frequencies.

    A rule is right with the same probability whenever it votes, LEAST_ACCURACY
    or more; that tells the two classes apart.
    """
    accuracy, share = np.full(votes.shape[1], 0.9), 0.8
    posterior = np.zeros(len(votes))
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        right = np.where(votes > 0, posterior[:, None], 1 - posterior[:, None]) * (votes != 0)
        cast = (times[:, None] * (votes != 0)).sum(axis=0)
        accuracy = np.clip(((times[:, None] * right).sum(axis=0) + 9) / (cast + 10), LEAST_ACCURACY, 0.99)
        share = float(np.clip(((times * posterior).sum() + 1) / (times.sum() + 2), 0.05, 0.95))
    return accuracy, share, posterior


def judge_quality(docs: DataFrame, least: float = LEAST_QUALITY) -> DataFrame:
    """Measures, base_failed, quality (posterior probability of being good) and kept per document.

    docs needs doc_id (long) and text. base_failed marks texts of fewer than ten
    words or with over a fifth of their words in repeated five-word windows;
    they are not kept. A null text counts as one without words.
    """
    stage = Stage(docs.sparkSession, "quality")
    rules = rule_votes()
    pattern = F.concat_ws(",", *[v.cast("string") for v in rules.values()])
    measured = stage.keep(measure_texts(docs).withColumn("votes", pattern), "measures")
    found = [(r.votes, r.n) for r in measured.groupBy("votes").agg(F.count("*").alias("n")).collect()]  # 3 ** rules at most
    votes = np.array([[int(v) for v in p.split(",")] for p, _ in found]).reshape(len(found), len(rules))
    posterior = estimate_accuracies(votes, np.array([n for _, n in found], float))[2] if found else []
    judged = docs.sparkSession.createDataFrame([(p, float(q)) for (p, _), q in zip(found, posterior, strict=True)], "votes string, quality double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.join(F.broadcast(judged), "votes")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
        .select("doc_id", *MEASURES[:5], "base_failed", "kept", "quality")
    )
