"""Language identification: a sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with follow-the-regularised-leader under an elastic-net
penalty and calibrated with one temperature. Term frequencies are shares of a
text's n-grams, so a score is an average over the text and costs one table
look-up per character and n-gram length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.memory import then_release

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)
#: Labelled texts that the weights are fitted on, over all languages; document frequencies cover all labelled texts.
TRAINING_TEXTS = 3000
#: Characters looked at in one go.
BLOCK_CHARS = 250_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # per bucket and language, inverse document frequency included
    bias: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of a text's n-grams, a block at a time; runs of other characters than letters count as one space."""
    for at in range(0, len(text), BLOCK_CHARS):
        block = text[at : at + BLOCK_CHARS + max(LENGTHS) - 1].lower()
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32)[letter | np.concatenate([[True], letter[:-1]])].astype(np.uint64)
        gram = np.zeros(len(codes), np.uint64)
        for n in range(1, max(LENGTHS) + 1):
            gram = gram[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :] if len(codes) >= n else gram[:0]
            if n in LENGTHS:
                yield ((gram + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int32)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(_letters()[np.frombuffer(text[i : i + BLOCK_CHARS].encode("utf-32-le", "surrogatepass"), np.uint32)].any() for i in range(0, len(text), BLOCK_CHARS))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            held = np.zeros(BUCKETS, bool)
            for found in _buckets(text.as_py() or ""):
                held[found] = True
            total += held
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "texts"])


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its buckets and their shares."""
    for batch in batches:
        rows = []
        for text, language in zip(batch.column("text"), batch.column("lang"), strict=True):
            count = sum((np.bincount(b, minlength=BUCKETS) for b in _buckets(text.as_py() or "")), np.zeros(BUCKETS, np.int64))
            used = np.flatnonzero(count)
            rows.append((language.as_py(), used, count[used] / max(count.sum(), 1)))
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([r[0] for r in rows], pa.string()), "buckets": pa.array([r[1] for r in rows], pa.list_(pa.int32())), "shares": pa.array([r[2] for r in rows], pa.list_(pa.float32()))}
        )


def fit_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from columns doc_id, text and lang.

    Rows without text or lang are left out. Document frequencies come from all
    rows; the weights are fitted on about `texts` rows, an even number for each
    language, chosen by a hash of doc_id.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    frequency = np.zeros(BUCKETS)
    counted = labelled.select("text").mapInArrow(then_release(_document_frequencies), "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    for row in counted.collect():
        frequency[row.bucket] = row.texts
    rarity = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, texts / len(languages) / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.select("text", "lang").mapInArrow(then_release(_shares), "lang string, buckets array<int>, shares array<float>").toArrow()
    sparse = zip(rows["lang"].to_pylist(), rows["buckets"], rows["shares"], strict=True)
    examples = [(b.values.to_numpy(), x.values.to_numpy() * rarity[b.values.to_numpy()], languages.index(y)) for y, b, x in sparse if len(b)]
    order = np.random.default_rng(0).permutation(len(examples))
    examples = [examples[i] for i in order]
    cut = len(examples) // 5
    weights, bias = follow_the_regularised_leader(examples[cut:] or examples, len(languages))
    held = examples[:cut] or examples
    scores = np.array([x @ weights[b] + bias for b, x, _ in held]).reshape(len(held), len(languages))
    temperature = fit_temperature(scores, np.array([y for _, _, y in held], np.int64))
    return LanguageModel(languages, weights * rarity[:, None], bias, temperature)


def follow_the_regularised_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rounds: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights per bucket and class, and a bias per class, from sparse examples (buckets, values, class)."""
    gradient_sum, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def current(rows) -> np.ndarray:
        z = gradient_sum[rows]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(squares[rows])) / alpha + l2))

    for _ in range(rounds):
        for buckets, values, label in examples:
            rows, x = np.append(buckets, BUCKETS), np.append(values, 0.1)
            w = current(rows)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            step = (np.sqrt(squares[rows] + g * g) - np.sqrt(squares[rows])) / alpha
            gradient_sum[rows] += g - step * w
            squares[rows] += g * g
    w = current(slice(None))
    return w[:-1], 0.1 * w[-1]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores with the least log loss on held-back examples."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.02, 20, 121), key=loss))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns doc_id, lang_pred and score (0 to 1) per document, from its text alone.

    A text that is null or has no letter is `und` with score 0, and so is every
    text if the model knows no language.
    """
    weights = model.weights.astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch.column("text"):
                text = value.as_py()
                if not model.languages or not _has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total, count = np.zeros(len(model.languages)), 0
                for found in _buckets(text):
                    total += weights[found].sum(axis=0, dtype=np.float64)
                    count += len(found)
                chance = softmax((total / count + model.bias) / model.temperature)
                names.append(model.languages[int(chance.argmax())])
                scores.append(float(chance.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(then_release(predict), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Documents kept from training: a fixed quarter by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter, then predict all.

    docs needs doc_id (long), text and lang. Returns doc_id, held_out, lang_pred
    and score; an empty table gives an empty result.
    """
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
