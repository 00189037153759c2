"""Document quality by a factorisation machine.

Hashed words, statistics of the text's structure and the recorded length all
interact pairwise. Each feature has a short vector, and an interaction weighs as
much as the product of two vectors; all pairs together cost linear time, since
their sum is half the squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.llm.common import WorkerCache, read_table

WORD_HASHES = 1 << 15
FACTORS = 4
MAX_TRAINING_ROWS = 12_000
#: Documents with this remainder are never learned from, so they can test the model.
HELD_OUT_OF, HELD_OUT = 5, 0
GOOD_AT = 0.3

#: Byte classes whose shares describe a text: upper case, lower case, digits, blanks, line breaks,
#: sentence marks, other ASCII marks, control characters, and bytes of non-ASCII characters.
_CLASSES = np.full(256, 7)
for _number, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t", b"\n", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", b"", range(128, 256))):
    _CLASSES[list(_bytes)] = _number
STATISTICS = 9 + 6


def word_hash(token: str) -> int:
    return xxhash.xxh3_64_intdigest(token.strip(".,;:?!'\"()-").lower()) % WORD_HASHES


def structure(text: str, tokens: list[str], distinct: int, recorded: float) -> list[float]:
    """Shares of byte classes, lengths and repetition of a text; ``recorded`` is its length by its metadata."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    shares = np.bincount(_CLASSES, counts, 9) / max(1, len(data))
    n = max(1, len(tokens))
    repeats = sum(map(eq, tokens, tokens[1:])) / n
    marked = sum(not t[-1].isalnum() for t in tokens) / n
    return [*shares, np.log1p(n), len(data) / n, distinct / n, repeats, marked, np.log1p(recorded)]


def describe(texts: pd.Series, recorded: pd.Series, of: Callable[[str], int]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct word features and statistics of each text."""
    words, statistics = [], np.zeros((len(texts), STATISTICS))
    for i, (text, length) in enumerate(zip(texts, recorded)):
        text = text or ""
        tokens = text.split()
        distinct = set(tokens)
        words.append(np.unique(np.fromiter(map(of, distinct), np.int64, len(distinct))))
        statistics[i] = structure(text, tokens, len(distinct), length if length > 0 else 0)
    return words, statistics


@dataclass
class FactorisationMachine:
    """Weights and vectors of word hashes followed by the statistics, which are standardised first."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.deviation, -4, 4)

    def _sums(self, words: list[np.ndarray], statistics: np.ndarray):
        """Features as flat runs, and for each document the sums that the score needs."""
        sizes = np.array([len(w) for w in words], np.int64)
        rows = np.repeat(np.arange(len(words)), sizes)
        features = np.concatenate([*words, np.zeros(0, np.int64)]).astype(np.int64)
        values = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)

        def total(x: np.ndarray) -> np.ndarray:
            return np.bincount(rows, x, len(words))

        v, s = self.vectors[:WORD_HASHES][features], self.vectors[WORD_HASHES:]
        first = total(values * self.weights[:WORD_HASHES][features]) + statistics @ self.weights[WORD_HASHES:]
        sums = np.column_stack([total(values * v[:, f]) for f in range(FACTORS)]) + statistics @ s
        squares = total((values[:, None] ** 2 * v**2).sum(axis=1)) + statistics**2 @ (s**2).sum(axis=1)
        return rows, features, values, first, sums, squares

    def probability(self, words: list[np.ndarray], statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality, in time linear in the number of features."""
        *_, first, sums, squares = self._sums(words, self.scaled(statistics))
        return _logistic(self.bias + first + ((sums**2).sum(axis=1) - squares) / 2)

    @classmethod
    def fit(cls, words: list[np.ndarray], statistics: np.ndarray, y: np.ndarray, epochs: int = 15, batch: int = 256) -> FactorisationMachine:
        """Fit by Adam over shuffled batches, with weight decay."""
        random = np.random.default_rng(7)
        size = WORD_HASHES + STATISTICS
        mean, deviation = (statistics.mean(axis=0), statistics.std(axis=0) + 1e-6) if len(y) else (np.zeros(STATISTICS), np.ones(STATISTICS))
        share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
        model = cls(float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, FACTORS)), mean, deviation)
        scaled = model.scaled(statistics)
        moments = [np.zeros((size, FACTORS + 1)) for _ in range(2)]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(y))
            for start in range(0, len(y), batch):
                part = order[start : start + batch]
                x = scaled[part]
                rows, features, values, first, sums, squares = model._sums([words[i] for i in part], x)
                p = _logistic(model.bias + first + ((sums**2).sum(axis=1) - squares) / 2)
                error = (p - y[part]) / len(part)
                slope = np.zeros((size, FACTORS + 1))
                pull = values * error[rows]
                slope[:WORD_HASHES, 0] = np.bincount(features, pull, WORD_HASHES)
                slope[WORD_HASHES:, 0] = x.T @ error
                own = np.bincount(features, values * pull, WORD_HASHES)
                for f in range(FACTORS):
                    slope[:WORD_HASHES, f + 1] = np.bincount(features, pull * sums[rows, f], WORD_HASHES) - own * model.vectors[:WORD_HASHES, f]
                    slope[WORD_HASHES:, f + 1] = x.T @ (error * sums[:, f]) - (x**2).T @ error * model.vectors[WORD_HASHES:, f]
                slope += 1e-5 * np.column_stack([model.weights, model.vectors])
                step += 1
                moments[0] = 0.9 * moments[0] + 0.1 * slope
                moments[1] = 0.99 * moments[1] + 0.01 * slope**2
                change = 0.01 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
                model.weights -= change[:, 0]
                model.vectors -= change[:, 1:]
                model.bias -= 0.05 * error.sum()
        return model


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == HELD_OUT


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Learn from up to ``most`` labelled documents that are not held out."""
    chosen = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id")).select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")

    @F.pandas_udf("words array<int>, statistics array<double>")
    def features(texts: pd.Series, recorded: pd.Series) -> pd.DataFrame:
        words, statistics = describe(texts, recorded, word_hash)
        return pd.DataFrame({"words": words, "statistics": list(statistics)})

    known = rows.select(features("text", F.col("n_chars").cast("double")).alias("x"), "quality").select("x.*", "quality").toPandas()
    statistics = np.array(known.statistics.tolist(), float).reshape(-1, STATISTICS)
    return FactorisationMachine.fit([np.asarray(w, np.int64) for w in known.words], statistics, known.quality.to_numpy(float))


def quality_scorer(spark: SparkSession, model: FactorisationMachine) -> Callable[[Column, Column], Column]:
    """A function from text and recorded length to the probability of good quality. Null counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    hashes = WorkerCache(word_hash)

    @F.pandas_udf("double")
    def score(texts: pd.Series, recorded: pd.Series) -> pd.Series:
        found = [np.zeros(0)]
        for start in range(0, len(texts), 500):
            part = slice(start, start + 500)
            found.append(shared.value.probability(*describe(texts[part], recorded[part], hashes.__getitem__)))
        return pd.Series(np.concatenate(found))

    return lambda text, recorded: score(text, recorded.cast("double"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_scorer(spark, fit_quality(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score(F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_AT).cast("int"))
