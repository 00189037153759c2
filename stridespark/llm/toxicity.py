"""Toxicity by a chain of linear classifiers over hashed words and word beginnings.

The categories are predicted one after another; each model also sees the
probabilities that the earlier ones gave. During training those come from models
that did not see the document (out-of-fold), as they will be for new documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.llm.common import WorkerCache, read_table, send_few_texts

#: Common English words of abuse, which tell the kind of a text that is labelled toxic.
INSULTS = ("clown", "coward", "creep", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "scum")
CONTEMPT = ("disgusting", "dumb", "garbage", "hopeless", "pathetic", "stupid", "trash", "ugly", "useless", "worthless")

HASHES = 1 << 20
#: Word beginnings stand in for stems, so inflected forms count together.
BEGINNINGS = (4, 5)
#: Labelled documents to learn from, at most.
MAX_TRAINING_ROWS = 10_000
FOLDS = 3
#: Chi-square from which a feature counts as telling, and documents that must hold it.
TELLING, LEAST_DOCUMENTS = 15.0, 3
#: Clean documents are the rule, which keeps all probabilities low.
REJECT_AT = 0.4

LETTERS = re.compile(r"[^\W\d_]+")


def word_features(token: str) -> tuple[int, ...]:
    """Hashes of the words in a token and of their beginnings."""
    found = []
    for word in LETTERS.findall(token.lower()):
        found.append(xxhash.xxh3_64_intdigest(word) % HASHES)
        found += [xxhash.xxh3_64_intdigest(f"{word[:n]}-") % HASHES for n in BEGINNINGS if len(word) > n]
    return tuple(found)


def text_features(text: str, of: Callable[[str], tuple[int, ...]] = word_features) -> list[int]:
    """The distinct features of a text."""
    return list({f for token in set(text.split()) for f in of(token)})


# --- one linear model -----------------------------------------------------------------------


@dataclass
class Examples:
    """Documents as sorted runs of feature numbers."""

    rows: np.ndarray
    features: np.ndarray
    count: int

    @classmethod
    def of(cls, lists: pd.Series) -> Examples:
        """From a list of features for each document, without those that too few hold to be telling."""
        documents, lists = np.zeros(HASHES, np.int32), [np.asarray(x, np.int32) for x in lists]
        for x in lists:
            documents[x] += 1  # a document lists a feature once
        common = documents >= LEAST_DOCUMENTS
        kept = [x[common[x]] for x in lists]
        rows = np.repeat(np.arange(len(kept), dtype=np.int32), [len(x) for x in kept])
        return cls(rows, np.concatenate([*kept, np.zeros(0, np.int32)]), len(kept))

    def documents(self, weights: np.ndarray | None = None) -> np.ndarray:
        """For each feature, the documents that hold it or the sum of their weights; in parts, to save memory."""
        total = np.zeros(HASHES)
        for start in range(0, len(self.rows), 1_000_000):
            part = slice(start, start + 1_000_000)
            total += np.bincount(self.features[part], None if weights is None else weights[self.rows[part]], HASHES)
        return total

    def part(self, keep: np.ndarray) -> Examples:
        """The documents where ``keep`` holds, numbered anew."""
        number = (np.cumsum(keep) - 1).astype(np.int32)
        held = keep[self.rows]
        return Examples(number[self.rows[held]], self.features[held], int(keep.sum()))


@dataclass
class Linear:
    """A logistic model: weights by feature (0 for most), weights of earlier probabilities, bias."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sums + earlier @ self.earlier + self.bias, -30, 30)))

    def sums(self, x: Examples) -> np.ndarray:
        return np.bincount(x.rows, self.weights[x.features], x.count)


def telling_features(x: Examples, y: np.ndarray) -> np.ndarray:
    """Features whose documents are distributed differently between the two classes."""
    n, positive = len(y), y.sum()
    both, hits = x.documents(), x.documents(y)
    spread = both * (n - both) * positive * (n - positive)
    chi = n * (hits * n - both * positive) ** 2 / np.maximum(spread, 1)
    return np.flatnonzero((chi >= TELLING) & (both >= LEAST_DOCUMENTS))


def _run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else np.zeros(0)


def fit_linear(x: Examples, earlier: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 0.08, decay: float = 1e-4) -> Linear:
    """Fit by Adam on all examples at once, over the telling features only."""
    telling = telling_features(x, y)
    column = np.full(HASHES, -1, np.int32)
    column[telling] = np.arange(len(telling))
    columns = column[x.features]
    rows, columns = x.rows[columns >= 0], columns[columns >= 0]
    # Sums over runs: entries lie sorted by document, and once more by feature.
    documents, row_starts = np.unique(rows, return_index=True)
    by_column = np.argsort(columns, kind="stable")
    rows_by_column, column_starts = rows[by_column], np.flatnonzero(np.diff(columns[by_column], prepend=-1))
    k, m = len(telling), earlier.shape[1]
    w, mean, square = (np.zeros(k + m + 1) for _ in range(3))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    w[-1] = np.log(share / (1 - share))
    for step in range(1, steps + 1 if len(y) else 1):
        z = earlier @ w[k : k + m] + w[-1]
        z[documents] += _run_sums(w[columns], row_starts)
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        slope = np.concatenate([_run_sums(error[rows_by_column], column_starts), earlier.T @ error, [error.sum()]])
        slope[:-1] += decay * w[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(HASHES)
    weights[telling] = w[:k]
    return Linear(weights, w[k : k + m], float(w[-1]))


# --- the chain ------------------------------------------------------------------------------


@dataclass
class ToxicityChain:
    """Fitted models in the order of their categories."""

    categories: list[str]
    models: list[Linear]

    @classmethod
    def fit(cls, labelled: DataFrame, categories: list[str], text_col: str = "text", folds: int = FOLDS) -> ToxicityChain:
        """Learn from rows with a text and a 0/1 column for each category; the caller bounds their number."""

        @F.pandas_udf("array<int>")
        def features(column: pd.Series) -> pd.Series:
            of = WorkerCache(word_features, 200_000).__getitem__
            return pd.Series([text_features(text or "", of) for text in column])

        # Copies of a text share a fold, so no model is asked about a text that it has learnt.
        fold_of = F.pmod(F.xxhash64(text_col), F.lit(folds)).alias("fold")
        rows = labelled.select(features(text_col).alias("features"), fold_of, *categories).toPandas()
        x, fold = Examples.of(rows.pop("features")), rows.pop("fold").to_numpy()
        models, earlier = [], np.zeros((len(rows), 0))
        for category in categories:
            y = rows[category].to_numpy(float)
            models.append(fit_linear(x, earlier, y))
            unseen = np.zeros(len(rows))
            for k in range(folds if category != categories[-1] else 0):
                out = fold == k
                model = fit_linear(x.part(~out), earlier[~out], y[~out])
                unseen[out] = model.probability(model.sums(x.part(out)), earlier[out])
            earlier = np.column_stack([earlier, unseen])
        return cls(categories, models)

    def scorer(self, spark: SparkSession) -> Callable[[Column], Column]:
        """A function from a text column to a struct of category probabilities. Null counts as empty."""
        send_few_texts(spark)
        used = np.flatnonzero(np.any([m.weights != 0 for m in self.models], axis=0))
        numbers = {feature: number for number, feature in enumerate(used.tolist())}
        weights = np.stack([m.weights[used] for m in self.models], axis=1)
        rest = [(m.earlier, m.bias) for m in self.models]
        shared = spark.sparkContext.broadcast((numbers, weights, rest))
        categories = self.categories

        @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
        def score(column: pd.Series) -> pd.DataFrame:
            numbers, weights, rest = shared.value
            if "telling" not in caches:
                caches["telling"] = WorkerCache(lambda token: tuple(numbers[f] for f in word_features(token) if f in numbers), 100_000)
            telling = caches["telling"].__getitem__
            sums = np.zeros((len(column), len(categories)))
            for i, text in enumerate(column):
                found = np.fromiter(chain.from_iterable(map(telling, set((text or "").split()))), np.int64)
                sums[i] = weights[np.unique(found)].sum(axis=0)
            found = np.zeros((len(column), 0))
            for k, (earlier, bias) in enumerate(rest):
                found = np.column_stack([found, Linear(np.zeros(0), earlier, bias).probability(sums[:, k], found)])
            return pd.DataFrame(found, columns=categories)

        caches: dict[str, WorkerCache] = {}
        return score


CATEGORIES = ["insult", "contempt", "toxic"]


def labelled_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts with a 0/1 column for each category, for up to ``most`` labelled documents.

    Labels only say toxic or not; the word lists tell which kind it is.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def holds(words: tuple[str, ...]) -> Column:
        return F.col("text").rlike(rf"(?i)\b({'|'.join(words)})\b").cast("int") * F.col("toxic")

    return text.join(F.broadcast(chosen), "doc_id").select("text", holds(INSULTS).alias("insult"), holds(CONTEMPT).alias("contempt"), "toxic")


def toxicity_scorer(spark: SparkSession, data_dir: str) -> Callable[[Column], Column]:
    """A scorer trained on the labelled documents under ``data_dir``."""
    labelled = labelled_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return ToxicityChain.fit(labelled, CATEGORIES).scorer(spark)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it is rejected."""
    score = toxicity_scorer(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select("doc_id", score(F.col("text")).alias("p"))
    return scored.select("doc_id", "p.*", (F.col("p.toxic") >= REJECT_AT).alias("rejected"))
