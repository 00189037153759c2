"""Approximate nearest neighbours by inner product, along shifted space-filling curves.

Vectors are projected to a few axes and ordered along a Hilbert curve, several times,
with other axes and another shift each time: what one curve cuts apart is close on
another. Every ordering is dealt out by ranges of the curve. A query is compared with
all vectors in a window of positions around its own; the best of all windows merge
and are ranked by their exact products.

How wide a window must be depends on the vectors. It is measured: the true
neighbours of a bounded sample of queries are found among all vectors, and the window
takes in the share ``recall`` of them. Vectors that lie in clusters need narrow windows;
vectors without any structure need wide ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridespark.llm.common import numbered, read_table, stored

ORDERINGS = 3
AXES, BITS = 6, 10
#: Queries whose true neighbours tell how wide the windows must be, and vectors that give the axes their scale.
SAMPLE_QUERIES, SAMPLE_VECTORS = 200, 4_096
RECALL = 0.97
#: Positions that a window takes in on either side at least, and positions that are compared at a time.
LEAST_WINDOW, BLOCK = 1_000, 16_384


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points on a grid of ``2**bits`` cells a side, a row for each point."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    # From the coarsest bit down, undo the turns and reflections that each quadrant adds.
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in range(n):
            inside = (x[axis] & high) != 0
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            key = key << 1 | (x[axis] >> level & 1)
    return key


class Curves:
    """Several orderings of vectors: for each, its axes and the place and width of its grid.

    The nearest by inner product are the nearest by distance once every vector has one
    more coordinate that gives all the same length; a query gets zero there.
    """

    def __init__(self, sample: np.ndarray, longest: float, orderings: int):
        self.longest = longest
        rng = np.random.default_rng(17)
        width = sample.shape[1] + 1
        axes = min(AXES, width)
        self.axes = [np.linalg.qr(rng.normal(size=(width, axes)))[0] for _ in range(orderings)]
        points = [self.points(sample, False) @ a for a in self.axes]
        low, high = (np.stack([f(p, axis=0) for p in points]) for f in (np.min, np.max))
        self.cell = np.maximum(high - low, 1e-12) * 1.5 / (1 << BITS)
        self.start = low - self.cell * (1 << BITS) / 3 * rng.random((orderings, axes))

    def points(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        vectors = vectors / self.longest
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack([vectors / np.maximum(lengths, 1e-300), np.zeros_like(lengths)])
        return np.hstack([vectors, np.sqrt(np.maximum(0, 1 - lengths**2))])

    def keys(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """A column of keys for each ordering."""
        points = self.points(vectors, query)
        cells = [np.clip((points @ a - s) // c, 0, (1 << BITS) - 1) for a, s, c in zip(self.axes, self.start, self.cell)]
        return np.stack([hilbert_keys(c, BITS) for c in cells], axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column).astype(np.float64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows that stand side by side, summed in the same order wherever they are met."""
    return np.einsum("ij,ij->i", a, b)


def best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """``(query, code, score, first)``: for each query the ``k`` vectors of greatest product, ties to the smaller first id."""
    a, b = stacked(queries.vector), stacked(vectors.vector)
    order = np.argsort(vectors["first"].to_numpy(), kind="stable")
    b, codes, first = b[order], vectors.code.to_numpy()[order], vectors["first"].to_numpy()[order]
    found = []
    for start in range(0, len(a), 256):
        part = a[start : start + 256]
        scores = part @ b.T
        least = np.partition(scores, max(0, len(b) - k), axis=1)[:, max(0, len(b) - k)]
        # Sums of another order may differ in the last digits, so near ties stay in until they are summed alike.
        row, column = np.nonzero(scores >= (least - 1e-12 * np.abs(least) - 1e-300)[:, None])
        exact = products(part[row], b[column])
        ranked = np.lexsort((column, -exact, row))
        row, column, exact = row[ranked], column[ranked], exact[ranked]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[kept], column[kept]
        found.append(pd.DataFrame({"query": queries.code.to_numpy()[start + row], "code": codes[column], "score": exact[kept], "first": first[column]}))
    return pd.concat(found)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    orderings: int = ORDERINGS,
    recall: float = RECALL,
    least_window: int = LEAST_WINDOW,
) -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: the ``k`` rows found nearest to each query row, the query itself left out.

    Nearness is the inner product in double precision; ties go to the smaller id. Null
    and zero vectors and those with null or non-finite components take no part, nor do
    vectors of another length than most have. Ids must be unique and not null. Equal
    vectors are compared once, so copies cost no more than their rows. With fewer than
    ``least_window`` vectors the result is exact.
    """
    code = F.concat(F.hex(F.xxhash64("vector")), F.lit("-"), F.hex(F.xxhash64("vector", F.lit(1))))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, `{id_col}` {id_type}, score double")
    rows = stored(rows.where(F.size("vector") == lengths.n).withColumn("code", code))
    distinct = stored(rows.groupBy("code", "vector").agg(F.min("id").alias("first"), F.max("asks").alias("asks")))

    curves = _fit(distinct, orderings)
    placed = stored(numbered(_keyed(distinct, curves), "ordering", ["key", "query", "code"]))
    window = _window(distinct, placed, k, recall, least_window)
    found = _search(placed, distinct, window, k + 1)

    # Of equal vectors the smallest ids count; one more than asked for, as one may be the query.
    by_id = Window.partitionBy("code").orderBy("id")
    copies = rows.select("code", "id").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).groupBy("code").agg(F.collect_list("id").alias("ids"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    merged = found.groupBy("query", "code").agg(F.max("score").alias("score")).join(copies, "code")
    merged = merged.select("query", "score", F.explode("ids").alias("id")).withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
    answers = merged.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("answers"))
    asked = rows.where("asks").select(F.col("code").alias("query"), F.col("id").alias("query_id")).join(answers, "query")
    others = F.slice(F.filter("answers", lambda x: x.id != F.col("query_id")), 1, k)
    return asked.select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(id_col), F.col("found.score").alias("score")
    )


def _fit(distinct: DataFrame, orderings: int) -> Curves:
    squares = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    longest = float(distinct.agg(F.max(F.sqrt(squares))).first()[0])
    sample = distinct.select("vector").orderBy("code").limit(SAMPLE_VECTORS).toPandas()
    return Curves(stacked(sample.vector), longest, orderings)


def _keyed(distinct: DataFrame, curves: Curves) -> DataFrame:
    """``(code, query, ordering, key)`` of each vector, and once more of each vector that is a query."""
    shared = distinct.sparkSession.sparkContext.broadcast(curves)

    @F.pandas_udf("array<long>")
    def keys(column: pd.Series, query: pd.Series) -> pd.Series:
        vectors, query = stacked(column), query.to_numpy(bool)
        found = np.empty((len(vectors), len(shared.value.axes)), np.int64)
        for side in (False, True):
            if (query == side).any():
                found[query == side] = shared.value.keys(vectors[query == side], side)
        return pd.Series(list(found))

    sides = F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    points = distinct.select("code", "vector", F.explode(sides).alias("query")).select("code", "query", keys("vector", "query").alias("keys"))
    return points.select("code", "query", F.posexplode("keys").alias("ordering", "key"))


def _window(distinct: DataFrame, placed: DataFrame, k: int, recall: float, least: int) -> int:
    """Positions on either side that take in the share ``recall`` of the sampled queries' true neighbours."""
    sample = distinct.where("asks").orderBy("code").limit(SAMPLE_QUERIES).select("code", "vector").toPandas()
    if sample.empty:
        return least

    def exact(parts):
        for part in parts:
            yield best(sample, part, k)

    schema = f"query string, code string, score double, first {distinct.schema['first'].dataType.simpleString()}"
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    true = distinct.select("code", "vector", "first").mapInPandas(exact, schema)
    true = true.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k).select("query", "code")
    at = placed.where("query").select(F.col("code").alias("query"), "ordering", F.col("place").alias("at"))
    gaps = true.join(placed.where("not query").select("code", "ordering", "place"), "code").join(at, ["query", "ordering"])
    gaps = gaps.groupBy("query", "code").agg(F.min(F.abs(F.col("at") - F.col("place"))).alias("gap"))
    return max(least, int(gaps.agg(F.percentile("gap", F.lit(recall))).first()[0]) + 1)


def _search(placed: DataFrame, distinct: DataFrame, window: int, k: int) -> DataFrame:
    """``(query, code, score, first)``: the ``k`` best of every block of positions that a query's window touches."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asking, answering = rows[rows["query"]], rows[~rows["query"]]
        if asking.empty or answering.empty:
            return pd.DataFrame({"query": [], "code": [], "score": [], "first": []})
        return best(asking, answering, k)

    block, last = F.floor(F.col("place") / BLOCK), F.floor((F.col("total") - 1) / BLOCK)
    touched = F.sequence(F.greatest(F.lit(0), F.floor((F.col("place") - window) / BLOCK)), F.least(last, F.floor((F.col("place") + window) / BLOCK)))
    blocks = F.explode(F.when(F.col("query"), touched).otherwise(F.array(block))).alias("block")
    rows = placed.join(distinct.select("code", "vector", "first"), "code").select("ordering", blocks, "query", "code", "vector", "first")
    schema = f"query string, code string, score double, first {distinct.schema['first'].dataType.simpleString()}"
    return rows.groupBy("ordering", "block").applyInPandas(compare, schema)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest(table, F.col("vec_id") % 20 == 0)
