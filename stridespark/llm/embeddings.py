"""Near-duplicate embeddings: exact cosine links within a label, by tiled comparison.

Equal vectors of a label are collapsed first. Coordinates are turned to principal
axes, so most of a product comes from the leading ones. Cuts across them
deal the vectors into tiles of neighbours. Two tiles of a label are compared in a
task of their own unless they lie too far apart to hold a link. Within a task, the
product of the trailing coordinates is bounded by their norms, and a pair is given
up as soon as it can't reach the threshold any more.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.llm.common import read_table, stored
from stridespark.llm.components import connected_components, spanning_links

#: Vectors that principal axes and cuts are taken from. Any axes and cuts give the same links.
SAMPLE = 4_096
#: Most cuts between all vectors and a tile, so that a part still holds some of the sample.
DEPTH = 9
TILE = 1_024
#: Pairs whose coordinates are gathered at a time.
PAIRS = 50_000
ROUNDING = 1e-9
#: The same for angles, which lose half the digits near zero.
ANGLE_ROUNDING = 1e-6


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Space(NamedTuple):
    """Principal axes of the vectors of one length, and a binary tree of cuts across them.

    Parts are numbered from 1, which holds everything; part n is cut into 2n and 2n + 1.
    """

    axes: np.ndarray
    #: The principal coordinate that each part is cut across, and where.
    across: np.ndarray
    cuts: np.ndarray
    #: A unit vector, in principal coordinates, amid each part.
    centres: np.ndarray

    def parts(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last part each unit vector falls into, and its angles to the centres of all parts on the way."""
        turned = units @ self.axes
        part, angles = np.ones(len(turned), np.int64), []
        while True:
            angles.append(np.arccos(np.clip(np.einsum("ij,ij->i", turned, self.centres[part]), -1, 1)))
            if 2 ** len(angles) >= len(self.centres):
                return part, np.column_stack(angles)
            part = 2 * part + (turned[np.arange(len(turned)), self.across[part]] > self.cuts[part])


def fit_space(units: np.ndarray, depth: int) -> Space:
    """Cut the unit vectors ``depth`` times, each time in the widest gap that leaves a quarter or more on either side."""
    axes = np.linalg.eigh(units.T @ units)[1][:, ::-1]
    across, cuts = np.zeros(2**depth, np.int64), np.zeros(2**depth)
    centres = np.zeros((2 ** (depth + 1), units.shape[1]))
    centres[:, 0] = 1
    members = {1: units @ axes}
    for part in range(1, len(centres)):
        rows = members.pop(part)
        middle = rows.sum(axis=0)
        if middle.any():
            centres[part] = middle / np.linalg.norm(middle)
        if part < len(cuts):
            if len(rows) > 1:
                values, spare = np.sort(rows, axis=0), len(rows) // 4
                gaps = np.diff(values[spare : len(rows) - spare], axis=0)
                below, across[part] = np.unravel_index(gaps.argmax(), gaps.shape)
                cuts[part] = values[spare + below, across[part]]
            above = rows[:, across[part]] > cuts[part]
            members[2 * part], members[2 * part + 1] = rows[~above], rows[above]
    return Space(axes, across, cuts, centres)


def fit_spaces(distinct: DataFrame, depth: int, sample: int = SAMPLE) -> dict[int, Space]:
    """A space for each vector length in a sample."""
    rows = distinct.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    return {int(length): fit_space(unit_rows(group.vector), depth) for length, group in rows.groupby(rows.vector.map(len))}


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with a cosine of ``threshold`` or more."""
    turned = [x if axes is None else x @ axes for x in (a, b)]
    width = a.shape[1]
    cuts = sorted({max(1, width // 8), max(1, width // 4), max(1, width // 2), width})
    rest = [np.sqrt(np.maximum(0, 1 - np.cumsum(x**2, axis=1))) for x in turned]
    need = threshold - ROUNDING
    dots, done = np.zeros((len(a), len(b))), 0
    pairs = None
    for cut in cuts:
        if pairs is None:
            dots += turned[0][:, done:cut] @ turned[1][:, done:cut].T
            alive = dots + np.outer(rest[0][:, cut - 1], rest[1][:, cut - 1]) >= need
            if alive.sum() * 8 <= alive.size:
                pairs = np.nonzero(alive)
                dots = dots[pairs]
        else:
            i, j = pairs
            for start in range(0, len(i), PAIRS):
                part = slice(start, start + PAIRS)
                dots[part] += np.einsum("ij,ij->i", turned[0][i[part], done:cut], turned[1][j[part], done:cut])
            alive = dots + rest[0][i, cut - 1] * rest[1][j, cut - 1] >= need
            pairs, dots = (i[alive], j[alive]), dots[alive]
        done = cut
        if pairs is not None and not len(pairs[0]):
            return pairs
    i, j = np.nonzero(alive) if pairs is None else pairs
    exact = [np.einsum("ij,ij->i", a[i[s : s + PAIRS]], b[j[s : s + PAIRS]]) >= threshold for s in range(0, len(i), PAIRS)]
    sure = np.concatenate(exact) if exact else np.zeros(0, bool)
    return i[sure], j[sure]


def near_parts(space: Space, radius: np.ndarray, threshold: float) -> list[tuple[int, list[int]]]:
    """For each part, those of the same depth that may hold a vector linked with one of its own.

    ``radius`` is the greatest angle between a part's centre and its vectors, negative for parts without any.
    """
    found, reach, first = [], math.acos(max(-1.0, min(1.0, threshold))) + ANGLE_ROUNDING, 1
    while first < len(space.centres):
        level = slice(first, 2 * first)
        apart = np.arccos(np.clip(space.centres[level] @ space.centres[level].T, -1, 1))
        near = apart <= radius[level, None] + radius[None, level] + reach
        held = radius[level] >= 0
        near = (near | np.eye(first, dtype=bool)) & held & held[:, None]
        found += [(first + n, (first + np.nonzero(row)[0]).tolist()) for n, row in enumerate(near) if row.any()]
        first *= 2
    return found


def tile_pairs(distinct: DataFrame, threshold: float, tile: int, spaces: dict[int, Space], depth: int) -> DataFrame:
    """Distinct vectors beside every pair of tiles, ``first`` and ``second``, that they are compared in.

    ``own`` is the vector's tile. A label is cut as often as its size asks for. Parts
    that still hold over one and a half tiles are dealt into several by id. Pairs of tiles
    whose parts lie too far apart for a link are left out.
    """
    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast(spaces)

    @F.pandas_udf("leaf long, angles array<double>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        # Vectors of a length that the sample lacks all stay in the first part.
        leaf, angles = np.full(len(vectors), 2**depth), np.zeros((len(vectors), depth + 1))
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            if int(length) in shared.value:
                rows = np.nonzero(lengths == length)[0]
                leaf[rows], angles[rows] = shared.value[int(length)].parts(unit_rows(vectors.iloc[rows]))
        return pd.DataFrame({"leaf": leaf, "angles": list(angles)})

    sized = distinct.withColumn("width", F.size("vector")).withColumn("place", place("vector")).select("*", "place.leaf")
    places = stored(sized.select("label", "width", "place.*"))
    on_way = places.where(F.col("width").isin(list(spaces))).select("width", "leaf", F.posexplode("angles").alias("cut", "angle"))
    widest = on_way.groupBy("width", F.expr(f"shiftright(leaf, {depth} - cut)").alias("part")).agg(F.max("angle").alias("angle")).toPandas()
    near = []
    for width, space in spaces.items():
        radius, own = np.full(len(space.centres), -1.0), widest[widest.width == width]
        radius[own.part] = own.angle
        near += [(width, part, others) for part, others in near_parts(space, radius, threshold)]
    near = spark.createDataFrame(near, "width int, part long, others array<long>")

    cuts = F.greatest(F.lit(0), F.least(F.lit(depth), F.floor(F.log2(F.col("count") / tile)))).cast("int")
    labels = places.groupBy("label", "width").count().where("count > 1").select("label", "width", (depth - cuts).alias("spared"))
    part = F.expr("shiftright(leaf, spared)").alias("part")
    counts = places.join(labels, ["label", "width"]).groupBy("label", "width", part).count()
    pieces = counts.select("label", "width", "part", F.greatest(F.lit(1), F.round(F.col("count") / tile)).cast("long").alias("pieces"))
    others = pieces.join(near, ["width", "part"], "left").withColumn("other", F.explode(F.coalesce("others", F.array("part"))))
    there = pieces.select("label", "width", F.col("part").alias("other"), F.col("pieces").alias("there"))
    targets = others.join(there, ["label", "width", "other"]).groupBy("label", "width", "part", "pieces")
    targets = targets.agg(F.collect_list(F.struct("other", "there")).alias("targets"))

    vectors = sized.join(labels, ["label", "width"]).select("label", "width", "id", "copies", "vector", part)
    own = F.expr("shiftleft(part, 32) + pmod(xxhash64(id), pieces)")
    met = F.expr("flatten(transform(targets, t -> transform(sequence(0, t.there - 1), n -> shiftleft(t.other, 32) + n)))")
    beside = vectors.join(targets, ["label", "width", "part"]).select("label", "width", "id", "copies", "vector", own.alias("own"), F.explode(met).alias("met"))
    return beside.withColumn("first", F.least("own", "met")).withColumn("second", F.greatest("own", "met")).drop("met")


def embedding_links(distinct: DataFrame, threshold: float, tile: int = TILE) -> DataFrame:
    """``(id, other, n)`` for distinct vectors ``(label, vector, id, copies)``.

    Rows with ``n`` above 0 add up to the vectors an id is linked with; rows with
    an ``other`` are links that connect the same ids as all links do.
    """
    most = distinct.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 1
    depth = min(DEPTH, max(0, math.floor(math.log2(most / tile))))
    spaces = fit_spaces(distinct, depth)
    shared = distinct.sparkSession.sparkContext.broadcast({length: space.axes for length, space in spaces.items()})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows["first"][0], rows.second[0]
        a = rows[rows.own == first]
        b = rows[rows.own == second]
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "other": [], "n": []})
        units = unit_rows(a.vector)
        others = units if first == second else unit_rows(b.vector)
        i, j = close_pairs(units, others, shared.value.get(units.shape[1]), threshold)
        a_ids, b_ids, a_copies, b_copies = a.id.to_numpy(), b.id.to_numpy(), a.copies.to_numpy(), b.copies.to_numpy()
        apart = a_ids[i] != b_ids[j]
        i, j = i[apart], j[apart]
        counts = [(a_ids, np.bincount(i, b_copies[j], len(a)))]
        if first != second:
            counts.append((b_ids, np.bincount(j, a_copies[i], len(b))))
        ids, places = np.unique(np.concatenate([a_ids[i], b_ids[j]]), return_inverse=True)
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[places[: len(i)], places[len(i) :]] = linked[places[len(i) :], places[: len(i)]] = True
        tree = spanning_links(len(ids), lambda node, left: linked[node, left])
        found = pd.DataFrame({"id": np.concatenate([x for x, _ in counts]), "n": np.concatenate([n for _, n in counts]).astype(np.int64)})
        links = pd.DataFrame({"id": [ids[x] for x, _ in tree], "other": [ids[y] for _, y in tree], "n": 0})
        return pd.concat([found[found.n > 0].assign(other=None), links])[["id", "other", "n"]].astype({"other": "object"})

    id_type = distinct.schema["id"].dataType.simpleString()
    dealt = tile_pairs(distinct, threshold, tile, spaces, depth)
    return dealt.groupBy("label", "width", "first", "second").applyInPandas(compare, f"id {id_type}, other {id_type}, n long")


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(<id_col>, n_links, component_id, kept)``, one row for each vector.

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``. Vectors without a label, and those that are null, empty, zero or
    hold null or non-finite components, link with nothing. Vectors of different
    lengths never link. Ids must be unique.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & _usable(F.col("vector")))
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).withColumnRenamed("first", "id"))
    found = stored(embedding_links(distinct, threshold))
    degree = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("other is not null").select("id", "other"))
    named = distinct.join(degree, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    joined = rows.join(named, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))
