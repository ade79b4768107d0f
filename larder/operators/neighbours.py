"""Exact nearest neighbours of every row in a space of a few numbers.

Space is cut into cells that hold about equally many different points, however
densely they lie.  Each point first finds its nearest ones within its cell.  Only
where the sphere up to the last of them reaches into other cells are these searched
too, so no point is compared with more than its surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint

_CELL = 4000  # different points in a cell
_SEEN = 1_000_000  # points that the cuts are chosen from

Tree = int | tuple[int, float, "Tree", "Tree"]  # a cell, or axis, cut, what lies below it and the rest


def cut_space(points: np.ndarray, most: int, least: int) -> tuple[Tree, int]:
    """Cuts that leave at most ``most`` of ``points`` in a cell, where ``least`` can stay on both sides, and the number of cells."""
    cells = 0

    def cut(inside: np.ndarray) -> Tree:
        nonlocal cells
        if len(inside) > most:
            for axis in np.argsort(inside.min(0) - inside.max(0)):
                x = np.sort(inside[:, axis])
                steps = np.flatnonzero(np.diff(x)) + 1
                steps = steps[(steps >= least) & (steps <= len(x) - least)]
                if len(steps):
                    at = x[steps[np.abs(steps - len(x) // 2).argmin()]]
                    below = inside[:, axis] < at
                    return int(axis), float(at), cut(inside[below]), cut(inside[~below])
        cells += 1
        return cells - 1

    return cut(points), cells


def cells_within(tree: Tree, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each cell the points that come closer to it than their ``reach``, or lie in it."""
    open_ = [(tree, np.arange(len(points)))]
    while open_:
        node, at = open_.pop()
        if isinstance(node, int):
            yield node, at
            continue
        axis, cut, below, above = node
        x, r = points[at, axis], reach[at]
        for side, part in ((below, at[(x < cut) | (x - r < cut)]), (above, at[(x >= cut) | (x + r > cut)])):
            if len(part):
                open_.append((side, part))


def _nearest(asking: np.ndarray, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each asking point the places of the ``count`` nearest points, nearest first, and their distances."""
    places, distances = [], []
    for block in np.array_split(asking, 1 + len(asking) * len(points) // 4_000_000):
        d = np.sqrt(sum((block[:, None, i] - points[None, :, i]) ** 2 for i in range(points.shape[1])))
        near = np.argpartition(d, count - 1, 1)[:, :count] if count < len(points) else np.tile(np.arange(len(points)), (len(block), 1))
        d = np.take_along_axis(d, near, 1)
        order = d.argsort(1, kind="stable")
        places.append(np.take_along_axis(near, order, 1))
        distances.append(np.take_along_axis(d, order, 1))
    return np.concatenate(places), np.concatenate(distances)


def nearest_rows(rows: DataFrame, key: str, axes: list[str], k: int, cell: int = _CELL) -> DataFrame:
    """``key``, ``rank`` (1 to k), ``neighbour`` and ``distance`` for the ``k`` nearest other rows of each row.

    ``key`` is unique and whole, the ``axes`` are finite numbers.  With fewer than ``k`` others, all are listed.
    Rows at the same point are searched for once, so any number of them may share it; of rows at equal distance,
    any may come first.
    """
    spark = rows.sparkSession
    rows = checkpoint(rows.select(F.col(key).cast("long").alias("key"), *[(F.col(a).cast("double") + 0.0).alias(f"x{i}") for i, a in enumerate(axes)]))
    xs = [f"x{i}" for i in range(len(axes))]
    # k + 1 rows stand for all at a point: enough for each of them to leave itself out.
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy(*xs).orderBy("key"))).where(F.col("n") <= k + 1)
    points = checkpoint(first.groupBy(*xs).agg(F.min("key").alias("point"), F.sort_array(F.collect_list("key")).alias("keys")))

    total = points.count()
    some = points.where(F.pmod(F.xxhash64("point"), F.lit(max(1, total * 2 // _SEEN))) == 0).select(*xs).limit(_SEEN).toPandas()
    tree, cells = cut_space(some.to_numpy(), max(2 * (k + 1), cell * len(some) // max(total, 1)), k + 1)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            home = np.zeros(len(batch), np.int64)
            for c, at in cells_within(shared.value, batch[xs].to_numpy(), np.zeros(len(batch))):
                home[at] = c
            yield batch.assign(cell=home)

    def found(asking: pd.DataFrame, cell: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        """Keys and distances of the nearest rows in a cell, and the distance of its (k + 1)th nearest point."""
        places, distances = _nearest(asking[xs].to_numpy(), cell[xs].to_numpy(), min(k + 1, len(cell)))
        keys = cell["keys"].tolist()
        near = [np.concatenate([keys[i] for i in p])[: k + 1] for p in places]
        far = [np.repeat(d, [len(keys[i]) for i in p])[: k + 1] for p, d in zip(places, distances)]
        out = pd.DataFrame({"point": asking["point"].to_numpy(), "near": near, "far": far})
        return out, distances[:, -1] if len(cell) > k else np.full(len(asking), np.inf)

    coordinates = ", ".join(f"{x} double" for x in xs)
    placed = checkpoint(points.mapInPandas(place, f"{coordinates}, point long, keys array<long>, cell long"))

    def search_home(cell: pd.DataFrame) -> pd.DataFrame:
        out, reach = found(cell, cell)
        # A point with more than k rows has its neighbours at distance 0.
        reach = np.where(cell["keys"].str.len() > k, 0.0, reach)
        return out.assign(reach=reach, cell=cell["cell"].to_numpy(), **{x: cell[x].to_numpy() for x in xs})

    home = checkpoint(placed.groupBy("cell").applyInPandas(
        search_home, f"point long, near array<long>, far array<double>, reach double, cell long, {coordinates}"))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["cell"].to_numpy()
            for c, at in cells_within(shared.value, batch[xs].to_numpy(), batch["reach"].to_numpy()):
                yield batch.iloc[at[own[at] != c]].assign(cell=c)

    visits = home.where("reach > 0").select("point", "reach", "cell", *xs).mapInPandas(visit, f"point long, reach double, cell long, {coordinates}")

    def search_visited(asking: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        return found(asking, cell)[0] if len(asking) and len(cell) else pd.DataFrame({"point": [], "near": [], "far": []})

    away = visits.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(search_visited, "point long, near array<long>, far array<double>")
    every = home.select("point", "near", "far").unionByName(away) if cells > 1 else home.select("point", "near", "far")
    nearest = every.groupBy("point").agg(F.slice(F.sort_array(F.flatten(F.collect_list(F.arrays_zip("far", "near")))), 1, k + 1).alias("found"))
    # Rows of one point get its list without themselves.
    lists = checkpoint(points.select("point", *xs).join(nearest, "point").drop("point"))
    others = F.slice(F.filter("found", lambda x: x["near"] != F.col("key")), 1, k)
    return rows.join(lists, xs).select("key", F.posexplode(others).alias("rank", "other")).select(
        F.col("key").alias(key), (F.col("rank") + 1).alias("rank"), F.col("other.near").alias("neighbour"), F.col("other.far").alias("distance"))
