"""Nearest neighbours on a sphere, as a distributed join.

The sphere is cut into tiles that hold about equally many sites, so crowded
places get small tiles.  Every point first searches its own tile.  The distance
of its last find then tells which other tiles could hold a nearer site, and only
those are searched too: the result is exact, and no two tables are crossed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import fact_join
from tablewright.session import work_dir
from tablewright.sources.cache import save_table

EARTH_KM = 6371.0

#: Sites that a tile is meant to hold, and the most tiles; beyond them tiles hold more.
TILE_SITES = 2048
MAX_TILES = 1 << 16
#: Sites of each tile in the sample that places the cuts.
SAMPLED_SITES = 32
#: Distances that agree to so many decimals of a kilometre are equal.
SAME_KM = 9
#: Points that search a tile in one task, and distances worked out at once.
TASK_POINTS = 50_000
BLOCK = 1 << 22


def on_sphere(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Unit vectors of places given in degrees; they know neither poles nor a date line."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.column_stack((np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)))


class Tiles:
    """A tree of cuts across the widest extent of the sites it was made from."""

    def __init__(self, sites: np.ndarray, leaves: int, least: int) -> None:
        """Cut until about ``leaves`` tiles are left, each with ``least`` of ``sites`` at least."""
        self.count, nodes = 0, []
        size = max(least, len(sites) // leaves)
        todo = [(sites, None)]
        while todo:
            part, parent = todo.pop()
            if parent is not None:
                nodes[parent[0]][parent[1]] = len(nodes)
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            low = part[:, axis] <= cut
            if len(part) < 2 * size or min(low.sum(), (~low).sum()) < least:
                nodes.append([-1, 0.0, self.count, self.count])
                self.count += 1
            else:
                todo += [(part[~low], (len(nodes), 3)), (part[low], (len(nodes), 2))]
                nodes.append([axis, cut, 0, 0])
        self.axis, self.low, self.high = (np.array([x[i] for x in nodes], np.int64) for i in (0, 2, 3))
        self.cut = np.array([x[1] for x in nodes])

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (point, tile) where the tile may hold something within the point's radius.

        With a radius of 0 that is one tile for each point.
        """
        point, node, found = np.arange(len(points)), np.zeros(len(points), np.int64), []
        while len(point):
            done = self.axis[node] < 0
            found.append((point[done], self.low[node[done]]))
            point, node = point[~done], node[~done]
            place, reach = points[point, self.axis[node]] - self.cut[node], radius[point]
            low, high = place <= reach, place > -reach
            point, node = np.concatenate((point[low], point[high])), np.concatenate((self.low[node[low]], self.high[node[high]]))
        return tuple(np.concatenate(x) for x in zip(*found))


def distance_km(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray, unit: float) -> np.ndarray:
    """Great-circle distances; places are in degrees times ``unit``, whose differences are exact."""
    high = np.sin(np.radians((lat_a - lat_b) / unit) / 2) ** 2
    wide = np.sin(np.radians((lon_a - lon_b) / unit) / 2) ** 2
    share = high + np.cos(np.radians(lat_a / unit)) * np.cos(np.radians(lat_b / unit)) * wide
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(share, 1.0)))


def nearest_in_tile(points: pd.DataFrame, sites: pd.DataFrame, k: int, unit: float) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of ``sites`` for each point, nearest first, smaller ids first among equals."""
    here, there = (on_sphere(x["lat"].to_numpy() / unit, x["lon"].to_numpy() / unit) for x in (points, sites))
    centre = there.mean(axis=0)
    here, there = here - centre, there - centre
    norms = (there**2).sum(axis=1)
    step = max(1, BLOCK // max(len(sites), 1))
    for first in range(0, len(points), step):
        block = here[first : first + step]
        own = (block**2).sum(axis=1)
        squares = own[:, None] + norms - 2 * block @ there.T
        limit = np.partition(squares, min(k, len(sites)) - 1, axis=1)[:, min(k, len(sites)) - 1]
        # Rounding may change the order of near equals: all of them are measured exactly.
        slack = 1e-14 * (own + norms.max()) + 1e-6 * np.abs(limit)
        point, site = np.nonzero(squares <= (limit + slack)[:, None])
        a, b = points.iloc[first + point], sites.iloc[site]
        found = pd.DataFrame({
            "lat": a["lat"].to_numpy(), "lon": a["lon"].to_numpy(), "site": b["site"].to_numpy(), "value": b["value"].to_numpy(),
            "distance_km": distance_km(*(x[c].to_numpy() for x in (a, b) for c in ("lat", "lon")), unit)})
        order = np.lexsort((found["site"], found["distance_km"].round(SAME_KM), point))
        found, point = found.iloc[order], point[order]
        rank = np.arange(len(point)) - np.searchsorted(point, point)
        yield found[rank < k]


def search_tiles(visits: DataFrame, sites: DataFrame, k: int, unit: float) -> DataFrame:
    """Let every row (tile, lat, lon) of ``visits`` search the sites of its tile.

    A tile with very many visits is searched in several tasks, each with the tile's sites.
    """
    parts = visits.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TASK_POINTS).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # a row for each tile, of which there are few
    part = F.pmod(F.xxhash64("lat", "lon"), F.col("parts")).cast("int").alias("part")
    spread = visits.join(parts, "tile").select("tile", part, "lat", "lon")
    copies = sites.join(parts, "tile").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).drop("parts")

    def search(points: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = [*nearest_in_tile(points, near, k, unit)] if len(points) and len(near) else []
        return pd.concat(found) if found else pd.DataFrame(columns=["lat", "lon", "site", "value", "distance_km"])

    kind = sites.schema["site"].dataType.simpleString()
    return spread.groupBy("tile", "part").cogroup(copies.groupBy("tile", "part")).applyInPandas(
        search, f"lat double, lon double, site {kind}, value double, distance_km double")


def nearest_sites(homes: DataFrame, sites: DataFrame, key: str, value: str, k: int, unit: float = 1.0) -> DataFrame:
    """For every home its ``k`` nearest sites: ``rank``, ``site``, ``site_value`` and ``distance_km``.

    Both tables hold ``key``, ``latitude`` and ``longitude`` in degrees times ``unit``, all present, and
    ``value``; a key occurs once in a table.  A site with the home's own key is left out.  Equal distances are
    ranked by smaller key.  With fewer sites there are fewer rows; a home without any has none.
    """
    spark = homes.sparkSession
    lat, lon = (F.col(c).cast("double") + F.lit(0.0) for c in ("latitude", "longitude"))
    # Of sites on one point nobody needs more than k besides the own: those with the smallest keys.
    on_point = Window.partitionBy("lat", "lon").orderBy("site")
    few = sites.select(lat.alias("lat"), lon.alias("lon"), F.col(key).alias("site"), F.col(value).cast("double").alias("value"))
    few = save_table(few.withColumn("n", F.row_number().over(on_point)).where(F.col("n") <= k + 1),
                     work_dir(spark, "neighbours/sites", fresh=True))
    places = few.where("n = 1")
    n = places.count()
    leaves = min(MAX_TILES, math.ceil(n / TILE_SITES)) or 1
    share = min(1.0, leaves * SAMPLED_SITES / max(n, 1))
    sample = places.where(F.pmod(F.xxhash64("lat", "lon"), F.lit(1 << 30)) < int(share * (1 << 30))).select("lat", "lon").toPandas()
    tiles = spark.sparkContext.broadcast(
        Tiles(on_sphere(sample["lat"].to_numpy() / unit, sample["lon"].to_numpy() / unit), leaves, k + 1))

    @F.pandas_udf("array<int>")
    def tiles_within(lat: pd.Series, lon: pd.Series, km: pd.Series) -> pd.Series:
        # The straight line through the sphere, a little longer against rounding.
        line = np.where(km > 0, 2 * np.sin(np.minimum(km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9) + 1e-12, 0.0)
        point, tile = tiles.value.within(on_sphere(lat.to_numpy() / unit, lon.to_numpy() / unit), line)
        order = np.argsort(point, kind="stable")
        return pd.Series(np.split(tile[order], np.searchsorted(point[order], np.arange(1, len(lat)))))

    own = tiles_within("lat", "lon", F.lit(0.0))[0].alias("tile")
    tiled = save_table(few.select("*", own), work_dir(spark, "neighbours/tiled", fresh=True)).drop("n")
    points = homes.select(lat.alias("lat"), lon.alias("lon")).distinct()
    first = save_table(search_tiles(points.select("lat", "lon", own), tiled, k + 1, unit), work_dir(spark, "neighbours/own", fresh=True))
    reach = first.groupBy("lat", "lon").agg(F.max("distance_km").alias("km"))
    others = reach.select("lat", "lon", own.alias("own"), F.explode(tiles_within("lat", "lon", F.greatest("km", F.lit(1e-9)))).alias("tile"))
    found = first.unionByName(search_tiles(others.where("tile != own").drop("own"), tiled, k + 1, unit))

    # Each point was answered by few tiles, with k + 1 sites from each.
    order = F.round("distance_km", SAME_KM).alias("order")
    near = F.slice(F.sort_array(F.collect_list(F.struct(order, "site", "distance_km", "value"))), 1, k + 1).alias("near")
    answers = found.groupBy(F.struct("lat", "lon").alias("point")).agg(near)
    asked = homes.withColumn("point", F.struct(lat.alias("lat"), lon.alias("lon")))
    others_only = F.slice(F.filter("near", lambda x: x["site"] != F.col(key)), 1, k)
    ranked = fact_join(asked, answers, "point").select(*homes.columns, F.posexplode(others_only).alias("place", "found"))
    return ranked.select(*homes.columns, (F.col("place") + 1).alias("rank"), F.col("found.site").alias("site"),
                         F.col("found.value").alias("site_value"), F.col("found.distance_km").alias("distance_km"))
