"""Exact nearest neighbours among points in a few dimensions."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.sinks import save_step

# The cells of each search are so many times as wide as those of the one before.
WIDENING = 4.0
# Points further apart than this share of a cell are looked for again, so that rounding at the
# edges of cells can't hide a neighbour.
SURE = 0.999


def nearest_neighbours(points: DataFrame, name: str, group: str, axes: list[str]) -> DataFrame:
    """The nearest other point of each point in its group: name, group, nearest, distance.

    The distance is the largest difference on any axis; ties go to the lowest name. Names are
    distinct. Points alone in their group have no row.

    Space is cut into cells, and points are compared with those of their own and the adjacent
    cells only. Whatever is found within a cell's width is final, as nothing outside can be
    closer; the other points search again in wider cells. A point that still searches has
    nothing near it, so only a bounded number of them fit around any cell, and the pairs made
    grow with the points however dense some cells are. Points at the same place are one place
    with its two lowest names, so copies aren't compared with one another.
    """
    place = [group, *axes]
    places = save_step(points.groupBy(*place).agg(
        F.min(name).alias("first"), F.count(F.lit(1)).alias("n")), "places")
    crowded = points.join(places.where("n > 1").drop("n"), place)
    second = crowded.where(F.col(name) != F.col("first")).groupBy(*place).agg(
        F.min(name).alias("second"))
    other = F.when(F.col(name) == F.col("first"), F.col("second")).otherwise(F.col("first"))
    results = [crowded.join(second, place).select(
        name, group, other.alias("nearest"), F.lit(0.0).alias("distance"))]

    several = places.groupBy(group).count().where("count > 1").select(group)
    searching = save_step(places.where("n = 1").join(several, group, "left_semi"), "searching")
    width = _first_width(places, axes)
    while not searching.isEmpty():
        found = save_step(_in_adjacent_cells(searching, places, group, axes, width), "found")
        done = found.where(F.col("distance") <= SURE * width)
        results.append(done.select(F.col("first").alias(name), group, "nearest", "distance"))
        searching = save_step(searching.join(done, "first", "left_anti"), "searching")
        width *= WIDENING
    return reduce(DataFrame.union, results)


def _first_width(places: DataFrame, axes: list[str]) -> float:
    """A width at which the middle half of the places has about one in each cell."""
    quartiles = places.agg(F.count(F.lit(1)), *(F.percentile_approx(a, [0.25, 0.75]) for a in axes))
    count, *spans = quartiles.first()
    widest = max((high - low for low, high in filter(None, spans)), default=0.0)
    return max(widest / max(count, 1) ** (1 / len(axes)), 1e-6)


def _in_adjacent_cells(searching: DataFrame, places: DataFrame, group: str, axes: list[str],
                       width: float) -> DataFrame:
    """The nearest place in the cells around each searching place, if there is any."""
    cell = [F.floor(F.col(a) / width) for a in axes]
    around = F.array(*(F.struct(*((c + step).alias(f"cell_{i}") for i, (c, step) in enumerate(
        zip(cell, steps, strict=True)))) for steps in product((-1, 0, 1), repeat=len(axes))))
    probes = searching.select(group, "first", *axes, F.explode(around).alias("cell")).select(
        group, F.col("first").alias("searcher"), *(F.col(a).alias(f"_{a}") for a in axes), "cell.*")
    filled = places.select(group, "first", *axes, *(c.alias(f"cell_{i}") for i, c in enumerate(cell)))
    distance = F.greatest(*(F.abs(F.col(a) - F.col(f"_{a}")) for a in axes))
    pairs = probes.join(filled, [group, *(f"cell_{i}" for i in range(len(axes)))]).where(
        "searcher <> first")
    return pairs.groupBy("searcher", group).agg(
        F.min(F.struct(distance.alias("distance"), "first")).alias("best")).select(
        F.col("searcher").alias("first"), group, F.col("best.first").alias("nearest"), "best.distance")
