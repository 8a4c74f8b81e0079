"""Questions about the places around a point: how many lie within reach, and which form a town.

Places are counted in square cells whose size follows their density: a cell with too many places is cut
into four, again and again. A search counts cells that lie wholly within reach and looks at single places
only where the border of its circle runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import components
from strata.session import materialize

SITES_PER_CELL = 256
DEEPEST = 16


def sites(places: DataFrame) -> DataFrame:
    """``(easting, northing, places)``: the points with a place and how many places stand there.

    Rows with the same ``place_id`` are one place; places without coordinates are left out.
    """
    located = places.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    return (located.dropDuplicates(["place_id"]).groupBy("easting", "northing").agg(F.count(F.lit(1)).alias("places")))


def cell(column: str, side: float) -> Column:
    return F.floor(F.col(column) / side)


def density_cells(points: DataFrame, side: float, most: int = SITES_PER_CELL) -> list[tuple[DataFrame, DataFrame]]:
    """Cells of half the size from level to level: per level ``cells(x, y, places, crowded)`` and its ``filed`` sites.

    A cell with more than ``most`` sites is crowded: its sites go on to the next level. The others file theirs,
    as ``(x, y, easting, northing, places)``. Only points less than ``side / 2 ** DEEPEST`` apart can crowd
    the last level.
    """
    levels: list[tuple[DataFrame, DataFrame]] = []
    while True:
        at = side / 2 ** len(levels)
        placed = points.select(cell("easting", at).alias("x"), cell("northing", at).alias("y"), *points.columns)
        crowded = (F.count(F.lit(1)) > most) & F.lit(len(levels) < DEEPEST)
        cells = materialize(placed.groupBy("x", "y").agg(F.sum("places").alias("places"), crowded.alias("crowded")))
        full = cells.where("crowded").select("x", "y")
        levels.append((cells, placed.join(full, ["x", "y"], "left_anti")))
        if full.isEmpty():
            return levels
        points = placed.join(full, ["x", "y"], "left_semi").select(points.columns)


def rounded_distance(east: Column, north: Column) -> Column:
    """A distance in metres to three decimals."""
    return F.round(F.sqrt(east * east + north * north), 3)


def places_within(queries: DataFrame, places: DataFrame, reach: float = 5_000.0, most: int = SITES_PER_CELL) -> DataFrame:
    """``(query_id, places)``: how many places lie at most ``reach`` metres from each query point.

    Distances are rounded to three decimals. Queries without a place near, or without coordinates, have 0.
    """
    side = reach / 2
    around = {axis: F.sequence(F.floor((F.col(c) - reach - 1) / side), F.floor((F.col(c) + reach + 1) / side))
              for axis, c in (("x", "easting"), ("y", "northing"))}
    asked = queries.select("query_id", F.col("easting").cast("double").alias("east"), F.col("northing").cast("double").alias("north"))
    open_cells = (queries.select("query_id", F.col("easting").cast("double").alias("east"), F.col("northing").cast("double").alias("north"),
                                 F.explode(around["x"]).alias("x"), around["y"].alias("y"))
                  .withColumn("y", F.explode("y")))
    found = []
    for level, (cells, filed) in enumerate(density_cells(sites(places), side, most)):
        at = side / 2 ** level
        gaps, spans = [], []
        for point, axis in (("east", "x"), ("north", "y")):
            low, high = F.col(axis) * at - F.col(point), (F.col(axis) + 1) * at - F.col(point)
            gaps.append(F.greatest(low, -high, F.lit(0.0)))
            spans.append(F.greatest(F.abs(low), F.abs(high)))
        met = materialize(open_cells.join(cells, ["x", "y"]).withColumn("whole", rounded_distance(*spans) <= reach)
                          .where(rounded_distance(*gaps) <= reach))
        found.append(met.where("whole").select("query_id", "places"))
        border = met.where("NOT whole AND NOT crowded").select("query_id", "east", "north", "x", "y")
        near = rounded_distance(F.col("easting") - F.col("east"), F.col("northing") - F.col("north")) <= reach
        found.append(border.join(filed, ["x", "y"]).where(near).select("query_id", "places"))
        quarters = F.array(*[F.struct((F.col("x") * 2 + i).alias("x"), (F.col("y") * 2 + j).alias("y")) for i in (0, 1) for j in (0, 1)])
        open_cells = met.where("NOT whole AND crowded").select("query_id", "east", "north", F.inline(quarters))
    counted = found[0]
    for part in found[1:]:
        counted = counted.union(part)
    totals = counted.groupBy("query_id").agg(F.sum("places").alias("places"))
    return asked.select("query_id").join(totals, "query_id", "left").select("query_id", F.coalesce("places", F.lit(0)).cast("long").alias("places"))


def cell_links(points: DataFrame, side: float, reach: float) -> DataFrame:
    """``(a, b)``: cells ``struct<x, y>`` in which two sites lie at most ``reach`` apart.

    Between cells in different columns only the westernmost and easternmost site of each line count, as any
    other has one of them nearer to the other cell; between cells of one column only the ends of each file.
    So a cell never brings more sites than its edges are long in metres, when coordinates are whole metres.
    """
    placed = points.select(F.struct(cell("easting", side).alias("x"), cell("northing", side).alias("y")).alias("cell"), "easting", "northing")
    steps = range(-int(reach / side) - 1, int(reach / side) + 2)
    links = None
    for line, across, columns in (("northing", "easting", [d for d in steps if d > 0]), ("easting", "northing", [0])):
        ends = materialize(placed.groupBy("cell", line).agg(F.min(across).alias("low"), F.max(across).alias("high")))
        offsets = [(i, j) for i in columns for j in steps if (i or j > 0)
                   and max(abs(i) - 1, 0) ** 2 + max(abs(j) - 1, 0) ** 2 <= (reach / side) ** 2 + 1e-6]
        first = ends.select(F.col("cell").alias("a"), F.col(line).alias("a_line"), F.col("high").alias("a_end"), F.explode(F.array(
            *[F.struct((F.col("cell.x") + i).alias("x"), (F.col("cell.y") + j).alias("y")) for i, j in offsets])).alias("b"))
        second = ends.select(F.col("cell").alias("b"), F.col(line).alias("b_line"), F.col("low").alias("b_end"))
        near = rounded_distance(F.col("a_line") - F.col("b_line"), F.col("a_end") - F.col("b_end")) <= reach
        pairs = first.join(second, "b").where(near).select("a", "b").distinct()
        links = pairs if links is None else links.union(pairs)
    return links


def towns(places: DataFrame, reach: float = 1_000.0) -> DataFrame:
    """``(place_id, town, places)``: places joined by chains of places at most ``reach`` metres apart.

    ``town`` is the smallest ``place_id`` of the town and ``places`` their number. All places in a cell with a
    diagonal of ``reach`` belong together, so only cells are linked, however many places share one.
    """
    side = reach / 2 ** 0.5
    located = places.where(F.col("easting").isNotNull() & F.col("northing").isNotNull()).select(
        "place_id", F.col("easting").cast("double").alias("easting"), F.col("northing").cast("double").alias("northing"))
    filed = materialize(located.dropDuplicates(["place_id"]).withColumn(
        "cell", F.struct(cell("easting", side).alias("x"), cell("northing", side).alias("y"))))
    joined = components(cell_links(filed, side, reach)).withColumnRenamed("node", "cell")
    cells = filed.groupBy("cell").agg(F.min("place_id").alias("first"), F.count(F.lit(1)).alias("places"))
    placed = materialize(cells.join(joined, "cell", "left").withColumn("component", F.coalesce("component", "cell")))
    whole = placed.groupBy("component").agg(F.min("first").alias("town"), F.sum("places").alias("places"))
    return (filed.join(placed.select("cell", "component").join(whole, "component"), "cell")
            .select("place_id", "town", "places"))
