"""Groups of rows that have to be compared among themselves, cut into cells of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.support import salted_join


def pair_cells(rows: DataFrame, key: str, member: str, payload: list[str], tile_rows: int) -> DataFrame:
    """(key, a, b, tile, <payload>): each column of the payload as an array over the rows of one cell.

    A group of up to ``tile_rows`` rows is one cell with a = b = 0. A larger
    group is cut into tiles by the hash of ``member``, and each pair of tiles
    (a <= b) becomes a cell of its own, so any two rows of a group meet in
    exactly one cell if they lie in different tiles, and in cell (a, a)
    otherwise. ``tile`` tells which of the two tiles each row is from. Groups
    of one row are left out.
    """
    hot = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > tile_rows)
    hot = hot.select(key, F.ceil(F.col("_n") / tile_rows).cast("int").alias("_tiles"))
    tiles = F.coalesce("_tiles", F.lit(1))
    placed = (
        salted_join(rows, hot, [key], member)
        .withColumn("_tile", F.pmod(F.xxhash64(F.lit(7), member), tiles).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumn("a", F.least("_tile", "_other"))
        .withColumn("b", F.greatest("_tile", "_other"))
    )
    cells = placed.groupBy(key, "a", "b").agg(F.collect_list(F.struct(F.col("_tile").alias("tile"), *payload)).alias("_rows"))
    return cells.where(F.size("_rows") > 1).select(key, "a", "b", *[F.col(f"_rows.{c}").alias(c) for c in ["tile", *payload]])


def cross_cells(rows: DataFrame, key: str, member: str, payload: list[str], tile_rows: int) -> DataFrame:
    """(key, right, <payload>): cells in which each left row of a group meets each right row once.

    The boolean column ``right`` tells the side. Where a group has more than
    ``tile_rows`` rows on a side, that side is cut into tiles, and each pair
    of tiles is a cell. Groups without rows on both sides are left out.
    """
    side = F.count_if("right"), F.count_if(~F.col("right"))
    hot = rows.groupBy(key).agg(side[0].alias("_r"), side[1].alias("_l")).where(F.greatest("_r", "_l") > tile_rows)
    hot = hot.select(key, *[F.greatest(F.lit(1), F.ceil(F.col(c) / tile_rows)).cast("int").alias(c) for c in ("_r", "_l")])
    right, left = F.coalesce("_r", F.lit(1)), F.coalesce("_l", F.lit(1))
    tile = F.pmod(F.xxhash64(F.lit(7), member), F.when(F.col("right"), right).otherwise(left)).cast("int")
    placed = (
        salted_join(rows, hot, [key], member)
        .withColumn("_tile", tile)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.when(F.col("right"), left).otherwise(right) - 1)))
        .withColumn("_a", F.when(F.col("right"), F.col("_other")).otherwise(F.col("_tile")))
        .withColumn("_b", F.when(F.col("right"), F.col("_tile")).otherwise(F.col("_other")))
    )
    cells = placed.groupBy(key, "_a", "_b").agg(F.count_if("right").alias("_n"), F.collect_list(F.struct("right", *payload)).alias("_rows"))
    both = cells.where((F.col("_n") > 0) & (F.col("_n") < F.size("_rows")))
    return both.select(key, *[F.col(f"_rows.{c}").alias(c) for c in ["right", *payload]])
