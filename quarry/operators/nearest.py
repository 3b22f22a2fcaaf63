"""The nearest place of each kind for every point on the globe, without comparing all pairs.

Points and places are put into cubes around the globe at several sizes. The
smallest cube that a point shares with a place of a kind gives a first
distance. The nearest place cannot be further, so only the few cubes within
that distance are searched. Cubes have no seam at the 180 degree meridian or
at the poles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Cubes of level n have an edge of 4 / 2**n earth radii: from the whole globe down to about 0.8 km.
LEVELS = 15
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coordinates(location: Column) -> Column:
    """(lat, lon) in degrees from text 'latitude,longitude'; null if it is no place on the globe."""
    parts = F.transform(F.split(location, ",", -1), lambda part: F.when(F.trim(part).rlike(NUMBER), F.trim(part).try_cast("double")))
    lat, lon = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    valid = (F.size(parts) == 2) & lat.between(-90, 90) & lon.between(-180, 180)
    return F.when(valid, F.struct(lat.alias("lat"), lon.alias("lon")))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    lat_part, lon_part = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = lat_part * lat_part + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_part * lon_part
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_KM)


def _axes(lat: Column, lon: Column) -> list[Column]:
    """Position in earth radii, each axis moved to 0..2."""
    flat = F.cos(F.radians(lat))
    return [flat * F.cos(F.radians(lon)) + 1, flat * F.sin(F.radians(lon)) + 1, F.sin(F.radians(lat)) + 1]


def _cube(position: Column, level: Column) -> Column:
    return F.floor(position * F.pow(F.lit(2.0), level - 2)).cast("int")


def _in_cubes(df: DataFrame) -> DataFrame:
    """Each row once per cube size, with its cube."""
    levels = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return levels.withColumns({f"c{i}": _cube(axis, F.col("level")) for i, axis in enumerate(_axes(F.col("lat"), F.col("lon")))})


def nearest_of_each_kind(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct point (lat, lon) and each kind of place, the nearest place and its distance in km.

    ``places`` has (lat, lon, kind, id). Of equally near places the smallest id counts.
    """
    cube = ["level", "c0", "c1", "c2"]
    # Places at one spot differ by id only, so the smallest stands for all of them.
    spots = places.withColumnsRenamed({"lat": "lat2", "lon": "lon2"}).groupBy("kind", "lat2", "lon2").agg(F.min("id").alias("id"))
    held = _in_cubes(spots.withColumns({"lat": F.col("lat2"), "lon": F.col("lon2")})).drop("lat", "lon")
    one_each = held.groupBy("kind", *cube).agg(F.min(F.struct("lat2", "lon2")).alias("spot"))
    points = points.select("lat", "lon").distinct()
    first = _in_cubes(points).join(one_each, cube).groupBy("lat", "lon", "kind").agg(F.max_by("spot", "level").alias("spot"))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("spot.lat2"), F.col("spot.lon2"))
    # A little more than the distance, so that rounding shuts out no place.
    reach = F.col("reach")
    search = first.withColumn("reach", km / EARTH_KM * (1 + 1e-9) + 1e-9)
    # At this level an edge is at least twice the reach, so at most two cubes an axis are in reach.
    search = search.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor(1 - F.log2(reach)))).cast("int"))
    for i, axis in enumerate(_axes(F.col("lat"), F.col("lon"))):
        search = search.withColumn(f"c{i}", F.explode(F.sequence(_cube(axis - reach, F.col("level")), _cube(axis + reach, F.col("level")))))
    found = search.drop("spot", "reach").join(held, ["kind", *cube])
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")).alias("distance_km")
    best = found.groupBy("lat", "lon", "kind").agg(F.min(F.struct(km, "id")).alias("best"))
    return best.select("lat", "lon", "kind", "best.id", "best.distance_km")
