"""Nearest-site search by great-circle distance."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    cos,
    explode,
    floor,
    lit,
    radians,
    sin,
    struct,
    transform,
    zip_with,
)

from hiremart.functions.columns import array_literal
from hiremart.functions.geo import EARTH_RADIUS_MILES, haversine_distance
from hiremart.operators.bounded import collect_if_within_limit
from hiremart.operators.joins import join_null_safe, without_keys
from hiremart.operators.unions import union_all
from hiremart.scratch import materialize, temporary_folder

MAX_INLINE_SITES = 500

# Edge lengths of the cubic grid cells on a unit sphere, from about a mile to twice the Earth's diameter.
GRID_CELL_SIZES = [4.0**power for power in range(-6, 2)]

_COORDINATE_COLUMNS = ("latitude", "longitude")


def nearest_site(
    points: DataFrame, sites: DataFrame, max_inline_sites: int = MAX_INLINE_SITES
) -> DataFrame:
    """Add the nearest site's `site_id` and its distance in `miles`, breaking ties by smallest `site_id`.

    Both tables need a valid `latitude` and `longitude`. The result is empty if there are no sites. Up to
    `max_inline_sites` sites are inlined as a literal to avoid a join; larger sets are searched with a spatial grid.
    """
    sites = sites.select("site_id", *_COORDINATE_COLUMNS)
    inline_sites = collect_if_within_limit(sites, max_inline_sites)
    if inline_sites is None:
        matched = join_null_safe(
            points,
            _search_grid(points.select(*_COORDINATE_COLUMNS).distinct(), sites),
            _COORDINATE_COLUMNS,
        )
    else:
        matched = points.withColumn(
            "_nearest", _nearest_inline_site(inline_sites, sites.schema.simpleString())
        ).filter(lit(bool(inline_sites)))
    return matched.select(*points.columns, "_nearest.site_id", "_nearest.miles")


def _distance_to_site(site: Column) -> Column:
    miles = haversine_distance(
        *_COORDINATE_COLUMNS, site["latitude"], site["longitude"]
    )
    return struct(miles.alias("miles"), site["site_id"].alias("site_id"))


def _nearest_inline_site(sites: Sequence[Row], site_type: str) -> Column:
    return array_min(
        transform(
            array_literal([site.asDict() for site in sites], site_type),
            _distance_to_site,
        )
    )


def _search_grid(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Search each point's own and adjacent grid cells for sites, retrying unresolved points with larger cells.

    The best candidate within one cell size is the true nearest site, because all unsearched sites are farther away.
    """
    distinct_sites = sites.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("site_id").alias("site_id")
    )
    neighbour_offsets = array_literal(
        list(itertools.product((-1, 0, 1), repeat=3)), "array<bigint>"
    )
    resolved = []
    with temporary_folder(points.sparkSession, "nearest") as temp_dir:
        points = materialize(points, temp_dir)
        for cell_size in GRID_CELL_SIZES:
            site_cells = distinct_sites.withColumn(
                "step", explode(neighbour_offsets)
            ).select(
                zip_with(
                    _grid_cell(cell_size), "step", lambda index, offset: index + offset
                ).alias("cube"),
                struct("site_id", *_COORDINATE_COLUMNS).alias("site"),
            )
            candidates = join_null_safe(
                points.withColumn("cube", _grid_cell(cell_size)), site_cells, ["cube"]
            )
            nearest = candidates.groupBy(*_COORDINATE_COLUMNS).agg(
                F.min(_distance_to_site(col("site"))).alias("_nearest")
            )
            search_radius_miles = (
                2 * EARTH_RADIUS_MILES * math.asin(cell_size / 2)
                if cell_size < 2
                else math.inf
            )
            resolved.append(
                materialize(
                    nearest.filter(col("_nearest.miles") < search_radius_miles),
                    temp_dir,
                )
            )
            points = materialize(
                without_keys(points, resolved[-1], _COORDINATE_COLUMNS), temp_dir
            )
            if points.isEmpty():
                break
        return materialize(union_all(resolved))


def _grid_cell(cell_size: float) -> Column:
    """Return the cell in a 3D Cartesian grid, which avoids lat/lon discontinuities at the poles and the date line."""
    lat = radians("latitude")
    lon = radians("longitude")
    position = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return array(*(floor(coordinate / cell_size) for coordinate in position))
