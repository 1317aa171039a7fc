"""Cluster geotagged photos into regions using k-means on the unit sphere."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    floor,
    var_pop,
)

from citeplate.functions import geo
from citeplate.plates.places import geotagged_photos
from citeplate.workspace import checkpoint_with_metrics, materialize_and_measure

AXES = ("x", "y", "z")
# Grid resolution, in cells per standard deviation of the photo locations. Centres are fitted to weighted cell means.
CELLS_PER_DEVIATION = 100


def cluster_photos_by_region(
    scans: DataFrame, max_regions: int = 20, seed: int = 0
) -> DataFrame:
    """Assign each geotagged photo to its nearest centre, returning ``digest, region_id, centre_lat, centre_lon``.

    Uses Euclidean distance between points on the unit sphere, so regions can span the antimeridian.
    """
    points = geotagged_photos(scans, with_plates=False).withColumns(
        geo.unit_vector("lat", "lon")
    )
    points, metrics = materialize_and_measure(
        points.select("digest", *AXES), variance=sum(map(var_pop, AXES))
    )
    cell_width = math.sqrt(metrics["variance"] or 1.0) / CELLS_PER_DEVIATION

    centres = _fit_centres(points, cell_width, max_regions, seed)
    nearest = array_min(
        array(
            *(
                _region_struct(region_id, *centre)
                for region_id, centre in enumerate(centres)
            )
        )
    )
    return (
        points.select("digest", nearest.alias("region"))
        .select("digest", "region.*")
        .drop("distance")
    )


def _fit_centres(
    points: DataFrame, cell_width: float, max_regions: int, seed: int
) -> list[Sequence[float]]:
    """Return at least one cluster centre, as direction vectors scaled to cell widths to suit the k-means tolerance."""
    scaled_coords = [col(axis) / cell_width for axis in AXES]
    cell_means = points.groupBy(*map(floor, scaled_coords)).agg(
        array(*map(avg, scaled_coords)).alias("mean"), count("*").alias("n_photos")
    )
    cells, metrics = checkpoint_with_metrics(
        cell_means.select("mean", "n_photos"), n_cells=count("*")
    )
    if metrics["n_cells"] <= max_regions:
        return sorted(row["mean"] for row in cells.take(max_regions)) or [
            (1.0, 0.0, 0.0)
        ]
    kmeans = KMeans(k=max_regions, weightCol="n_photos", tol=0.1, seed=seed)
    return kmeans.fit(
        cells.withColumn("features", array_to_vector("mean"))
    ).clusterCenters()


def _region_struct(region_id: int, x: float, y: float, z: float) -> Column:
    """Build the struct for a centre projected onto the unit sphere, with squared distance first for ordering."""
    lat = math.atan2(z, math.hypot(x, y))
    lon = math.atan2(y, x)
    centre = math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    squared_distance = " + ".join(
        f"pow({axis} - double({value}), 2)" for axis, value in zip(AXES, centre)
    )
    return expr(
        f"struct({squared_distance} AS distance, {region_id} AS region_id, "
        f"double({math.degrees(lat)}) AS centre_lat, double({math.degrees(lon)}) AS centre_lon)"
    )
