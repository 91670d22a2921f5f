"""Segment outlets by their hourly sales distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    count,
    expr,
    lit,
    struct,
    transform,
    zip_with,
)

from martforge.marts.transactions import valid_sales
from martforge.session import create_small_dataframe
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import OUTLET, SOLD_AT
from martforge.workspace import materialize

HOURS = range(24)

Centres = Sequence[Sequence[float]]

_CONVERGENCE_TOLERANCE = 1e-9


def hourly_profiles(headers: DataFrame) -> DataFrame:
    """Return each outlet's valid sale count, peak hour and ``profile``, the share of its sales in each hour."""
    hourly_counts_sql = ", ".join(
        f"coalesce(sum(sales) FILTER (WHERE hour = {hour}), 0)" for hour in HOURS
    )
    return (
        valid_sales(headers)
        .where(col(OUTLET).isNotNull())
        .groupBy(OUTLET, F.hour(SOLD_AT).alias("hour"))
        .agg(count("*").alias("sales"))
        .groupBy(OUTLET)
        .agg(
            F.sum("sales").alias("sale_count"),
            expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .selectExpr(
            OUTLET,
            "sale_count",
            "CAST(array_position(counts, array_max(counts)) - 1 AS INT) AS peak_hour",
            "transform(counts, sales -> sales / sale_count) AS profile",
        )
    )


def segment_outlets(
    headers: DataFrame, centres_table: StoredTable, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the outlets' profiles by k-means, store the centres, and return each outlet's segment."""
    profiles = materialize(hourly_profiles(headers))
    centres = (
        []
        if profiles.isEmpty()
        else _refine_centres(
            profiles, _fit_kmeans(profiles, num_segments, seed), num_segments
        )
    )
    centres_df = create_small_dataframe(
        headers.sparkSession,
        list(enumerate(centres)),
        "segment int, centre array<double>",
    )
    centres_table.overwrite(centres_df)
    return assign_segments(profiles, centres).drop("profile")


def assign_segments(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Assign each profile to its nearest centre, adding the ``segment`` and the squared ``distance``."""
    with_distances = profiles.withColumn(
        "distances", _squared_distances(col("profile"), centres)
    )
    min_distance = array_min("distances")
    segment = (array_position("distances", min_distance) - 1).cast("int")
    return with_distances.withColumns(
        {"segment": segment, "distance": min_distance}
    ).drop("distances")


def _squared_distances(profile: Column, centres: Centres) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        squared_diffs = zip_with(
            profile, centre, lambda share, mean: (share - mean) * (share - mean)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centres_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centre)})" for centre in centres
    )
    return transform(
        expr(f"CAST(array({centres_sql}) AS array<array<double>>)"), squared_distance_to
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int, seed: int) -> Centres:
    features = profiles.select(array_to_vector(col("profile")).alias("features"))
    # The block solver fails if there are fewer distinct profiles than segments.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=_CONVERGENCE_TOLERANCE, solver="row"
    ).fit(features)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _refine_centres(
    profiles: DataFrame, centres: Centres, num_segments: int
) -> Centres:
    """Iterate until each centre is the mean of its cluster and no empty cluster can be filled.

    k-means may stop early or leave a cluster empty. An empty cluster is reseeded with the profile farthest from
    its centre. Each iteration lowers the total distance, so the loop terminates; usually one confirms convergence.
    """
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS mean"
    )
    while True:
        clusters = (
            assign_segments(profiles, centres)
            .groupBy("segment")
            .agg(mean_profile, F.max(struct("distance", "profile")).alias("farthest"))
            .collect()
        )
        new_centres = [cluster.mean for cluster in sorted(clusters)]
        max_distance, farthest_profile = max(cluster.farthest for cluster in clusters)
        if len(new_centres) < num_segments and max_distance > _CONVERGENCE_TOLERANCE**2:
            new_centres.append(farthest_profile)
        if len(new_centres) == len(centres) and all(
            _is_close(*pair) for pair in zip(new_centres, centres, strict=True)
        ):
            return centres
        centres = new_centres


def _is_close(left: Sequence[float], right: Sequence[float]) -> bool:
    return all(
        abs(x - y) <= _CONVERGENCE_TOLERANCE for x, y in zip(left, right, strict=True)
    )
