"""Clustering of zones by hour-of-day demand profile."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ridetide.functions import grid
from ridetide.functions.clock import utc_hour
from ridetide.functions.pricing import is_request
from ridetide.models.kmeans import fit_kmeans, init_kmeans_plus_plus
from ridetide.operators.pricing import filter_timed_events

_RESTARTS = 8


def cluster_zones(
    events: DataFrame, num_clusters: int = 4, min_requests: int = 20
) -> DataFrame:
    """Cluster grid zones with at least ``min_requests`` by hourly request share, and report each zone's peak UTC hour.

    Clusters are numbered in order of their first zone. Spark aggregates the requests, so the k-means input is at
    most a 234 by 24 matrix.
    """
    requests = filter_timed_events(events).where(is_request())
    counts = (
        requests.groupBy("zone_id", utc_hour("event_time").alias("hour"))
        .count()
        .where(grid.is_grid_code())
    )
    return counts.groupBy().applyInPandas(
        lambda pdf: _cluster_profiles(pdf, num_clusters, min_requests),
        "zone_id string, request_count long, peak_hour int, cluster_no int",
    )


def _cluster_profiles(
    counts: pd.DataFrame, num_clusters: int, min_requests: int
) -> pd.DataFrame:
    hourly_counts = (
        counts.pivot(index="zone_id", columns="hour", values="count")
        .fillna(0)
        .astype("int64")
    )
    hourly_counts = (
        hourly_counts[hourly_counts.sum(axis=1) >= min_requests]
        .sort_index()
        .sort_index(axis=1)
    )
    if hourly_counts.empty:
        return pd.DataFrame()
    totals = hourly_counts.sum(axis=1)
    profiles, zone_to_profile, zone_counts = np.unique(
        hourly_counts.div(totals, axis=0).to_numpy(),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    initialisations = [
        init_kmeans_plus_plus(
            profiles, zone_counts, min(num_clusters, len(profiles)), seed
        )
        for seed in range(_RESTARTS)
    ]
    best = min(
        (fit_kmeans(profiles, zone_counts, init) for init in initialisations),
        key=lambda clustering: clustering.cost,
    )
    labels, _ = pd.factorize(best.labels[zone_to_profile.ravel()])
    result = pd.DataFrame(
        {
            "request_count": totals,
            "peak_hour": hourly_counts.idxmax(axis=1),
            "cluster_no": labels + 1,
        }
    )
    return result.reset_index()
