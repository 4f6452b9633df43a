"""Executor-side helpers for zone graphs that have already been aggregated in Spark and passed a size check."""

import numpy as np
import pandas as pd

from cabtally.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def rank_zones(routes: pd.DataFrame, damping: float, tolerance: float) -> pd.DataFrame:
    """Compute PageRank on one vendor's routes by power iteration, spreading teleport and dangling mass uniformly."""
    zones, src, dst = _index_zones(routes)
    trip_counts = routes["trips"].to_numpy()
    transition_probs = damping * trip_counts / np.bincount(src, trip_counts)[src]
    prev_rank = 0.0
    rank = np.full(len(zones), 1 / len(zones))
    while np.abs(rank - prev_rank).max() > tolerance:
        incoming_rank = np.bincount(dst, rank[src] * transition_probs, len(zones))
        prev_rank = rank
        rank = incoming_rank + (1 - incoming_rank.sum()) / len(zones)
    return pd.DataFrame(
        {
            "vendor_id": routes["vendor_id"].iat[0],
            "location_id": zones,
            "arrival_count": np.bincount(dst, trip_counts, len(zones)).astype(np.int64),
            "flow_rank": rank,
        }
    )


def _index_zones(routes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    endpoints = np.concatenate(
        [routes["pickup_location_id"], routes["dropoff_location_id"]]
    )
    zones, indices = np.unique(endpoints, return_inverse=True)
    return zones, indices[: len(routes)], indices[len(routes) :]
