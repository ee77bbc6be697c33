"""Validate graph, transport and clustering results against brute-force solutions or their invariants."""

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from ridetide.models.rezoning import propose_zones
from ridetide.models.staging import find_staging_points
from ridetide.models.zone_profiles import cluster_zones
from ridetide.operators.outbreaks import find_hotspot_outbreaks
from ridetide.operators.pricing import price_events
from ridetide.plans import planning
from ridetide.plans.geography import HOTSPOT_OUTBREAKS_SQL, ZONE_FLOWS_SQL
from ridetide.plans.shared_sql import ON_GRID
from ridetide.sources import tables
from tests.helpers import (
    assert_same_rows,
    at,
    event,
    make_df,
    records,
    run_sql,
    write_tables,
)

ZONES = [
    f"ZONE-{letter}{digit}"
    for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for digit in range(1, 10)
]

ZONE_BALANCES_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, zone_id,
       count(*) FILTER (event_type = 'driver_available') - count(*) FILTER (event_type = 'ride_request') AS balance
FROM ride_events WHERE event_time IS NOT NULL AND {ON_GRID} GROUP BY ALL
"""

PICKUPS_SQL = """
SELECT pickup_lat, pickup_lon FROM ride_events
WHERE event_type = 'ride_request' AND pickup_lat BETWEEN 40.745 AND 41.005 AND pickup_lon BETWEEN -73.985 AND -73.895
"""

HOURLY_REQUESTS_SQL = f"""
SELECT zone_id, hour(event_time) AS hour, count(*) AS requests FROM ride_events
WHERE event_type = 'ride_request' AND event_time IS NOT NULL AND {ON_GRID} GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def steps(one: str, other: str) -> int:
    return abs(ord(one[-2]) - ord(other[-2])) + abs(int(one[-1]) - int(other[-1]))


def test_outbreaks_spanning_multiple_blocks_match_sql(spark, tmp_path):
    rng = random.Random(3)
    cells = [
        cell for cell in product(range(-40, 40), ZONES[:45]) if rng.random() < 0.13
    ]
    data_dir = write_tables(
        tmp_path,
        ride_events=[event(at(5 * window), zone=zone) for window, zone in cells * 3],
    )
    outbreaks = find_hotspot_outbreaks(
        price_events(tables.ride_events(spark, data_dir)), block_length=3
    ).toArrow()
    assert max(outbreaks["outbreak_size"].to_pylist()) > 50
    assert_same_rows(outbreaks, run_sql(data_dir, HOTSPOT_OUTBREAKS_SQL))


def test_stationary_distribution_matches_power_iteration(spark, data_dir):
    flows = np.zeros((234, 234))
    for flow in run_sql(data_dir, ZONE_FLOWS_SQL).to_pylist():
        if flow["to_zone"] != "off_grid":
            flows[ZONES.index(flow["from_zone"]), ZONES.index(flow["to_zone"])] = flow[
                "request_count"
            ]
    transitions = np.array(
        [
            0.85 * row / row.sum() + 0.15 / 234 if row.any() else np.full(234, 1 / 234)
            for row in flows
        ]
    )

    zones, outflows, inflows, shares = zip(
        *records(planning.zone_flow_rank(spark, data_dir))
    )
    assert list(zones) == ZONES
    assert (outflows, inflows) == (tuple(flows.sum(axis=1)), tuple(flows.sum(axis=0)))
    np.testing.assert_allclose(
        shares, np.linalg.matrix_power(transitions, 512)[0], atol=1e-12
    )


def test_rebalancing_cost_matches_brute_force_minimum(spark, tmp_path):
    rng, events, min_costs = random.Random(5), [], []
    for hour in range(60):
        zones = rng.sample(ZONES[:54], 8)
        surplus, deficit = rng.choices(zones[:4], k=rng.randint(0, 7)), rng.choices(
            zones[4:], k=rng.randint(1, 7)
        )
        events += [event(at(hours=hour), "driver_available", zone) for zone in surplus]
        events += [event(at(hours=hour), "ride_request", zone) for zone in deficit]
        smaller, larger = sorted([surplus, deficit], key=len)
        min_costs.append(
            (
                at(hours=hour),
                min(
                    sum(map(steps, smaller, perm))
                    for perm in permutations(larger, len(smaller))
                ),
            )
        )
    summary = planning.driver_rebalancing(
        spark, write_tables(tmp_path, ride_events=events)
    )
    assert records(summary, "hour_start", "total_steps") == min_costs


def test_written_rebalancing_plan_is_feasible_and_optimal(spark, data_dir, tmp_path):
    summary = records(
        planning.driver_rebalancing(spark, data_dir, str(tmp_path / "plan"))
    )
    balances = defaultdict(dict)
    plans = defaultdict(list)
    for row in run_sql(data_dir, ZONE_BALANCES_SQL).to_pylist():
        balances[row["hour"]][row["zone_id"]] = row["balance"]
    for hour, *move in records(spark.read.parquet(str(tmp_path / "plan"))):
        plans[hour].append(move)

    assert len(summary) == len(balances)
    for hour, surplus, deficit, moved, total_steps in summary:
        balance, plan = balances[hour], plans[hour]
        assert (surplus - deficit, surplus + deficit) == (
            sum(balance.values()),
            sum(map(abs, balance.values())),
        )
        assert moved == min(surplus, deficit) == sum(units for *_, units in plan)
        assert total_steps == sum(
            steps(from_zone, to_zone) * units for from_zone, to_zone, units in plan
        )
        assert_min_cost_flow(balance, plan)


def assert_min_cost_flow(balance: dict[str, int], plan: list) -> None:
    """Assert that the flow is feasible and has minimum cost, i.e. its residual graph has no negative-cost cycle."""
    flow_by_zone = Counter()
    for from_zone, to_zone, units in plan:
        assert balance[from_zone] > 0 > balance[to_zone]
        flow_by_zone.update({from_zone: units, to_zone: units})
    assert all(flow_by_zone[zone] <= abs(units) for zone, units in balance.items())

    arcs = {
        (a, b): steps(a, b)
        for a, b in product(balance, repeat=2)
        if balance[a] > 0 > balance[b]
    }
    arcs |= {
        (to_zone, from_zone): -steps(from_zone, to_zone)
        for from_zone, to_zone, _ in plan
    }
    for zone, units in balance.items():
        arc = ("source", zone) if units > 0 else (zone, "sink")
        arcs |= {arc: 0} if flow_by_zone[zone] < abs(units) else {}
        arcs |= {arc[::-1]: 0} if flow_by_zone[zone] else {}
    nodes = ["source", "sink", *balance]
    distance = np.array([[arcs.get((a, b), np.inf) for b in nodes] for a in nodes])
    for via in range(len(nodes)):
        distance = np.minimum(distance, distance[:, [via]] + distance[[via]])
    assert distance.diagonal().min() >= 0


def assert_staging_clusters_converged(rows: list[tuple], pickups: np.ndarray) -> None:
    def squared_distances(centres):
        return (((pickups[:, None] - np.array(centres)) * [111, 84]) ** 2).sum(axis=2)

    centres = [row[1:3] for row in rows]
    assert [row[0] for row in rows] == list(
        range(1, min(25, len(np.unique(pickups, axis=0))) + 1)
    )
    assert centres == sorted(centres)
    labels = squared_distances(centres).argmin(axis=1)
    costs = squared_distances(centres).min(axis=1)
    assert [row[3] for row in rows] == np.bincount(labels).tolist()
    np.testing.assert_allclose(
        [row[4] for row in rows], np.bincount(labels, costs), rtol=1e-9
    )

    grid_centres = list(
        product(40.745 + 0.052 * np.arange(0.5, 5), -73.985 + 0.018 * np.arange(0.5, 5))
    )
    centroids = [
        pickups[labels == cluster].mean(axis=0) for cluster in range(len(centres))
    ]
    assert costs.sum() <= squared_distances(grid_centres).min(axis=1).sum()
    assert (
        squared_distances(centroids)[np.arange(len(pickups)), labels].sum()
        >= 0.99 * costs.sum()
    )


def test_staging_points_converge(spark, data_dir):
    pickups = run_sql(data_dir, PICKUPS_SQL).to_pandas().to_numpy()
    assert_staging_clusters_converged(
        records(planning.staging_points(spark, data_dir)), pickups
    )


def test_staging_points_converge_for_tightly_clustered_pickups(spark):
    pickups = np.random.default_rng(0).uniform(
        [40.7701, -73.9609], [40.7709, -73.9601], (60, 2)
    )
    events = make_df(
        spark, [event(None, pickup_lat=lat, pickup_lon=lon) for lat, lon in pickups]
    )
    assert_staging_clusters_converged(records(find_staging_points(events)), pickups)


def test_zone_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    counts = (
        run_sql(data_dir, HOURLY_REQUESTS_SQL)
        .to_pandas()
        .pivot(index="zone_id", columns="hour", values="requests")
    )
    counts = counts[counts.sum(axis=1) >= 20].fillna(0)
    rows = records(planning.zone_profile_clusters(spark, data_dir))
    assert [row[:3] for row in rows] == list(
        zip(counts.index, counts.sum(axis=1), counts.idxmax(axis=1))
    )

    clusters = np.array([row[3] for row in rows])
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - profiles.groupby(clusters).mean().to_numpy(),
        axis=2,
    )
    assert (
        distances[np.arange(len(rows)), clusters - 1] <= distances.min(axis=1) + 1e-9
    ).all()


def test_equal_profiles_share_a_cluster(spark):
    volumes = [
        ("ZONE-A1", 8, 20),
        ("ZONE-A2", 17, 20),
        ("ZONE-A3", 8, 70),
        ("ZONE-A4", 3, 19),
    ]
    events = make_df(
        spark,
        [
            event(at(hours=hour), zone=zone)
            for zone, hour, count in volumes
            for _ in range(count)
        ],
    )
    assert records(cluster_zones(events)) == [
        ("ZONE-A1", 20, 8, 1),
        ("ZONE-A2", 20, 17, 2),
        ("ZONE-A3", 70, 8, 1),
    ]
    assert records(cluster_zones(events, min_requests=100)) == []


def test_proposed_zones_tile_grid_with_balanced_demand(spark, sample_dir):
    zones = planning.redraw_zones(spark, sample_dir).toPandas()
    coverage = np.zeros((260, 90))
    pickups = run_sql(sample_dir, PICKUPS_SQL).to_pandas()
    for zone in zones.itertuples():
        south, north = (
            round((lat - 40.745) * 1000) for lat in (zone.min_lat, zone.max_lat)
        )
        west, east = (
            round((lon + 73.985) * 1000) for lon in (zone.min_lon, zone.max_lon)
        )
        coverage[south:north, west:east] += 1
        in_lat_range = pickups.pickup_lat.between(zone.min_lat, zone.max_lat, "left")
        assert (
            zone.request_count
            == (
                in_lat_range
                & pickups.pickup_lon.between(zone.min_lon, zone.max_lon, "left")
            ).sum()
        )
    assert len(zones) == 64 and (coverage == 1).all()
    assert zones.load_ratio.between(0.5, 1.5).all() and zones.load_ratio.std() < 0.15
    assert zones.grid_cells.min() < 0.5 and zones.grid_cells.max() > 10


def test_single_pickup_location_yields_one_zone(spark):
    events = make_df(spark, [event(None, pickup_lat=40.77, pickup_lon=-73.96)] * 100)
    assert records(propose_zones(events), "grid_cells", "request_count") == [
        (234.0, 100)
    ]
