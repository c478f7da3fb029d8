"""The grid search finds the same nearest site as measuring every pair."""

import numpy as np
import pytest

from gridmill.operators.nearest import EARTH_RADIUS, nearest_sites
from gridmill.plans.parks import NEAREST_PLAYGROUNDS_SQL, nearest_playgrounds_query
from tests.oracle import assert_same_rows


def unit(points):
    lon, lat = np.radians(np.array(points, float).T)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def test_search_equals_brute_force_around_the_globe(spark):
    rng = np.random.default_rng(5)
    crowd = np.array([10.0, 50.0]) + rng.normal(0, 0.02, (1500, 2))  # far more sites in one town than elsewhere
    wide = lambda n: np.stack([rng.uniform(-180, 180, n), rng.uniform(-90, 90, n)], 1)
    sites = [*crowd.tolist(), *wide(200).tolist(), [180.0, 0.0], [0.0, 90.0]]
    places = [*wide(150).tolist(), *(crowd[:40] + 0.001).tolist(), [11.0, 50.0], [-179.9, 0.1], [77.0, 89.9], [0.0, -90.0]]
    points = lambda rows: spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(rows)], "id long, lon double, lat double")
    got = {(r.lon, r.lat): r for r in nearest_sites(points(places + places[:5]), points(sites)).collect()}
    straight = np.linalg.norm(unit(places)[:, None] - unit(sites)[None], axis=2)
    assert len(got) == len(places)
    for place, row in zip(places, straight):
        found = got[tuple(place)]
        assert row[found.site] <= row.min() + 1e-12
        assert found.distance == pytest.approx(2 * EARTH_RADIUS * np.arcsin(row.min() / 2), rel=1e-6, abs=1e-3)


def test_ties_and_missing_sites(spark):
    points = lambda rows: spark.createDataFrame(rows, "id string, lon double, lat double")
    place = points([("p", 0.0, 0.0)])
    tied = points([("c", 1.0, 0.0), ("b", -1.0, 0.0), ("d", -1.0, 0.0)])
    assert nearest_sites(place, tied).first().site == "b"
    assert nearest_sites(place, tied.limit(0)).count() == 0


@pytest.mark.parametrize("root", ["sf0001", "odd_root"])
def test_nearest_playgrounds_match_sql(spark, request, root):
    root = request.getfixturevalue(root)
    assert_same_rows(nearest_playgrounds_query(spark, root), root, NEAREST_PLAYGROUNDS_SQL)
