"""Nearest places against all pairs: clusters, far-off places, both sides of the 180th meridian, poles."""

import math
import random
import struct
from datetime import datetime

from sluice.plans.nearest import nearest_project

from .minis import project, write_warehouse


def hex_point(lat: float, lon: float) -> str:
    return "E6100000010C" + struct.pack("<2d", lat, lon).hex()


def metres(a, b) -> float:
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(h, 1)))


def test_same_distances_as_all_pairs(spark, tmp_path):
    rng = random.Random(6)
    places = [(13.7 + rng.gauss(0, s), 100.5 + rng.gauss(0, s)) for s in (1e-5, 1e-3, 0.3) for _ in range(60)]
    places += [(-40.0, 179.9999), (-40.0, -179.9999), (89.999, 10.0), (89.999, -170.0), (-75.0, -60.0), places[0], places[0], places[1]]
    rows = [project(i, datetime(2025, 1, 1), location=hex_point(*p)) for i, p in enumerate(places)]
    rows.append(project(0, datetime(2024, 1, 1), location=hex_point(50, 50)))  # where it was before
    bad = [None, "", "zz", hex_point(91, 0), hex_point(0, 181), hex_point(float("nan"), 0)]
    rows += [project(1000 + i, datetime(2025, 1, 1), location=x) for i, x in enumerate(bad)]
    folder = write_warehouse(spark, str(tmp_path / "wh"), {"project_versions": rows})
    found = {r.projectid: r for r in nearest_project(spark, folder).collect()}
    assert sorted(found) == list(range(len(places)))
    for i, p in enumerate(places):
        least = min(metres(p, q) for j, q in enumerate(places) if j != i)
        r = found[i]
        assert r.nearest_projectid != i
        assert math.isclose(r.distance_m, least, rel_tol=1e-6, abs_tol=1e-3)
        assert math.isclose(metres(p, places[r.nearest_projectid]), least, rel_tol=1e-6, abs_tol=1e-3)


def test_a_single_project_has_no_neighbour(spark, tmp_path):
    folder = write_warehouse(spark, str(tmp_path / "wh"), {"project_versions": [project(1, datetime(2025, 1, 1), location=hex_point(1, 2))]})
    assert [tuple(r) for r in nearest_project(spark, folder).collect()] == [(1, None, None)]
