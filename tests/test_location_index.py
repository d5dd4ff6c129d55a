"""The grid of places against a comparison with every place."""

import time

import numpy as np
from fleetlens.functions.geo import EARTH_RADIUS_M
from fleetlens.operators.location_index import LocationIndex
from hypothesis import given, settings
from hypothesis import strategies as st


def plain(ids, places, points):
    p, q = np.radians(points), np.radians(places)
    h = (np.sin((q[None, :, 0] - p[:, None, 0]) / 2) ** 2
         + np.cos(p[:, None, 0]) * np.cos(q[None, :, 0]) * np.sin((q[None, :, 1] - p[:, None, 1]) / 2) ** 2)
    metres = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0, 1)))
    return np.array([min(zip(row, ids)) for row in metres])


def agrees(ids, places, points):
    found, metres = LocationIndex(ids, places[:, 0], places[:, 1]).nearest(points[:, 0], points[:, 1])
    want = plain(ids, places, points)
    return np.allclose(metres, want[:, 0], atol=1e-3) and (found == want[:, 1]).mean() == 1


#: Around the poles, on both sides of the 180th meridian, in one city, and anywhere.
SPOTS = st.one_of(
    st.tuples(st.sampled_from([-90.0, -89.99, 89.999, 90.0]), st.sampled_from([-180.0, -60.0, 0.0, 170.0])),
    st.tuples(st.sampled_from([0.0, 51.0]), st.sampled_from([-180.0, -179.999, 179.998, 180.0])),
    st.tuples(st.integers(0, 40).map(lambda i: 52 + i / 997), st.integers(0, 40).map(lambda i: 13 + i / 991)),
    st.tuples(st.integers(-88, 88).map(lambda i: i + 0.37), st.integers(-179, 179).map(lambda i: i + 0.71)))


@settings(max_examples=300, deadline=None)
@given(st.lists(SPOTS, min_size=1, max_size=60, unique=True), st.lists(SPOTS, min_size=1, max_size=20))
def test_nearest_place_matches_plain_search(places, points):
    places, points = np.array(places), np.array(points)
    found, metres = LocationIndex(np.arange(len(places)), places[:, 0], places[:, 1]).nearest(points[:, 0], points[:, 1])
    want = plain(np.arange(len(places)), places, points)
    # Places that are equally far but for rounding may be swapped.
    assert np.allclose(metres, want[:, 0], rtol=1e-9, atol=1e-6)
    own = plain(np.arange(len(places)), places, points)[:, 1].astype(int)
    assert all(a == b or abs(plain([a], places[[a]], points[[i]])[0, 0] - want[i, 0]) < 1e-6 for i, (a, b) in enumerate(zip(found, own)))


def test_many_places_in_one_city():
    draw = np.random.RandomState(1)
    city = lambda n: np.column_stack([draw.normal(52.5, 0.05, n), draw.normal(13.4, 0.08, n)])
    points = np.vstack([city(3000), [[0.0, 0.0], [13.4, 52.5], [91.0, 13.0], [-52.5, -166.6]]])
    assert agrees(np.arange(2000), city(2000), points)
    seconds = []
    for n in (500, 50_000):
        places = city(n)
        index = LocationIndex(np.arange(n), places[:, 0], places[:, 1])
        index.nearest(*points[:3000].T)
        began = time.perf_counter()
        index.nearest(*points[:3000].T)
        seconds.append(time.perf_counter() - began)
    assert seconds[1] < 8 * seconds[0]  # a hundred times the places


def test_copies_of_a_place_go_to_the_smaller_number():
    places = np.array([[1.0, 2.0]] * 3)
    assert LocationIndex(np.array([7, 3, 5]), *places.T).nearest(np.array([1.0, 8.0]), np.array([2.0, 9.0]))[0].tolist() == [3, 3]
