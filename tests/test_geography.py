"""Centroids, great-circle distance, the bounding box and masking."""

from decimal import Decimal

import pytest

from parcelytics.functions import haversine_km, in_bounds
from parcelytics.operators import geo as G

from .helpers import frame


@pytest.mark.parametrize("a, b, km", [
    ((0.0, 0.0), (0.0, 1.0), 111.194927),
    ((-23.55, -46.63), (-22.91, -43.17), 360.623881),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
    ((-10.0, -50.0), (-10.0, -50.0), 0.0),
])
def test_haversine(spark, a, b, km):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la1 double, ln1 double, la2 double, ln2 double")
    there = df.select(haversine_km("la1", "ln1", "la2", "ln2").alias("d")).first().d
    back = df.select(haversine_km("la2", "ln2", "la1", "ln1").alias("d")).first().d
    assert there == pytest.approx(km, abs=1e-6) and back == pytest.approx(there, abs=1e-9)


def test_null_coordinate_gives_null_distance_and_invalid_end(spark):
    df = spark.createDataFrame([(None, -50.0, -10.0, -50.0)], "la1 double, ln1 double, la2 double, ln2 double")
    row = df.select(haversine_km("la1", "ln1", "la2", "ln2").alias("d"), in_bounds("la1", "ln1").alias("ok")).first()
    assert row.d is None and row.ok is False


@pytest.mark.parametrize("lat, lng, ok", [(-34.0, -74.0, True), (6.0, -32.0, True), (6.000001, -50.0, False),
                                          (-20.0, -31.9, False)])
def test_box_is_inclusive(spark, lat, lng, ok):
    df = spark.createDataFrame([(lat, lng)], "lat double, lng double")
    assert df.select(in_bounds("lat", "lng").alias("v")).first().v is ok


def test_centroids_keep_leading_zeros_and_outliers(spark):
    geo = frame(spark, "geolocation", [
        {"geolocation_zip_code_prefix": "01037", "geolocation_lat": Decimal("-20"), "geolocation_lng": Decimal("-50")},
        {"geolocation_zip_code_prefix": "01037", "geolocation_lat": Decimal("-20"), "geolocation_lng": Decimal("-50")},
        {"geolocation_zip_code_prefix": "01037", "geolocation_lat": Decimal("-23"), "geolocation_lng": Decimal("-50")},
        {"geolocation_zip_code_prefix": "1037", "geolocation_lat": Decimal("-20"), "geolocation_lng": Decimal("-50")},
        {"geolocation_zip_code_prefix": "77777", "geolocation_lat": Decimal("-20"), "geolocation_lng": Decimal("-50")},
        {"geolocation_zip_code_prefix": "77777", "geolocation_lat": Decimal("40"), "geolocation_lng": Decimal("-50")},
        {"geolocation_zip_code_prefix": None, "geolocation_lat": Decimal("1"), "geolocation_lng": Decimal("1")},
    ])
    got = {r.zip_code_prefix: (r.lat, r.point_count, r.is_valid)
           for r in G.coord_in_bounds(G.zip_centroids(geo)).join(G.zip_centroids(geo).select(
               "zip_code_prefix", "point_count"), "zip_code_prefix").collect()}
    assert got == {"01037": (-21.0, 3, True), "1037": (-20.0, 1, True), "77777": (10.0, 2, False)}


@pytest.fixture(scope="module")
def routes(spark):
    orders = frame(spark, "shop_orders", [
        {"order_id": o, "customer_id": c, "order_status": "delivered"} for o, c in
        [("o1", "c1"), ("o2", "c2"), ("o3", "c1")]] + [{"order_id": "o4", "customer_id": "c1",
                                                       "order_status": "canceled"}])
    customers = frame(spark, "customers", [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": "00001"},
        {"customer_id": "c2", "customer_unique_id": "u2", "customer_zip_code_prefix": "00009"}])
    sellers = frame(spark, "sellers", [{"seller_id": "s1", "seller_zip_code_prefix": "00002"},
                                       {"seller_id": "s2", "seller_zip_code_prefix": "00003"}])
    items = frame(spark, "order_items", [
        {"order_id": "o1", "order_item_id": 1, "product_id": None, "seller_id": "s1"},
        {"order_id": "o1", "order_item_id": 1, "product_id": None, "seller_id": "s1"},  # exact repeat
        {"order_id": "o1", "order_item_id": 2, "product_id": "p", "seller_id": "s2"},
        {"order_id": "o2", "order_item_id": 1, "product_id": "p", "seller_id": "s1"},
        {"order_id": "o3", "order_item_id": 1, "product_id": "p", "seller_id": None},
        {"order_id": "o4", "order_item_id": 1, "product_id": "p", "seller_id": "s1"}])
    geo = frame(spark, "geolocation", [
        {"geolocation_zip_code_prefix": z, "geolocation_lat": Decimal(la), "geolocation_lng": Decimal(ln)}
        for z, la, ln in [("00001", "-10", "-50"), ("00002", "-10", "-51"), ("00003", "50", "-50")]])
    rows = G.delivered_items(orders, customers, items, sellers, centroids=G.zip_centroids(geo))
    return G.with_distance(rows)


def test_routes_keep_null_products_and_drop_repeats(routes):
    keys = sorted((r.order_id, r.order_item_id) for r in routes.collect())
    assert keys == [("o1", 1), ("o1", 2), ("o2", 1)]


def test_masking_keeps_rows(routes):
    masked = {(r.order_id, r.order_item_id): r.distance_km for r in G.mask_invalid_distance(routes).collect()}
    assert masked[("o1", 1)] == pytest.approx(109.5, abs=0.5)
    assert masked[("o1", 2)] is None and masked[("o2", 1)] is None


def test_invalid_counts_count_unknown_zip(routes):
    row = G.invalid_coord_counts(routes).first()
    assert (row.bad_customer_routes, row.bad_seller_routes) == (1, 1)


def test_order_distance_averages_non_null(routes):
    got = {r.order_id: r.distance_km for r in G.order_distance(G.mask_invalid_distance(routes)).collect()}
    assert got["o1"] == pytest.approx(109.5, abs=0.5) and got["o2"] is None


def test_longest_is_a_top_k(routes):
    top = G.longest_shipments(routes, k=1).collect()
    assert len(top) == 1 and top[0].order_item_id == 2 and top[0].order_id == "o1"
