"""Order roll-up, derived features, imputation and the feature vector."""

from parcelytics.operators import features as FE

ITEM_SCHEMA = ("order_id string, order_item_id int, order_purchase_timestamp timestamp_ntz, "
               "order_estimated_delivery_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
               "order_status string, customer_state string, price decimal(10,2), freight_value decimal(10,2), "
               "product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int, "
               "seller_state string, distance_km double")


def items(spark, rows):
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def test_sums_of_nulls_are_zero_and_mean_skips_nulls(spark):
    import datetime as dt
    t = dt.datetime(2018, 1, 1, 10)
    e = dt.datetime(2018, 1, 10)
    rows = [("o", i, t, e, None, "delivered", "AA", None, None, None, None, None, None, s, d)
            for i, s, d in [(1, None, 10.0), (2, "BB", None), (3, "AA", 30.0)]]
    r = FE.order_rollup(items(spark, rows)).first()
    assert r.product_weight_g == 0 and float(r.price) == 0.0 and r.distance_km == 20.0
    assert r.seller_state in ("AA", "BB")
    f = FE.with_order_features(FE.order_rollup(items(spark, rows))).first()
    assert f.same_state == (1 if r.seller_state == "AA" else 0)
    assert (f.estimated_delivery_days, f.purchase_dayofweek, f.purchase_month, f.is_late) == (8, 0, 1, 0)


def test_same_state_nulls_are_never_equal(spark):
    df = spark.createDataFrame([("a", None, None), ("b", "AA", None), ("c", "AA", "AA")],
                               "order_id string, customer_state string, seller_state string")
    got = {r.order_id: r.s for r in df.select("order_id", FE.same_state().alias("s")).collect()}
    assert got == {"a": 0, "b": 0, "c": 1}


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "distance_km double")
    fill = FE.median_fill_value(df)
    assert fill == 3.0
    assert sorted(r.distance_km for r in FE.impute(df, fill).collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]
    approx = FE.median_fill_value(df, approx=True)
    assert approx in (2.0, 4.0)


def test_feature_vector_order_and_null_rows(spark):
    cols = ["order_id", "is_late"] + FE.FEATURE_NAMES
    full = ("a", 0) + tuple(float(i) for i in range(11))
    holed = ("b", 1) + tuple(None if i == 6 else float(i) for i in range(11))
    df = spark.createDataFrame([full, holed], ", ".join(
        [f"{c} string" if c == "order_id" else f"{c} int" if c == "is_late" else f"{c} double" for c in cols]))
    rows = FE.feature_matrix(df).collect()
    assert len(rows) == 1 and rows[0].features == [float(i) for i in range(11)]
