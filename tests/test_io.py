"""CSV export and typed load, SQL views and the shared work folder."""

import tempfile
from decimal import Decimal

import pytest

from parcelytics.plans.loading import load_csv_tables
from parcelytics.schemas import LOAD_ORDER
from parcelytics.sources import read_csv_table, write_csv_table

from .helpers import frame, ts


def test_review_text_survives_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # made-up review texts for the test
    texts = ['bom, mas "caro"\nchegou tarde', "", None, "  espaços  ", "ótimo 😀 é"]
    reviews = frame(spark, "order_reviews", [
        {"review_id": f"r{i}", "order_id": "o", "review_score": 5, "review_comment_message": t,
         "review_creation_date": ts("2018-01-02 03:04:05.123456")} for i, t in enumerate(texts)])
    write_csv_table(reviews, folder + "/order_reviews")
    back = read_csv_table(spark, folder + "/order_reviews", "order_reviews")
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0


def test_leading_zeros_and_decimals(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    geo = frame(spark, "geolocation", [{"geolocation_zip_code_prefix": "01037",
                                        "geolocation_lat": Decimal("-23.123456"),
                                        "geolocation_lng": Decimal("-46.000001")}])
    write_csv_table(geo, folder + "/geolocation")
    row = read_csv_table(spark, folder + "/geolocation", "geolocation").first()
    assert row.geolocation_zip_code_prefix == "01037" and row.geolocation_lat == Decimal("-23.123456")


def test_bad_value_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(folder + "/bad.csv", "w") as fh:
        fh.write("o1,c1,delivered,2018-13-01T00:00:00,,,,\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "shop_orders").collect()


def test_load_all_tables(spark, small):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    from parcelytics.sources import read_table
    for spec in LOAD_ORDER:
        write_csv_table(read_table(spark, small, spec.name), f"{folder}/csv/{spec.name}")
    summary = {r.table_name: (r.row_count, r.column_count)
               for r in load_csv_tables(spark, f"{folder}/csv", f"{folder}/out").collect()}
    for spec in LOAD_ORDER:
        src = read_table(spark, small, spec.name)
        assert summary[spec.name] == (src.count(), len(spec.columns))
        out = spark.read.parquet(f"{folder}/out/{spec.name}.parquet")
        assert out.exceptAll(src).count() == 0


def test_sql_over_registered_views(spark, small):
    from parcelytics.sources import read_table, register_views
    register_views(spark, small, ["shop_orders"])
    n = spark.sql("SELECT count(*) AS n FROM shop_orders WHERE order_status = 'delivered'").first().n
    assert n == read_table(spark, small, "shop_orders").where("order_status = 'delivered'").count()


class _FakeConf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if key == "spark.checkpoint.dir":
            raise RuntimeError("fixed once the application runs")
        self.values[key] = value


class _FakeContext:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _FakeSession:
    def __init__(self, master, values=None):
        self.conf = _FakeConf(values or {})
        self.sparkContext = _FakeContext(master)


def test_work_dir_prefers_the_cluster_setting():
    from parcelytics.session import work_dir
    session = _FakeSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared/work/"})
    assert work_dir(session) == "hdfs:///shared/work"
    assert session.sparkContext.dir.startswith("hdfs:///shared/work")


def test_work_dir_without_setting():
    from parcelytics.session import work_dir
    local = _FakeSession("local[4]")
    first = work_dir(local)
    assert first == work_dir(local) and local.sparkContext.dir.startswith(first)
    with pytest.raises(RuntimeError):
        work_dir(_FakeSession("yarn"))
