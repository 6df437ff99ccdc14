"""CSV exports with header lines and plain timestamps."""

import tempfile

import pytest

from parcelytics.schemas import TABLES
from parcelytics.sources import read_csv_table
from parcelytics.sources.csv import WITH_HEADER

from .helpers import ts

COLUMNS = ",".join(c.name for c in TABLES["shop_orders"].columns)


def read(spark, text):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(folder + "/part.csv", "w") as out:
        out.write(text)
    return read_csv_table(spark, folder, "shop_orders", layout=WITH_HEADER).collect()


def test_values_of_a_file_with_header(spark):
    rows = read(spark, COLUMNS + '\no1,"c\n""1",,2018-10-02 10:56:33,2018-10-02 10:56:33.5,,,2018-10-09 00:00:00\n')
    assert [tuple(r) for r in rows] == [("o1", 'c\n"1', None, ts("2018-10-02 10:56:33"), ts("2018-10-02 10:56:33.500"),
                                         None, None, ts("2018-10-09"))]


@pytest.mark.parametrize("text", [
    COLUMNS + "\no1,c1,delivered,soon,,,,\n",  # no timestamp
    COLUMNS.replace("order_id,customer_id", "customer_id,order_id") + "\nc1,o1,delivered,,,,,\n"])
def test_bad_files_fail(spark, text):
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|header"):
        read(spark, text)
