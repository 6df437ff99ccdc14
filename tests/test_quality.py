"""Constraint checks find each planted violation and nothing else."""

import tempfile
from decimal import Decimal

import pytest

from parcelytics.operators import quality as Q
from parcelytics.plans.quality import _stage
from parcelytics.schemas import TABLES
from parcelytics.sources.scratch import ScratchTables

from .helpers import frame


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "category_translation": frame(spark, "category_translation", [
            {"product_category_name": "casa", "product_category_name_english": "home"},
            {"product_category_name": "beleza", "product_category_name_english": None}]),
        "products": frame(spark, "products", [
            {"product_id": "p1", "product_category_name": "casa"},
            {"product_id": "p2", "product_category_name": "Casa "},
            {"product_id": "p3", "product_category_name": "beleza"},
            {"product_id": "p4", "product_category_name": None}]),
        "customers": frame(spark, "customers", [
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": "123456"},
            {"customer_id": "c2", "customer_unique_id": None}]),
        "sellers": frame(spark, "sellers", [{"seller_id": "s1"}]),
        "shop_orders": frame(spark, "shop_orders", [
            {"order_id": "o1", "customer_id": "c1"}, {"order_id": "o2", "customer_id": None},
            {"order_id": "o3", "customer_id": "c9"}]),
        "order_items": frame(spark, "order_items", [
            {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": Decimal("1.00")},
            {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": Decimal("2.00")},
            {"order_id": "o1", "order_item_id": 2, "product_id": "zz", "seller_id": "s1"},
            {"order_id": "o1", "order_item_id": 3, "product_id": None, "seller_id": "s1"}]),
    }


def test_unmatched_category_is_nulled_not_translated(tables):
    got = {r.product_id: r.product_category_name
           for r in Q.null_unmatched_category(tables["products"], tables["category_translation"]).collect()}
    assert got == {"p1": "casa", "p2": None, "p3": "beleza", "p4": None}


def test_primary_keys(tables):
    got = {(r.table_name, r.violation, r.key_value): r.row_count for r in Q.check_primary_keys(tables).collect()}
    assert got == {("order_items", "duplicate", "o1|1"): 2}


def test_foreign_keys(tables):
    got = {(r.child_table, r.child_column, r.orphan_value): r.row_count
           for r in Q.check_foreign_keys(tables).collect()}
    assert got == {("products", "product_category_name", "Casa "): 1, ("shop_orders", "customer_id", "c9"): 1,
                   ("order_items", "product_id", "zz"): 1}


def test_not_null(tables):
    got = {(r.table_name, r.column_name): r.null_count for r in Q.check_not_null(tables).collect()}
    assert got[("shop_orders", "customer_id")] == 1 and got[("customers", "customer_unique_id")] == 1
    assert got[("order_items", "order_id")] == 0 and len(got) == sum(len(TABLES[n].required_columns) for n in tables)


def test_type_limits(tables):
    got = {(r.table_name, r.column_name): r.over_limit_count for r in Q.check_type_limits(tables).collect()}
    assert got[("customers", "customer_zip_code_prefix")] == 1
    assert sum(got.values()) == 1


def test_staging_reasons(spark, tables):
    with ScratchTables(spark, tempfile.mkdtemp(prefix="staged-", dir="/tmp")) as scratch:
        staged = _stage(TABLES["order_items"], tables["order_items"], {"shop_orders": tables["shop_orders"],
                                                                      "products": tables["products"],
                                                                      "sellers": tables["sellers"]}, scratch)
        got = sorted((r.order_item_id, r._reason) for r in staged.collect())
    assert got == [(1, "duplicate_key"), (1, "duplicate_key"), (2, "orphan_product_id"), (3, None)]
