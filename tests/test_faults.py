"""Each data-quality check fires on input with a deliberate fault (made up
for the test), and stays quiet on the clean golden input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.plans.layers import Layers
from emporium.plans.quality import QualityChecks, WarehouseTables
from tests.golden import GOLDEN_CSV, golden_raw


def _checks(spark, overrides=None, staging_edit=None, model_edit=None):
    layers = Layers(spark, golden_raw(spark, overrides))
    staging = dict(layers.staging)
    if staging_edit:
        staging = staging_edit(staging)
    from emporium.plans.layers import model_layer

    model = model_layer(staging)
    if model_edit:
        model = model_edit(model)
    return QualityChecks(WarehouseTables(layers.raw, staging, model))


def _value(df, column):
    return df.collect()[0][column]


def test_clean_input_passes_key_checks(spark):
    checks = _checks(spark)
    for name in ("dq_dup_customer", "dq_dup_product", "dq_dup_seller", "dq_dup_date",
                 "dq_sales_grain", "dq_payment_grain", "dq_review_grain"):
        assert getattr(checks, name)().count() == 0, name
    assert _value(checks.dq_gross_value(), "inconsistent_gross_item_rows") == 0


def test_exact_copy_is_removed_but_conflict_is_reported(spark):
    text = GOLDEN_CSV["customers"] + "c4,u3,eastham,CC\nc1,u1,North Port,AA\n"
    rows = _checks(spark, {"customers": text}).dq_dup_customer().collect()
    assert [(r.customer_id, r.duplicate_count) for r in rows] == [("c1", 2)]


def test_second_translation_duplicates_products(spark):
    text = GOLDEN_CSV["category_translation"] + "livros,literature\n"
    rows = _checks(spark, {"category_translation": text}).dq_dup_product().collect()
    assert [(r.product_id, r.duplicate_count) for r in rows] == [("p2", 2)]


def test_repeated_order_breaks_fact_grains(spark):
    text = GOLDEN_CSV["shop_orders"] + "o1,c1,delivered,2016-12-30 23:59:00,2017-01-05 18:00:00,2017-01-05 00:00:00\n"
    checks = _checks(spark, {"shop_orders": text})
    assert checks.dq_sales_grain().count() == 2
    assert checks.dq_payment_grain().count() == 1
    assert checks.dq_review_grain().count() == 2
    assert _value(checks.dq_items_staging_vs_fact(), "difference") == 1
    assert float(_value(checks.dq_payments_staging_vs_fact(), "difference")) == 160.0


def test_missing_dimension_rows_are_orphans(spark):
    sellers = "seller_id,seller_city,seller_state\ns1,westfield,aa\n"
    row = _checks(spark, {"sellers": sellers}).dq_orphan_rows().collect()[0]
    assert row.sales_rows_without_seller == 3
    assert row.sales_rows_without_customer == 0


def test_null_customer_is_orphan_and_missing_key(spark):
    text = GOLDEN_CSV["shop_orders"].replace("o5,c5,", "o5,,")
    text = text.replace("o4,c4,", "o4,,")
    checks = _checks(spark, {"shop_orders": text})
    row = checks.dq_orphan_rows().collect()[0]
    assert row.sales_rows_without_customer == 1
    assert row.payment_rows_without_customer == 2
    nulls = checks.dq_null_keys().collect()[0]
    assert (nulls.fact_sales_missing_keys, nulls.payment_fact_missing_keys) == (1, 2)


def test_removed_staged_rows_break_reconciliation(spark):
    def drop_rows(stg):
        stg["order_items"] = stg["order_items"].where(F.col("order_id") != "o9")
        stg["order_payments"] = stg["order_payments"].where(F.col("order_id") != "o5")
        return stg

    checks = _checks(spark, staging_edit=drop_rows)
    assert _value(checks.dq_items_raw_vs_staging(), "difference") == -1
    assert float(_value(checks.dq_payments_raw_vs_staging(), "difference")) == -15.0


def test_altered_staged_fields_are_caught(spark):
    def alter(stg):
        stg["order_items"] = stg["order_items"].withColumn(
            "gross_item_value",
            F.when(F.col("order_id") == "o1", F.col("gross_item_value") + 1).otherwise(F.col("gross_item_value")),
        )
        stg["orders"] = stg["orders"].withColumn(
            "is_late_delivery",
            F.when(F.col("order_id") == "o2", F.lit(0)).otherwise(F.col("is_late_delivery")),
        )
        return stg

    checks = _checks(spark, staging_edit=alter)
    assert _value(checks.dq_gross_value(), "inconsistent_gross_item_rows") == 2
    assert _value(checks.dq_late_flag(), "inconsistent_late_delivery_rows") == 1
    assert _value(checks.dq_delivery_label(), "inconsistent_delivery_classification") == 1


def test_repeated_calendar_day_is_reported(spark):
    def repeat_day(model):
        model["dim_date"] = model["dim_date"].unionByName(model["dim_date"].limit(1))
        return model

    assert _checks(spark, model_edit=repeat_day).dq_dup_date().count() == 1


def test_suite_reports_failures_without_stopping(spark):
    text = GOLDEN_CSV["customers"] + "c1,u1,North Port,AA\n"
    rows = {r.check: (r.deviation, r.passed) for r in _checks(spark, {"customers": text}).deviations().collect()}
    assert len(rows) == 26
    assert rows["dq_dup_customer"] == (1, False)
    assert rows["dq_items_staging_vs_fact"][1] is False
    assert rows["dq_dup_seller"] == (0, True)


@pytest.mark.parametrize("empty", ["shop_orders"])
def test_empty_orders_give_empty_calendar_and_facts(spark, empty):
    header = GOLDEN_CSV[empty].splitlines()[0] + "\n"
    layers = Layers(spark, golden_raw(spark, {empty: header}))
    assert layers.tables["dim_date"].count() == 0
    assert layers.tables["fact_sales"].count() == 0
    rng = _checks(spark, {empty: header}).dq_calendar_range().collect()[0]
    assert rng.first_calendar_date is None
