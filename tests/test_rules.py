"""Test the validation rules enforced during table writes."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from afterbell.plans import refresh, specs
from afterbell.sources.layout import Layout, TableSpec
from afterbell.sources.rules import (
    ValidationRule,
    RuleViolationError,
    ValidationCounts,
    enforce_required_column,
)
from afterbell.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows

PRICES_SPEC = TableSpec("prices", "ticker string, price double", ("ticker",))


def prices(spark, *values):
    return spark.createDataFrame(
        [(f"T{i}", value) for i, value in enumerate(values)], PRICES_SPEC.columns
    )


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_violations_are_counted_once_and_fail_write_above_tolerance(spark, warehouse):
    table = warehouse.table(PRICES_SPEC)
    rules = [ValidationRule("a bad price", col("price") > 0, tolerance=0.5)]
    assert table.replace(
        prices(spark), rules=rules
    ).isEmpty() and table.tally() == ValidationCounts(0, {"a bad price": 0})
    committed_rows = collect_sorted_rows(
        table.replace(prices(spark, 1.0, -1.0, None, 2.0), rules=rules)
    )
    dirs_before = warehouse.files.names(warehouse.folder("tables", "prices"))
    with pytest.raises(
        RuleViolationError, match="2 of 3 rows have a bad price; 50.00% may"
    ):
        table.replace(prices(spark, 1.0, -1.0, None), rules=rules)
    assert collect_sorted_rows(
        warehouse.read("prices")
    ) == committed_rows and table.tally() == ValidationCounts(4, {"a bad price": 2})
    assert warehouse.files.names(warehouse.folder("tables", "prices")) == dirs_before


def test_strict_rule_reports_invalid_row_and_validates_only_written_rows(
    spark, warehouse
):
    table = warehouse.table(PRICES_SPEC)
    rules = [ValidationRule("a bad price", col("price") > 0)]
    with pytest.raises(
        RuleViolationError,
        match='^a row has a bad price: {"ticker":"T1","price":-1.0}$',
    ):
        table.replace(prices(spark, 1.0, -1.0), rules=rules)
    assert not table.exists()
    filtered_df = prices(spark, 1.0, -1.0).join(prices(spark, 0.0), "ticker", "semi")
    assert collect_sorted_rows(table.replace(filtered_df, rules=rules)) == [("T0", 1.0)]


@pytest.mark.parametrize("layout", [Layout(), Layout(buckets=2)])
def test_instrument_unique_key_is_enforced_without_extra_spark_job(
    spark, warehouse, table_of, layout
):
    warehouse = Warehouse(spark, warehouse.namespace, warehouse.location, layout)
    instruments = table_of("instruments", [["A", "One", None], ["B", "Two", None]])

    def load_without_validation():
        warehouse.table(specs.INSTRUMENTS).replace(
            refresh.stage_as_external(warehouse, specs.INSTRUMENTS, instruments)
        )

    assert count_spark_jobs(
        spark, lambda: refresh.load_instruments(warehouse, instruments)
    ) == count_spark_jobs(spark, load_without_validation)
    with pytest.raises(RuleViolationError, match="the same Ticker as another"):
        refresh.load_instruments(warehouse, instruments.withColumn("ticker", lit("A")))
    assert collect_sorted_rows(warehouse.read("instruments")) == collect_sorted_rows(
        instruments
    )


def test_null_in_required_column_raises_on_read(spark):
    assert collect_sorted_rows(
        enforce_required_column(prices(spark, 1.0), "price")
    ) == [("T0", 1.0)]
    with pytest.raises(PySparkException, match="no price"):
        enforce_required_column(prices(spark, 1.0, None), "price").collect()
