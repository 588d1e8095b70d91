"""Load deliveries of bars with schema evolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StringType

from afterbell.operators.quotes import extra_columns
from afterbell.plans import specs, updates
from afterbell.schemas import from_published
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.matching import deduplicate_in_buckets
from afterbell.sources.rules import ValidationRule
from afterbell.sources.warehouse import Warehouse


def load_delivery(
    warehouse: Warehouse, delivery: Endpoint, rules: Sequence[ValidationRule] = ()
) -> DataFrame:
    """Upsert a delivery into the bar table, creating the table if needed, and return its contents.

    A delivery has the published bar columns in any order, plus any extra columns. New columns are added to the table
    and read as null for existing rows, which are not rewritten. A delivered bar overwrites the entire stored row, so
    columns missing from the delivery become null. Reloading the same delivery writes no bars.

    Exact duplicates are dropped. A null key, conflicting rows for one key, or a violation of `rules` rejects the whole
    delivery before any row or column is added. If the table is bucketed, the delivery is compared and merged per
    bucket, without shuffling the stored bars.
    """
    bar_table = warehouse.table(specs.BARS)
    is_initial_load = not bar_table.exists()
    string_columns = (
        ()
        if is_initial_load
        else [
            field.name
            for field in bar_table.extra_columns()
            if field.dataType == StringType()
        ]
    )
    delivery_df = delivery.read(
        warehouse.spark, specs.BARS.columns, extra=True, as_text=string_columns
    )
    deduplicated_df = deduplicate_in_buckets(
        delivery_df, "Ticker", bar_table.buckets, DataFrame.distinct
    )
    extra_schema = extra_columns(from_published(deduplicated_df))

    target_table = (
        bar_table if is_initial_load else warehouse.table(specs.DELIVERED_BARS)
    )
    not_null_rules = [
        ValidationRule(f"no {name}", isnotnull(name)) for name in specs.PUBLISHED_KEY
    ]
    validated_df = target_table.replace(
        deduplicated_df,
        extra_schema,
        [*not_null_rules, target_table.unique_key(), *rules],
    )
    if not is_initial_load:
        log_spec = specs.DELIVERED_CHANGES if bar_table.buckets else specs.BAR_CHANGES
        updates.merge_changes(
            warehouse,
            updates.log_changes(
                warehouse, from_published(validated_df), extra_schema, log=log_spec
            ),
        )
    return bar_table.read()
