"""Load externally staged CSV files. Invalid lines are quarantined with a reason instead of failing the load."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from afterbell.operators.staged_lines import judge_bar_lines, judge_instrument_lines
from afterbell.plans import specs
from afterbell.plans.branches import run_in_parallel
from afterbell.plans.refresh import build_returns, load_instruments, stage_as_external
from afterbell.schemas import BAR_KEY, to_published
from afterbell.sources.layout import TableSpec
from afterbell.sources.scratch import snapshot
from afterbell.sources.staging import read_lines
from afterbell.sources.warehouse import Warehouse


def _quarantine_rejects(
    warehouse: Warehouse, parsed_df: DataFrame, reject_spec: TableSpec
) -> DataFrame:
    """Store the rejected lines and return the valid ones, parsing the files only once."""
    is_valid = col("reason").isNull()
    parsed_df = snapshot(
        parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    warehouse.table(reject_spec).replace(parsed_df.filter(~is_valid))
    return parsed_df.filter(is_valid)


def load_bar_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the staged bars table with the valid lines from bar files.

    Column order varies between files, so the external table points to a copy with a consistent order.
    """
    valid_df = _quarantine_rejects(
        warehouse, judge_bar_lines(lines), specs.REJECTED_BAR_LINES
    )
    external_df = stage_as_external(warehouse, specs.STAGED_BARS, valid_df)
    return warehouse.table(specs.STAGED_BARS).replace(external_df).drop("line_no")


def load_instrument_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the staged instruments table with the valid lines from instrument files."""
    valid_df = _quarantine_rejects(
        warehouse, judge_instrument_lines(lines), specs.REJECTED_INSTRUMENT_LINES
    )
    return load_instruments(warehouse, valid_df, specs.STAGED_INSTRUMENTS)


def _get_latest_lines(valid_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Per key, the last line of the highest run. An aggregate, so repeats collapse before the shuffle."""
    value_columns = valid_df.drop(
        *key_columns, "run_id", "line_no", "line_text", "reason"
    ).columns
    latest_df = valid_df.groupBy(*key_columns).agg(
        F.max(struct("run_id", "line_no", *value_columns)).alias("last")
    )
    return to_published(latest_df.select(*key_columns, "last.*"))


def refresh_from_files(
    warehouse: Warehouse, bar_folder: str, instrument_folder: str
) -> DataFrame:
    """Rebuild the bar, instrument and return tables from two folders of CSV files, and read the return table.

    Each run's file is in a `run_id=<number>` subfolder. Source files are never modified. Rejected lines are stored with
    their run, line number and reason; if a file has an invalid header, all of its lines are rejected.
    """

    def load_table(
        spec: TableSpec,
        key_columns: list[str],
        validate_lines: Callable,
        folder: str,
        reject_spec: TableSpec,
    ) -> None:
        valid_df = _quarantine_rejects(
            warehouse, validate_lines(read_lines(warehouse.spark, folder)), reject_spec
        )
        warehouse.table(spec).replace(_get_latest_lines(valid_df, key_columns))

    load_args = {
        specs.BARS: (
            list(BAR_KEY),
            judge_bar_lines,
            bar_folder,
            specs.REJECTED_BAR_LINES,
        ),
        specs.INSTRUMENTS: (
            ["ticker"],
            judge_instrument_lines,
            instrument_folder,
            specs.REJECTED_INSTRUMENT_LINES,
        ),
    }
    run_in_parallel(
        warehouse.spark,
        {
            spec.name: partial(load_table, spec, *args)
            for spec, args in load_args.items()
        },
    )
    return build_returns(warehouse, has_repeats=False)
