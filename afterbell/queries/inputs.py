"""Shared inputs and default parameters for the queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_substr

from afterbell.operators import returns
from afterbell.operators.instruments import map_tickers_to_regions
from afterbell.operators.requests import get_requested_tickers
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.files import HadoopFiles
from afterbell.sources.landed import find_input_source, read_input
from afterbell.sources.layout import Layout
from afterbell.sources.warehouse import Warehouse

START_MONTH = "2020-01"
END_MONTH = "2025-01"
BENCHMARK = "^ZQ100"
TEST_FROM_YEAR = 2024
ISO_DATE = r"\d{4}-\d{2}-\d{2}"


class QueryInputs:
    """Accessors for the input tables in a data directory and the DataFrames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    def warehouse_for(
        self,
        name: str,
        bucketed: bool = False,
        storage: Mapping[str, Endpoint] | None = None,
        merging: Sequence[str] = (),
    ) -> Warehouse:
        """Create a temporary warehouse with partitioning and bucketing suited to the named table's size and dates.

        The bucket count also accounts for the rows of the `merging` tables, which a job will merge into it.
        """
        size = HadoopFiles(self._spark).size(
            find_input_source(self._spark, self._data_dir, name).path
        )
        df = self.table(name)
        if "line_text" in df.columns:
            df = df.select(
                regexp_substr("line_text", lit(ISO_DATE))
                .try_cast("date")
                .alias("trade_date")
            )
        layout = Layout.fitting(size, df)
        parallelism = self._spark.sparkContext.defaultParallelism
        if bucketed:
            layout = layout.bucketed_for(
                sum(self.table(table_name).count() for table_name in (name, *merging)),
                parallelism,
            )
        return Warehouse.temporary(self._spark, layout, storage)

    def lines(self, name: str) -> DataFrame:
        """Read staged lines, repartitioning to use all cores, as highly compressed files yield too few parse tasks."""
        lines = self.table(name)
        parallelism = self._spark.sparkContext.defaultParallelism
        return (
            lines.repartition(parallelism)
            if lines.rdd.getNumPartitions() < parallelism
            else lines
        )

    def bars(self, also: Sequence[str] = ()) -> DataFrame:
        """Return deduplicated daily bars with open, close and any additional columns listed in `also`."""
        return returns.deduplicate_bars(
            self.table("daily_bars"), (*returns.RETURN_PRICE_COLUMNS, *also)
        )

    def return_rows(self) -> DataFrame:
        return returns.return_rows(self.bars())

    def usable_days(self) -> DataFrame:
        return returns.usable_days(self.bars())

    def instruments(self) -> DataFrame:
        return self.table("instruments")

    def places(self) -> DataFrame:
        return map_tickers_to_regions(self.instruments(), self.table("market_regions"))

    def quotes(self) -> DataFrame:
        return self.table("quote_feed")

    def records(self) -> DataFrame:
        return self.table("instrument_records")

    def fallback(self) -> DataFrame:
        return self.table("fallback_countries")

    def requests(self) -> DataFrame:
        return self.table("run_requests")

    def tickers(self) -> DataFrame:
        """Return the tickers requested by any run."""
        return get_requested_tickers(self.requests())
