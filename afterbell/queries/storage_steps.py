"""Individual storage steps of a refresh. Each round-trips stored rows to validate a storage location."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.operators import returns
from afterbell.plans import refresh, specs, updates
from afterbell.queries.inputs import QueryInputs
from afterbell.queries.shared_sql import (
    PUBLISHED_VALUE_COLUMNS,
    RETURN_TABLE,
    WITH_STORED,
)
from afterbell.schemas import INPUT_TABLES, PUBLISHED_BAR_NAMES, to_published
from afterbell.sources import staging
from afterbell.sources.landed import find_input_source
from afterbell.sources.rules import enforce_required_column
from afterbell.sources.warehouse import Warehouse

_BARS = f'SELECT ticker AS Ticker, trade_date AS "Date", {PUBLISHED_VALUE_COLUMNS} FROM daily_bars'
_INSTRUMENTS = (
    "SELECT ticker AS Ticker, short_name AS Name, country AS Country FROM instruments"
)


def _read_published_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_published(
        QueryInputs(spark, data_dir).table("daily_bars").select(*PUBLISHED_BAR_NAMES)
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored bars to CSV staging files and read them back."""
    bars = _read_published_bars(spark, data_dir)
    return staging.read_csv(
        spark, Warehouse.temporary(spark).stage("bars", bars), bars.schema
    )


CSV_SINK_SQL = _BARS


def csv_external_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged bars through an external table whose schema is inferred from the CSV files."""
    warehouse = Warehouse.temporary(spark)
    staging_dir = warehouse.stage("bars", _read_published_bars(spark, data_dir))
    return warehouse.expose(
        "bars",
        staging_dir,
        staging.infer_csv_schema(spark, staging_dir, text_columns=["Ticker"]),
    )


CSV_EXTERNAL_INFERRED_SQL = _BARS


def csv_external_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged instruments through an external table with an explicit schema and a required ticker."""
    instruments = QueryInputs(spark, data_dir).instruments()
    staged = refresh.stage_as_external(
        Warehouse.temporary(spark), specs.INSTRUMENTS, instruments
    )
    return enforce_required_column(staged, "Ticker")


CSV_EXTERNAL_DECLARED_SQL = _INSTRUMENTS


def drop_table_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, recreate and read the external instruments table. Dropping it leaves the staged files intact."""
    warehouse = Warehouse.temporary(spark)
    schema = refresh.stage_as_external(
        warehouse, specs.INSTRUMENTS, QueryInputs(spark, data_dir).instruments()
    ).schema
    return warehouse.expose(
        specs.INSTRUMENTS.name,
        warehouse.folder("staging", specs.INSTRUMENTS.name),
        schema,
    )


DROP_TABLE_IF_EXISTS_SQL = _INSTRUMENTS


def ctas_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated bars to a table partitioned by date and bucketed by ticker, and read it back."""
    data = QueryInputs(spark, data_dir)
    return updates.init_bar_table(
        data.warehouse_for("daily_bars", bucketed=True), data.table("daily_bars")
    )


CTAS_PARTITIONED_CLUSTERED_SQL = f"SELECT DISTINCT * FROM ({_BARS})"


def ctas_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize deduplicated instruments from an external CSV table as a Parquet snapshot, and read it back."""
    return refresh.load_instruments(
        Warehouse.temporary(spark),
        QueryInputs(spark, data_dir).instruments().distinct(),
    )


CTAS_MATERIALIZE_SQL = f"SELECT DISTINCT * FROM ({_INSTRUMENTS})"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars through the catalog by namespace and table name."""
    warehouse = Warehouse.temporary(spark)
    warehouse.attach(
        "daily_bars",
        find_input_source(spark, data_dir, "daily_bars"),
        INPUT_TABLES["daily_bars"],
    )
    return warehouse.read("daily_bars")


TABLE_SCAN_SQL = "SELECT * FROM daily_bars"


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query mean ratios per country with Spark SQL over the views that the return job registers for analysts."""
    data = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh.register_return_views(
        warehouse, data.table("daily_bars"), data.instruments()
    )
    returns_view, instruments_view = (
        refresh.get_view_name(warehouse, v)
        for v in (refresh.DAILY_RETURNS_VIEW, refresh.INSTRUMENTS_VIEW)
    )
    return spark.sql(f"""
        SELECT country, count(*) AS day_count, avg(intraday) AS mean_intraday, avg(overnight) AS mean_overnight
        FROM {returns_view}
        LEFT JOIN (SELECT DISTINCT ticker, country FROM {instruments_view}) USING (ticker)
        WHERE overnight IS NOT NULL
        GROUP BY country
        """)


SQL_OVER_VIEWS_SQL = f"""{WITH_STORED}
SELECT country, count(*) AS day_count, avg(intraday) AS mean_intraday, avg(overnight) AS mean_overnight
FROM return_rows LEFT JOIN names USING (ticker) GROUP BY country"""


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the return table through 2020, overwrite it with the full history, and read it back."""
    data = QueryInputs(spark, data_dir)
    table = Warehouse.temporary(spark).table(specs.RETURNS)
    table.replace(
        to_published(
            returns.build_return_table(
                data.bars().filter("year(trade_date) <= 2020"), data.instruments()
            )
        )
    )
    return table.replace(
        to_published(returns.build_return_table(data.bars(), data.instruments()))
    )


OVERWRITE_SINK_SQL = f"{WITH_STORED} {RETURN_TABLE}"
