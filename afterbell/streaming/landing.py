"""Read landing directories as streams and replay stored tables through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from afterbell.schemas import INPUT_TABLES
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.files import HadoopFiles
from afterbell.sources.landed import read_input
from afterbell.sources.scratch import create_scratch_dir

NUM_REPLAY_DELIVERIES = 3


def read_landing_stream(
    spark: SparkSession,
    source: str | Endpoint,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively stream files (Parquet by default) from a landing directory, using an input table's schema."""
    endpoint = source if isinstance(source, Endpoint) else Endpoint(path=source)
    reader = spark.readStream.schema(INPUT_TABLES[table]).option(
        "recursiveFileLookup", "true"
    )
    # By default Spark ignores files over a week older than the newest one, which could skip a copied backfill.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.options(**endpoint.read_options).load(endpoint.path, endpoint.format)


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    num_deliveries: int = NUM_REPLAY_DELIVERIES,
) -> None:
    """Replay stored tables, complete and unmodified, as input streams for the job started by `start_query`.

    Runs arrive out of order across several deliveries. After each delivery the job resumes from its
    checkpoint, processes the available data and stops, as it does under a scheduler.
    """
    fs = HadoopFiles(spark)
    scratch_dir = create_scratch_dir(spark)
    for table in tables:
        delivery = pmod(xxhash64(lit(table), "run_id"), lit(num_deliveries))
        df = read_input(spark, data_dir, table).withColumn("delivery", delivery)
        df.write.partitionBy("delivery").parquet(f"{scratch_dir}/waiting/{table}")
        fs.make_folder(f"{scratch_dir}/landed/{table}")
    for delivery in range(num_deliveries):
        for table in tables:
            staging_path = f"{scratch_dir}/waiting/{table}/delivery={delivery}"
            if fs.exists(staging_path):
                fs.move(staging_path, f"{scratch_dir}/landed/{table}/{delivery}")
        start_query(
            *(
                read_landing_stream(spark, f"{scratch_dir}/landed/{table}", table)
                for table in tables
            )
        ).awaitTermination()
    fs.remove(scratch_dir)
