"""Input datasets, each a folder with one ``<name>.parquet`` file or folder per table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.session import configure
from eventmill.sources.folders import Folder

# Topic name -> the table that holds its recorded messages.
TOPIC_TABLES = {"json": "topic_messages", "avro": "avro_messages"}

MIN_REPARTITION_BYTES = 2**19
ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its stored schema."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def load_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table whose rows are expensive to decode or encode, repartitioning if needed.

    A table that fits in one Parquet row group would be read and decoded by a single task, so it is
    repartitioned across all cores unless tiny. The scan splits larger tables without a shuffle.
    """
    df = load(spark, data_dir, name)
    if (
        MIN_REPARTITION_BYTES
        <= Folder(spark, table_path(data_dir, name)).size()
        <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def load_topics(
    spark: SparkSession, data_dir: str, loader: Callable = load
) -> DataFrame:
    """Union the JSON and Avro messages, adding a ``topic`` column to distinguish them."""
    json_messages, avro_messages = (
        loader(spark, data_dir, table).select(F.lit(topic).alias("topic"), "*")
        for topic, table in TOPIC_TABLES.items()
    )
    return json_messages.unionByName(avro_messages)


def load_run_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the validation runs, check results and metric responses."""
    runs = load(spark, data_dir, "validation_runs")
    checks = load(spark, data_dir, "check_results")
    return runs, checks, load_spread(spark, data_dir, "metric_responses")
