"""Track each order's fulfilment status history, since every order management system refresh overwrites the status.

``order_sightings`` stores a status snapshot per order and extract, so that late-arriving extracts can be merged in
the correct order. ``order_status_history`` holds the status intervals (SCD Type 2) derived from those snapshots.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lag, lead

from storetally.columns import null_to_blank
from storetally.inputs import split_into_deliveries, table_schema
from storetally.scaling import latest_per_key
from storetally.storage import Warehouse, temporary_table


def order_sightings(orders: DataFrame) -> DataFrame:
    """Return one ``status`` snapshot per order and extract, taken from the latest row by ``seq``."""
    statuses = orders.select(
        "order_no",
        "extract_id",
        "seq",
        null_to_blank("section_status_cd").alias("status"),
    )
    return latest_per_key(statuses, ["order_no", "extract_id"], "seq")


def build_status_intervals(snapshots: DataFrame) -> DataFrame:
    """Collapse each order's consecutive snapshots with the same status into one interval.

    The current interval has a null ``to_extract``. An order has at most one snapshot per extract, regardless of its
    source row count, so window partitions stay small.
    """
    by_extract = Window.partitionBy("order_no").orderBy("extract_id")
    flagged = snapshots.withColumn(
        "changed", ~col("status").eqNullSafe(lag("status").over(by_extract))
    )
    numbered = flagged.withColumn(
        "spell_no", count_if("changed").over(by_extract).cast("int")
    )
    intervals = numbered.groupBy("order_no", "spell_no", "status").agg(
        F.min("extract_id").alias("from_extract"), count("*").alias("sightings")
    )
    by_interval = Window.partitionBy("order_no").orderBy("spell_no")
    return intervals.select(
        "order_no",
        "spell_no",
        "status",
        lag("status").over(by_interval).alias("previous_status"),
        "from_extract",
        lead("from_extract").over(by_interval).alias("to_extract"),
        "sightings",
    )


def merge_statuses(orders: DataFrame, warehouse: Warehouse) -> None:
    """Upsert status snapshots and rebuild the history of the affected orders.

    The merge is idempotent and supports out-of-order and partial extracts.
    """
    snapshot_table = warehouse["order_sightings"]
    with temporary_table(order_sightings(orders)) as incoming:
        snapshot_table.upsert(incoming, newer_by="seq")
        warehouse["order_status_history"].upsert(
            build_status_intervals(snapshot_table.matching(incoming))
        )


def get_statuses_as_of(history: DataFrame, extract_id: int) -> DataFrame:
    """Return the status of each order known as of ``extract_id``; ``since`` is the extract where it took effect."""
    is_active = (col("from_extract") <= extract_id) & (
        isnull("to_extract") | (col("to_extract") > extract_id)
    )
    return history.filter(is_active).select(
        "order_no", "status", col("from_extract").alias("since")
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def order_status_history(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Merge the extracts in incremental batches and return the resulting status history.

    The result has one row per order and status interval, with the interval's start and end extracts.
    """
    warehouse = Warehouse.temporary(spark)
    oms_orders = spark.read.schema(table_schema("oms_orders")).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    for batch in split_into_deliveries(oms_orders, deliveries):
        merge_statuses(batch, warehouse)
    return warehouse["order_status_history"].read()


# --- DuckDB reference SQL used by the tests ---------------------------------------------------------------------------

ORDER_STATUS_HISTORY = """
WITH seen AS (
    SELECT order_no, extract_id, arg_max(coalesce(section_status_cd, ''), seq) AS status FROM oms_orders GROUP BY ALL
), starts AS (
    SELECT *, lag(status) OVER w AS previous_status, row_number() OVER w AS place,
        count(*) OVER (PARTITION BY order_no) AS places
    FROM seen WINDOW w AS (PARTITION BY order_no ORDER BY extract_id) QUALIFY status IS DISTINCT FROM previous_status
)
SELECT order_no, (row_number() OVER w)::INT AS spell_no, status, previous_status, extract_id AS from_extract,
    lead(extract_id) OVER w AS to_extract, coalesce(lead(place) OVER w, places + 1) - place AS sightings
FROM starts WINDOW w AS (PARTITION BY order_no ORDER BY extract_id)"""
