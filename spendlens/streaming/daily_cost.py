"""Daily cost per account and product code, maintained from billing files read
as a stream.

Billing files arrive over time and can carry late rows for days already
reported. The stream keeps running totals per (usage_date, account, product
code) in the state store, with no watermark, so a late row always updates its
day. Each micro-batch emits only the changed totals (update mode), and
``foreachBatch`` upserts them into a table partitioned by ``usage_date``,
replacing just the touched date partitions. Totals are replaced, never
incremented, so replaying a batch after a failure writes the same values:
a restart from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.money import SUM_TYPE, cost_or_zero
from spendlens.operators.filters import filter_usage
from spendlens.session import ensure_utc, new_output_dir, remove_own_folder
from spendlens.sources import schemas
from spendlens.sources.tables import conform_billing, modified_at

KEYS = ["usage_date", "account_id", "product_code"]


def daily_totals(billing: DataFrame) -> DataFrame:
    """Running cost and row count per day, account and product code (batch or stream)."""
    u = filter_usage(conform_billing(billing), "adjustments")
    return (u.groupBy(F.col("usage_date"), F.col("line_item_usage_account_id").alias("account_id"),
                      F.col("line_item_product_code").alias("product_code"))
            .agg(F.sum(cost_or_zero()).cast(SUM_TYPE).alias("cost"), F.count(F.lit(1)).alias("rows")))


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None when nothing is there yet; a table that can't be read fails."""
    return None if modified_at(spark, path) is None else spark.read.parquet(path)


def upsert_daily(spark: SparkSession, updates: DataFrame, table_path: str) -> None:
    """Replace the rows of ``updates``' keys in the date-partitioned table.

    Only the dates present in the batch are read and rewritten. The merged
    rows are first written to a staging table of this batch, so the final
    write never reads the files it replaces; the batch removes its own staging
    table once the overwrite has committed.
    """
    updates = updates.select(*KEYS, "cost", "rows")
    existing = _read_table(spark, table_path)
    staging = None
    if existing is None:
        merged = updates
    else:
        dates = updates.select("usage_date").distinct()
        old = existing.select(*KEYS, "cost", "rows").join(F.broadcast(dates), "usage_date", "left_semi")
        cond = [old[k].eqNullSafe(updates[k]) for k in KEYS]
        staging = new_output_dir(spark, "daily_cost_staging")
        old.join(updates, cond, "left_anti").unionByName(updates).write.parquet(staging)
        merged = spark.read.parquet(staging)
    # Totals are small (days x accounts x products): one writer per date keeps
    # each date partition to one file.
    (merged.repartition("usage_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_date").parquet(table_path))
    if staging is not None:
        remove_own_folder(spark, staging)


def start_daily_cost_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                            file_pattern: str = "*.parquet", files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream over billing files in ``source_dir`` matching ``file_pattern``."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schemas.BILLING_RAW).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = daily_totals(reader.parquet(source_dir))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, _id: upsert_daily(spark, batch, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


DAILY_SCHEMA = "usage_date date, account_id string, product_code string, cost decimal(38,10), rows bigint"


def read_daily_costs(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table in its published column order (empty before any batch)."""
    existing = _read_table(spark, table_path)
    if existing is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return existing.select(*KEYS, "cost", "rows")


def stream_source(spark: SparkSession, location: str) -> tuple[str, str]:
    """Folder and file pattern to stream a billing location from: a folder of
    Parquet files streams all of them; a single file streams just that file."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return location, "*.parquet"
    return jvm_path.getParent().toString(), jvm_path.getName()
