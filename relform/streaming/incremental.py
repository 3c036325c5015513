"""Incremental maintenance of normalized tables from a stream of raw rows.

Raw rows arrive as files in a folder (in ``src_line`` order).  Structured
Streaming's state store drops any ``src_line`` seen before, in any batch, and
each micro-batch is applied with ``foreachBatch``:

* items and patients get ids continuing the current maximum, in ``src_line`` order,
* customers are upserted by key, the row with the smallest ``src_line`` winning,
* dimension values seen are recorded so ids can be assigned over all of them.

Each micro-batch is checkpointed once so the stateful read is not repeated,
writes only its own folder (``.../batch=<id>``), replacing it if
the batch is replayed after a failure, and reads only folders of earlier
batches.  Together with the query checkpoint this makes a restart resume with
no loss and no repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relform.operators.entities import keep_first
from relform.operators.keys import dim_sorted, with_row_ids
from relform.plans.encounters import PATIENT_COLUMNS, filled_stays, patient_fields
from relform.plans.sales import TABLE_COLUMNS, kept_lines, typed_lines
from relform.runtime import materialize, read_if_present
from relform.sources.tables import ICU_ROWS, INVOICE_ROWS

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when there are none yet)."""
    df = read_if_present(lambda: spark.read.parquet(path))
    return None if df is None else df.where(F.col("batch") < batch_id).drop("batch")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _max_or_zero(df: DataFrame | None, col: str) -> int:
    if df is None:
        return 0
    return df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0]


def _start(
    spark: SparkSession,
    source_dir: str,
    schema,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    files_per_batch: int,
) -> StreamingQuery:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != _ROCKSDB:
        # Seen keys live in RocksDB on local disk, not on the JVM heap.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    lines = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
        .dropDuplicates(["src_line"])
    )
    return (
        lines.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- sales items

def stream_sales_items(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Append invoice items for new lines with a customer; ids continue in src_line order."""
    items_path = f"{sink_dir.rstrip('/')}/invoice_items"

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = materialize(kept_lines(typed_lines(batch)))
        start = _max_or_zero(_earlier(spark, items_path, batch_id), "item_id") + 1
        items = with_row_ids(kept, ["src_line"], "item_id", start=start)
        _write_batch(items.select(*TABLE_COLUMNS["invoice_items"], "src_line"), items_path, batch_id)

    return _start(spark, source_dir, INVOICE_ROWS, checkpoint, handle, files_per_batch)


def read_sales_items(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir.rstrip('/')}/invoice_items").select(*TABLE_COLUMNS["invoice_items"])


# ---------------------------------------------------------------- sales customers

def stream_sales_customers(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Upsert customers (first line wins) and record the countries seen."""
    root = sink_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = materialize(kept_lines(typed_lines(batch)))
        firsts = keep_first(kept, ["customer_id"], "src_line", ["country"])
        known = _earlier(spark, f"{root}/customers", batch_id)
        if known is not None:
            current = keep_first(known, ["customer_id"], "src_line", ["country"])
            firsts = firsts.join(
                current.select("customer_id", F.col("src_line").alias("__known")), "customer_id", "left"
            ).where(F.col("__known").isNull() | (F.col("src_line") < F.col("__known"))).drop("__known")
        _write_batch(firsts, f"{root}/customers", batch_id)
        _write_batch(kept.select("country").where(F.col("country").isNotNull()).distinct(),
                     f"{root}/countries_seen", batch_id)

    return _start(spark, source_dir, INVOICE_ROWS, checkpoint, handle, files_per_batch)


def read_sales_customers(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Customers with country ids numbered in code-point order over every country seen."""
    root = sink_dir.rstrip("/")
    customers = keep_first(spark.read.parquet(f"{root}/customers").drop("batch"), ["customer_id"], "src_line", ["country"])
    countries = dim_sorted(spark.read.parquet(f"{root}/countries_seen"), "country", "country_id")
    return customers.join(countries, "country", "left").select(*TABLE_COLUMNS["customers"])


# ---------------------------------------------------------------- ICU patients

def stream_icu_patients(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Insert patients on their first stay (ids continue) and insurers on first appearance."""
    root = sink_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stays = materialize(filled_stays(batch))
        ins_known = _earlier(spark, f"{root}/insurers", batch_id)
        ins_new = stays.groupBy("admit_source").agg(F.min("src_line").alias("src_line"))
        if ins_known is not None:
            ins_new = ins_new.join(ins_known.select("admit_source"), "admit_source", "left_anti")
        ins_start = _max_or_zero(ins_known, "id_aseguradora") + 1
        ins_new = with_row_ids(ins_new, ["src_line"], "id_aseguradora", start=ins_start)
        _write_batch(ins_new, f"{root}/insurers", batch_id)

        pat_known = _earlier(spark, f"{root}/patients", batch_id)
        firsts = keep_first(stays, ["patient_id"], "src_line", ["age_years", "genero", "admit_source"])
        if pat_known is not None:
            firsts = firsts.join(pat_known.select("patient_id"), "patient_id", "left_anti")
        start = _max_or_zero(pat_known, "id_paciente") + 1
        _write_batch(with_row_ids(firsts, ["src_line"], "id_paciente", start=start), f"{root}/patients", batch_id)

    return _start(spark, source_dir, ICU_ROWS, checkpoint, handle, files_per_batch)


def read_icu_patients(spark: SparkSession, sink_dir: str) -> DataFrame:
    root = sink_dir.rstrip("/")
    patients = spark.read.parquet(f"{root}/patients").drop("batch")
    insurers = spark.read.parquet(f"{root}/insurers").select("admit_source", "id_aseguradora")
    return patient_fields(patients.join(insurers, "admit_source", "left")).select(*PATIENT_COLUMNS)
