"""Run the 21 standard reports as one resumable batch job that writes each result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerline.model import Tables, read_tables
from ledgerline.operators import procurement, products, sales
from ledgerline.session import new_work_folder

# The reports in their presentation order; the position is the report's number.
REPORTS = (
    ("product_units_sold", products.product_units_sold),
    ("product_revenue", products.product_revenue),
    ("customer_days_to_pay", sales.customer_days_to_pay),
    ("supplier_delivery_time", procurement.supplier_delivery_time),
    ("delivery_time_by_state", procurement.delivery_time_by_state),
    ("product_margin", products.product_margin),
    ("products_below_reorder", products.products_below_reorder),
    ("order_value_and_payment_delay", sales.order_value_and_payment_delay),
    ("regional_payment_delay", sales.regional_payment_delay),
    ("monthly_revenue", sales.monthly_revenue),
    ("top_revenue_months", sales.top_revenue_months),
    ("supplier_late_orders", procurement.supplier_late_orders),
    ("supplier_spend", procurement.supplier_spend),
    ("supplier_reliability", procurement.supplier_reliability),
    ("employee_orders_placed", procurement.employee_orders_placed),
    ("employee_avg_order_amount", procurement.employee_avg_order_amount),
    ("avg_fulfillment_time", sales.avg_fulfillment_time),
    ("orders_by_customer_state", sales.orders_by_customer_state),
    ("slowest_paying_customers", sales.slowest_paying_customers),
    ("payment_delay_by_state", sales.payment_delay_by_state),
    ("customer_revenue", sales.customer_revenue),
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("number", T.IntegerType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _finished(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored result at ``path`` if a previous run completed it (its success marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").count()
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_reports(tables: Tables, out_dir: str, refresh: bool = False) -> DataFrame:
    """Run every report in order, writing each to ``<out_dir>/<key>``; record one status row each.

    A report that fails is recorded with its error and the run goes on. A report whose
    result is already complete under ``out_dir`` is reused, even if its tables are gone, unless ``refresh`` is set, so a
    stopped run resumes where it left off. The status table goes to ``<out_dir>/_status``.
    Only the 21 status rows pass through the driver.
    """
    spark = SparkSession.active()
    rows = []
    for number, (key, report) in enumerate(REPORTS, start=1):
        path = f"{out_dir.rstrip('/')}/{key}"
        try:
            stored = None if refresh else _finished(spark, path)
            if stored is None:
                report(tables).write.mode("overwrite").parquet(path)
                stored = spark.read.parquet(path)
            n = stored.count()
            rows.append((number, key, "ok" if n else "empty", n, None))
        except Exception as exc:  # a failed report must not stop the others
            rows.append((number, key, "error", None, f"{type(exc).__name__}: {exc}"))
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    status.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_status")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_status").orderBy("number")


def run_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all reports over the tables in ``folder`` into a new shared output folder."""
    return run_reports(read_tables(spark, folder), new_work_folder(spark, "reports"))
