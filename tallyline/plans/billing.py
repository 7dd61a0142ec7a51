"""Billing jobs over invoices and invoice payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import billing, ingest
from tallyline.plans.common import AS_OF, table
from tallyline.session import work_dir
from tallyline.sources.sinks import append_partitioned, read_if_written, spread_by


def invoice_due_dates(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_due_dates(table(spark, root, "invoices"))


def invoice_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    out = billing.invoice_status(table(spark, root, "invoices"),
                                 table(spark, root, "invoice_payments"), as_of)
    return out.select("invoice_id", "paid", "status")


def invoice_stats(spark: SparkSession, root: str, user_id=None, shop_id=None, start=None,
                  end=None) -> DataFrame:
    return billing.invoice_stats(table(spark, root, "invoices"), user_id, shop_id, start, end)


def latest_invoice_number(spark: SparkSession, root: str) -> DataFrame:
    return billing.latest_invoice_number(table(spark, root, "invoices"))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_totals(table(spark, root, "invoices"))


def invoice_payment_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land accepted invoice payments and their events, quarantine the rest, and
    return the decision for every input row."""
    decisions, accepted, rejected, events = billing.ingest_invoice_payments(
        table(spark, root, "invoice_payments"), table(spark, root, "invoices"))
    path = work_dir(spark, "invoice_payment_ingest", out_dir)
    append_partitioned(accepted, f"{path}/invoice_payments", key="id")
    append_partitioned(rejected, f"{path}/invoice_payments_rejected", key="id")
    append_partitioned(events, f"{path}/payment_events", key="event_id")
    return decisions


#: Columns of an invoice that was issued on request.
ISSUED_SCHEMA = ("request_id BIGINT, invoice_id BIGINT, invoice_number STRING, user_id BIGINT, shop_id BIGINT, "
                 "invoice_amount DOUBLE, total_amount DOUBLE, status STRING, payment_terms STRING, "
                 "issue_date TIMESTAMP, due_date TIMESTAMP")


def issue_invoices(spark: SparkSession, root: str, payment_terms: str = "NET_30",
                   out_dir: str | None = None) -> DataFrame:
    """Turn invoicing requests into complete invoices and append them to the issued ones.

    Requests that an earlier run into the same ``out_dir`` invoiced keep their ids and
    numbers, and only new ones are added. Rejected requests are kept apart with the reason.
    """
    requests = table(spark, root, "service_requests").filter(F.col("kind") == "CREATE_INVOICE")
    wanted, rejected = ingest.requested_invoices(requests)
    stored = table(spark, root, "invoices").select("invoice_id", "invoice_number")
    path = work_dir(spark, "issue_invoices", out_dir)
    issued = read_if_written(spark, f"{path}/invoices", ISSUED_SCHEMA)
    if issued is not None:
        wanted = wanted.join(issued.select("request_id"), "request_id", "left_anti")
        stored = stored.unionByName(issued.select("invoice_id", "invoice_number"))
    columns = [part.split()[0] for part in ISSUED_SCHEMA.split(", ")]
    new = billing.complete_invoices(wanted, stored, payment_terms).select(*columns)
    (spread_by(new.withColumn("issue_month", F.date_format("issue_date", "yyyyMM")), "issue_month")
     .write.mode("append").partitionBy("issue_month").parquet(f"{path}/invoices"))
    rejected.write.mode("overwrite").parquet(f"{path}/rejected")
    return spark.read.schema(ISSUED_SCHEMA).parquet(f"{path}/invoices").select(*columns)
