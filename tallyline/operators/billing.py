"""Invoices and invoice payments: due dates, status, statistics, numbering, refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.math import cents, money_sum
from tallyline.functions.text import invoice_month, invoice_number, invoice_sequence
from tallyline.operators.builders import build_events
from tallyline.operators.ranking import bucketed_row_number, range_row_number
from tallyline.schemas import PAYMENT_STATUSES, PAYMENT_TERM_DAYS
from tallyline.session import cut_lineage


def term_days(terms_col: str = "payment_terms", custom_col: str = "payment_term_days"):
    expr = F.when(F.col(terms_col) == "CUSTOM", F.coalesce(F.col(custom_col), F.lit(0)))
    for name, days in PAYMENT_TERM_DAYS.items():
        expr = expr.when(F.col(terms_col) == name, F.lit(days))
    return expr.otherwise(F.lit(0))


def invoice_due_dates(invoices: DataFrame) -> DataFrame:
    """Due date = issue date + term days (time of day kept); opening total = amount."""
    return invoices.select(
        "invoice_id",
        (F.col("issue_date") + F.make_dt_interval(days=term_days())).alias("due_date"),
        F.col("invoice_amount").alias("opening_total"))


def completed_paid(payments: DataFrame, key: str) -> DataFrame:
    """Per parent id, the exact sum of COMPLETED payment amounts."""
    return (payments.filter(F.col("status") == "COMPLETED")
            .groupBy(key).agg(money_sum("amount").alias("paid")))


def invoice_status(invoices: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Status as of an instant; the first matching rule wins.

    CANCELLED and REFUNDED stay; completed payments covering the total give PAID;
    any completed payment gives PARTIALLY_PAID (even when late); past due gives
    OVERDUE; otherwise the stored status stays.
    """
    paid = completed_paid(payments, "invoice_id")
    j = invoices.join(paid, "invoice_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0.0)))
    ts = F.lit(str(as_of)).cast("timestamp")
    status = (F.when(F.col("status").isin("CANCELLED", "REFUNDED"), F.col("status"))
              .when(F.col("paid") >= F.col("total_amount"), F.lit("PAID"))
              .when(F.col("paid") > 0, F.lit("PARTIALLY_PAID"))
              .when(ts > F.col("due_date"), F.lit("OVERDUE"))
              .otherwise(F.col("status")))
    return j.select("invoice_id", "user_id", "paid", status.alias("status"))


def invoice_stats(invoices: DataFrame, user_id=None, shop_id=None, start=None, end=None) -> DataFrame:
    """Per shop: count, total, paid and overdue counts, average and all 11 status counts."""
    df = invoices
    if user_id is not None:
        df = df.filter(F.col("user_id") == F.lit(user_id))
    if shop_id is not None:
        df = df.filter(F.col("shop_id") == F.lit(shop_id))
    if start is not None:
        df = df.filter(F.col("issue_date") >= F.lit(str(start)).cast("timestamp"))
    if end is not None:
        df = df.filter(F.col("issue_date") <= F.lit(str(end)).cast("timestamp"))
    counts = [F.count_if(F.col("status") == s).alias(f"_s{i}") for i, s in enumerate(PAYMENT_STATUSES)]
    agg = df.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("invoices"), money_sum("total_amount").alias("total_amount"),
        F.count_if(F.col("status") == "PAID").alias("paid"),
        F.count_if(F.col("status") == "OVERDUE").alias("overdue"), *counts)
    status_map = F.map_from_arrays(
        F.array(*[F.lit(s) for s in PAYMENT_STATUSES]),
        F.array(*[F.col(f"_s{i}").cast("bigint") for i in range(len(PAYMENT_STATUSES))]))
    return agg.select(
        "shop_id", F.col("invoices").cast("bigint"), "total_amount",
        F.col("paid").cast("bigint"), F.col("overdue").cast("bigint"),
        F.coalesce(F.try_divide("total_amount", "invoices"), F.lit(0.0)).alias("average_amount"),
        status_map.alias("status_counts"))


def ingest_invoice_payments(payments: DataFrame, invoices: DataFrame):
    """Accept payments whose invoice exists.

    Returns ``(decisions, accepted, rejected, events)``: one decision row per
    input row, the accepted payments, the rejected ones with a reason, and one
    payment event per accepted payment.
    """
    known = invoices.select("invoice_id").distinct().withColumn("_known", F.lit(True))
    marked = payments.join(known, "invoice_id", "left").withColumn(
        "accepted", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")
    # Stored once: the decisions, both landings and the events are all derived from it.
    marked = cut_lineage(marked.withColumn("reject_reason",
                                           F.when(~F.col("accepted"), F.lit("unknown invoice"))))
    decisions = marked.select("id", "invoice_id", "accepted", "reject_reason")
    accepted = marked.filter("accepted").drop("accepted", "reject_reason")
    rejected = marked.filter(~F.col("accepted")).drop("accepted")
    events = build_events(accepted, "PAYMENT_INITIATED", ["id"],
                          {"payment_id": F.col("id"), "invoice_id": F.col("invoice_id")},
                          time_col="event_time", user_col="user_id")
    return decisions, accepted, rejected, events


def latest_invoice_number(invoices: DataFrame) -> DataFrame:
    """Per ``yyyyMM`` prefix, the well-formed number with the greatest numeric sequence."""
    df = invoices.select(invoice_month("invoice_number").alias("month"),
                         invoice_sequence("invoice_number").alias("_seq"), "invoice_number")
    return (df.filter(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.max_by("invoice_number", F.struct("_seq", "invoice_number")).alias("invoice_number")))


def assign_invoice_numbers(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Number new invoices per issue month, continuing from the month's highest existing
    sequence (compared as numbers), in ``(issue_date, invoice_id)`` order.

    Numbering runs within (month, hour) with per-hour offsets, so a busy month is
    never sorted in one task.
    """
    highest = (existing.select(invoice_month("invoice_number").alias("month"),
                               invoice_sequence("invoice_number").alias("_seq"))
               .filter(F.col("month").isNotNull())
               .groupBy("month").agg(F.max("_seq").alias("_base")))
    monthly = new.withColumn("month", F.date_format("issue_date", "yyyyMM"))
    ranked = bucketed_row_number(monthly, ["issue_date", "invoice_id"], F.date_trunc("hour", "issue_date"),
                                 partition_cols=["month"], out="_n")
    return (ranked.join(highest, "month", "left")
            .select("invoice_id",
                    invoice_number(F.col("month"),
                                   F.coalesce(F.col("_base"), F.lit(0)).cast("bigint") + F.col("_n"))
                    .alias("invoice_number")))


def complete_invoices(new: DataFrame, existing: DataFrame, payment_terms: str = "NET_30",
                      order_key: str = "request_id") -> DataFrame:
    """``new`` (``order_key``, ``issue_date``, ``invoice_amount``, ...) as full invoices.

    They get an id behind the highest existing one, the next numbers of their issue
    month in ``(issue_date, order_key)`` order, DRAFT as status, the amount as total,
    and a due date by ``payment_terms``. Rows are put in order once, by range, and
    both ids and numbers follow from that. The result is stored, so that appending
    it to the table of ``existing`` invoices can't change it.
    """
    placed = (range_row_number(new, ["issue_date", order_key], out="_place")
              .withColumn("_month", F.date_format("issue_date", "yyyyMM")))
    starts = placed.groupBy("_month").agg(F.min("_place").alias("_start"))
    used = (existing.select(invoice_month("invoice_number").alias("_month"), invoice_sequence("invoice_number").alias("_seq"))
            .filter(F.col("_month").isNotNull()).groupBy("_month").agg(F.max("_seq").cast("bigint").alias("_used")))
    last_id = existing.agg(F.max("invoice_id")).first()[0] or 0
    sequence = F.col("_place") - F.col("_start") + 1 + F.coalesce("_used", F.lit(0))
    terms = F.lit(payment_terms)
    return cut_lineage(
        placed.join(starts, "_month").join(used, "_month", "left")
        .withColumns({"payment_terms": terms, "payment_term_days": F.lit(None).cast("int")})
        .select(*new.columns, (F.col("_place") + last_id).alias("invoice_id"),
                invoice_number(F.col("_month"), sequence).alias("invoice_number"),
                F.col("invoice_amount").alias("total_amount"), F.lit("DRAFT").alias("status"), "payment_terms",
                (F.col("issue_date") + F.make_dt_interval(days=term_days())).alias("due_date")))


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Total = amount + tax - discount (NULLs as 0) in exact cents; ``differs`` from stored."""
    zero = F.lit(0).cast("decimal(20,2)")
    total = (cents("invoice_amount") + F.coalesce(cents("tax_amount"), zero)
             - F.coalesce(cents("discount_amount"), zero)).cast("double")
    return invoices.select("invoice_id", total.alias("total"),
                           (total != F.col("total_amount")).alias("differs"))


def apply_refunds(payments: DataFrame, requests: DataFrame, order_col: str | None = None) -> DataFrame:
    """Apply refund requests ``(payment_id, amount[, order_col])`` to payments.

    Only COMPLETED payments qualify; a NULL or 0 amount refunds in full; more
    than was paid, or a negative amount, is rejected. A payment is refunded
    once: the first qualifying request wins and later ones find it no longer
    completed. Accepted rows get REFUNDED or PARTIALLY_REFUNDED and the amount.
    """
    p = payments.select(F.col("id").alias("payment_id"), F.col("amount").alias("_paid"),
                        F.col("status").alias("_status"))
    r = requests.join(p, "payment_id", "left")
    requested = F.col("amount")
    full = requested.isNull() | (requested == 0)
    refund = F.when(full, F.col("_paid")).otherwise(requested)
    reason = (F.when(F.coalesce(F.col("_status"), F.lit("")) != "COMPLETED", F.lit("not completed"))
              .when(~full & (requested < 0), F.lit("negative amount"))
              .when(~full & (requested > F.col("_paid")), F.lit("exceeds payment")))
    r = r.withColumn("_reason", reason).withColumn("_refund", refund)
    order = [F.col(order_col)] if order_col else []
    w = Window.partitionBy("payment_id", F.col("_reason").isNull()).orderBy(*order, F.col("_refund"))
    r = r.withColumn("_n", F.row_number().over(w))
    reason = F.when(F.col("_reason").isNull() & (F.col("_n") > 1), F.lit("not completed")).otherwise(F.col("_reason"))
    r = r.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    status = F.when(F.col("accepted"),
                    F.when(F.col("_refund") == F.col("_paid"), F.lit("REFUNDED"))
                    .otherwise(F.lit("PARTIALLY_REFUNDED"))).otherwise(F.col("_status"))
    return r.select("payment_id", "accepted", status.alias("status"),
                    F.when(F.col("accepted"), F.col("_refund")).alias("refund_amount"),
                    "reject_reason", *([order_col] if order_col else []))


def refund_events(outcomes: DataFrame, payments: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One PAYMENT_REFUNDED event per accepted refund."""
    src = (outcomes.filter("accepted")
           .join(payments.select(F.col("id").alias("payment_id"), "user_id", time_col), "payment_id"))
    return build_events(src, "PAYMENT_REFUNDED", ["payment_id"],
                        {"payment_id": F.col("payment_id"), "amount": F.col("refund_amount")},
                        time_col=time_col, user_col="user_id")
