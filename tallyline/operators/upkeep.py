"""Regular upkeep of the marketplace: what has lapsed, what closed accounts left open, and failed checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.math import cents
from tallyline.operators.builders import EVENT_COLUMNS, domain_events, operational_events
from tallyline.operators.events import union_aligned
from tallyline.operators.relations import user_children

#: Stored order states in which something is still to be done.
UNFINISHED_ORDERS = ["PENDING", "PROCESSING", "SHIPPED", "ON_HOLD"]
SETTLED_INVOICES = ["PAID", "CANCELLED", "REFUNDED"]

_LAPSED = ["event_type", "item_id", "event_time", "user_id", "shop_id"]


def _within(time: Column, after, until) -> Column:
    """Later than ``after`` and not later than ``until``, so that adjoining runs share no moment."""
    first, last = (F.lit(str(t)).cast("timestamp") for t in (after, until))
    return (time > first) & (time <= last)


def lapsed_items(invoices: DataFrame, payments: DataFrame, promotions: DataFrame, methods: DataFrame,
                 after, until) -> DataFrame:
    """Invoices that went overdue, promotions that ended and saved cards that expired in a span of time.

    Each row is an item at the moment it lapsed: ``event_type, item_id, event_time,
    user_id, shop_id``. Payments made after an invoice's due date don't undo that it was
    overdue then. The span is applied to the items before anything is joined.
    """
    due = (invoices.filter(~F.col("status").isin("CANCELLED", "REFUNDED") & _within(F.col("due_date"), after, until))
           .select("invoice_id", "due_date", "total_amount", "user_id", "shop_id"))
    paid = (payments.filter(F.col("status") == "COMPLETED").select("invoice_id", "completed_time", "amount")
            .join(due.select("invoice_id", "due_date"), "invoice_id").filter(F.col("completed_time") <= F.col("due_date"))
            .groupBy("invoice_id").agg(F.sum(cents("amount")).alias("_paid")))
    owed = F.coalesce("_paid", F.lit(0).cast("decimal(20,2)"))
    overdue = (due.join(paid, "invoice_id", "left").filter((owed <= 0) & (owed < cents("total_amount")))
               .select(F.lit("INVOICE_OVERDUE").alias("event_type"), F.col("invoice_id").alias("item_id"),
                       F.col("due_date").alias("event_time"), "user_id", "shop_id"))
    ended = (promotions.filter((F.col("status") == "ACTIVE") & _within(F.col("valid_until"), after, until))
             .select(F.lit("PROMOTION_EXPIRED").alias("event_type"), F.col("id").alias("item_id"),
                     F.col("valid_until").alias("event_time"), F.lit(None).cast("bigint").alias("user_id"), "shop_id"))
    dated = F.col("expiry_month").rlike("^(0[1-9]|1[0-2])$") & F.col("expiry_year").rlike("^[0-9]{4}$")
    month = F.when(dated, F.make_date(F.col("expiry_year").try_cast("int"), F.col("expiry_month").try_cast("int"), F.lit(1)))
    expired = (methods.filter(F.col("status") == "ACTIVE")
               .withColumn("_end", F.add_months(month, 1).cast("timestamp")).filter(_within(F.col("_end"), after, until))
               .select(F.lit("PAYMENT_METHOD_EXPIRED").alias("event_type"), F.col("id").alias("item_id"),
                       F.col("_end").alias("event_time"), "user_id", F.lit(None).cast("bigint").alias("shop_id")))
    return overdue.unionByName(ended).unionByName(expired).select(*_LAPSED)


def lapse_events(lapsed: DataFrame) -> DataFrame:
    """One event for each lapsed item, the same on every run."""
    families = {"INVOICE_OVERDUE": ("invoice", "invoice_id"), "PROMOTION_EXPIRED": ("promotion", "promotion_id"),
                "PAYMENT_METHOD_EXPIRED": ("payment_method", "payment_method_id")}
    return union_aligned(*[
        domain_events(lapsed.filter(F.col("event_type") == kind).withColumnRenamed("item_id", column), family, kind, [column])
        for kind, (family, column) in families.items()]).select(*EVENT_COLUMNS)


def closed_account_leftovers(users: DataFrame, shops: DataFrame, methods: DataFrame, orders: DataFrame,
                             invoice_states: DataFrame) -> DataFrame:
    """What users with no active row left open: ``user_id, kind, item_id, closed_time``.

    ``users`` and ``shops`` are snapshot rows of one day, ``invoice_states`` has the
    current status of every invoice.
    """
    closed = (users.groupBy("id").agg(F.bool_or("status").alias("_open"), F.max("deactivated_time").alias("closed_time"))
              .filter(~F.col("_open")).select("id", "closed_time"))
    unpaid = invoice_states.filter(~F.col("status").isin(SETTLED_INVOICES))
    waiting = user_children(closed, orders, "orders").filter(F.col("status").isin(UNFINISHED_ORDERS))
    found = union_aligned(
        user_children(closed, shops, "shops").select(F.col("shop_owner_id").alias("user_id"), F.lit("SHOP").alias("kind"),
                                                     F.col("id").alias("item_id")).distinct(),
        methods.filter(F.col("status") == "ACTIVE").select("user_id", F.lit("PAYMENT_METHOD").alias("kind"), F.col("id").alias("item_id")),
        waiting.select("user_id", F.lit("ORDER").alias("kind"), F.col("id").alias("item_id")),
        unpaid.select("user_id", F.lit("INVOICE").alias("kind"), F.col("invoice_id").alias("item_id")))
    return found.join(closed.withColumnRenamed("id", "user_id"), "user_id").select("user_id", "kind", "item_id", "closed_time")


def audit_findings(orphans: DataFrame, duplicates: DataFrame, violations: DataFrame, imbalances: DataFrame,
                   mismatches: DataFrame) -> DataFrame:
    """Failures of the consistency checks, summed up by check: ``source, finding, failures, affected_tables``."""
    def summed(df: DataFrame, source: str, finding: Column, tables: Column) -> DataFrame:
        return (df.groupBy(finding.alias("finding"), tables.alias("affected_tables")).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(source).alias("source"), "finding", "failures", "affected_tables"))

    def table_of(column: str) -> Column:
        return F.split_part(F.col(column), F.lit("."), F.lit(1))

    broken = orphans.filter("orphans > 0").select(
        F.lit("orphans").alias("source"), F.col("child").alias("finding"), F.col("orphans").alias("failures"),
        F.array_sort(F.array_distinct(F.array(table_of("child"), table_of("parent")))).alias("affected_tables"))
    log = F.array(F.lit("global_events"))
    return (broken.unionByName(summed(duplicates, "duplicate_keys", F.col("key"), F.array(table_of("key"))))
            .unionByName(summed(violations, "lifecycle_violations", F.col("kind"), log))
            .unionByName(summed(imbalances, "reconcile_counts", F.col("check"), log))
            .unionByName(summed(mismatches, "ledger_mismatches", F.lit("stock"), F.array(F.lit("shop_inventory_logs")))))


def corruption_events(findings: DataFrame, detected) -> DataFrame:
    """One event for each finding of an audit made at ``detected``."""
    named = findings.select("source", "finding", "affected_tables", F.lit(str(detected)).cast("timestamp").alias("event_time"),
                            F.struct("source", "finding", "failures").alias("corruption_details"))
    return operational_events(named, "corruption", "DATA_CORRUPTION_DETECTED", ["source", "finding", "event_time"])
