"""Jobs for the regular upkeep of the marketplace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import billing, upkeep
from tallyline.operators import snapshots as snap
from tallyline.plans import commerce, events, quality, snapshots
from tallyline.plans.common import AS_OF, lifecycle_events, table
from tallyline.session import cut_lineage, work_dir
from tallyline.sources.sinks import append_partitioned

#: Span of the shipped sweep for lapsed items.
SWEEP_AFTER, SWEEP_UNTIL = "2025-02-01 00:00:00", "2025-04-01 00:00:00"


def lapse_events(spark: SparkSession, root: str, after=SWEEP_AFTER, until=SWEEP_UNTIL,
                 out_dir: str | None = None) -> DataFrame:
    """Find what lapsed since the last run and record it: overdue invoices, ended promotions, expired cards.

    The next run starts where this one ended. A rerun adds no event twice.
    """
    lapsed = cut_lineage(upkeep.lapsed_items(
        *[table(spark, root, name) for name in ("invoices", "invoice_payments", "shop_promotions", "user_payment_methods")],
        after, until))
    append_partitioned(upkeep.lapse_events(lapsed), f"{work_dir(spark, 'lapse_events', out_dir)}/events", key="event_id")
    return lapsed


def closed_account_leftovers(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """What closed accounts left open: shops, payment methods, orders and unpaid invoices."""
    log = lifecycle_events(spark, root)
    states = billing.invoice_status(table(spark, root, "invoices"), table(spark, root, "invoice_payments"), as_of)
    return upkeep.closed_account_leftovers(snap.last_day_users(log), snap.last_day_shops(log),
                                           table(spark, root, "user_payment_methods"), table(spark, root, "shop_orders"), states)


def integrity_audit(spark: SparkSession, root: str, detected=None, out_dir: str | None = None) -> DataFrame:
    """Run every consistency check, sum up what fails and record one corruption event for each finding.

    ``detected`` is the time of the audit, by default now. Another run for the same
    time adds no event twice.
    """
    findings = cut_lineage(upkeep.audit_findings(
        quality.orphans(spark, root), quality.duplicate_keys(spark, root), events.lifecycle_violations(spark, root),
        snapshots.reconcile_counts(spark, root), commerce.ledger_mismatches(spark, root)))
    if detected is None:
        detected = spark.range(1).select(F.current_timestamp().cast("string")).first()[0]
    append_partitioned(upkeep.corruption_events(findings, detected),
                       f"{work_dir(spark, 'integrity_audit', out_dir)}/events", key="event_id")
    return findings
