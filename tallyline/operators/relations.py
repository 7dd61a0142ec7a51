"""Relationships between the marketplace tables: children of a parent, a row with
its parent, range joins against a bounds row and user lookup by email or id.

Every join is an equi-join (or a join against a one-row relation) that Catalyst
plans as a hash or sort-merge join; filters on the parent side reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parent of each child column: relationship name -> (child table, column, parent table, column).
RELATIONSHIPS = {
    "order_item.order": ("shop_order_items", "order_id", "shop_orders", "id"),
    "order_item.product": ("shop_order_items", "product_id", "shop_products", "id"),
    "order_payment.order": ("shop_order_payments", "order_id", "shop_orders", "id"),
    "invoice_payment.invoice": ("invoice_payments", "invoice_id", "invoices", "invoice_id"),
    "stock_move.product": ("shop_inventory_logs", "product_id", "shop_products", "id"),
    "promotion_use.promotion": ("shop_promotion_usages", "promotion_id", "shop_promotions", "id"),
    "promotion_use.order": ("shop_promotion_usages", "order_id", "shop_orders", "id"),
    "review.product": ("shop_reviews", "product_id", "shop_products", "id"),
    "review.order": ("shop_reviews", "order_id", "shop_orders", "id"),
    "product.shop": ("shop_products", "shop_id", "shop_snapshots", "id"),
    "order.shop": ("shop_orders", "shop_id", "shop_snapshots", "id"),
    "order.customer": ("shop_orders", "user_id", "user_snapshots", "id"),
    "shop.owner": ("shop_snapshots", "shop_owner_id", "user_snapshots", "id"),
    "invoice.shop": ("invoices", "shop_id", "shop_snapshots", "id"),
    "invoice.user": ("invoices", "user_id", "user_snapshots", "id"),
    "review.author": ("shop_reviews", "user_id", "user_snapshots", "id"),
}


def children_of(parents: DataFrame, child: DataFrame, child_col: str, parent_col: str = "id",
                status: str | None = None, status_col: str = "status") -> DataFrame:
    """Child rows whose ``child_col`` matches a parent's ``parent_col`` (a semi-join),
    optionally only those with ``status_col == status``."""
    keys = parents.select(F.col(parent_col).alias(child_col))
    found = child.join(keys, child_col, "left_semi")
    return found if status is None else found.filter(F.col(status_col) == F.lit(status))


def user_children(users: DataFrame, child: DataFrame, kind: str, status: str | None = None) -> DataFrame:
    """A user's shops (open only, unless ``status`` is given as False), orders
    (optionally of one status) or reviews."""
    if kind == "shops":
        open_only = True if status is None else bool(status)
        keys = users.select(F.col("id").alias("shop_owner_id"))
        found = child.join(keys, "shop_owner_id", "left_semi")
        return found.filter(F.col("status")) if open_only else found
    if kind in ("orders", "reviews"):
        return children_of(users, child, "user_id", "id", status)
    raise ValueError(f"unknown child kind {kind!r}")


def order_children(orders: DataFrame, child: DataFrame) -> DataFrame:
    """An order's items, payments or reviews: child rows whose ``order_id`` is an order's id."""
    return children_of(orders, child, "order_id")


def product_children(products: DataFrame, child: DataFrame, live_only: bool = False) -> DataFrame:
    """A product's reviews or order lines; ``live_only`` keeps lines that are neither
    cancelled nor refunded (a line's status comes from its two flags)."""
    found = children_of(products, child, "product_id")
    if live_only:
        found = found.filter(~F.col("is_cancelled") & ~F.col("is_refunded"))
    return found


def review_votes(reviews: DataFrame, votes: DataFrame, helpful_only: bool | None = None) -> DataFrame:
    """Votes on the given reviews: helpful ones (True), unhelpful ones (False) or all (None)."""
    found = children_of(reviews, votes, "review_id")
    if helpful_only is None:
        return found
    return found.filter(F.col("is_helpful") == F.lit(bool(helpful_only)))


def with_parent(child: DataFrame, parent: DataFrame, relationship: str, prefix: str = "parent_") -> DataFrame:
    """Each child row with its parent's columns (prefixed), along a named relationship;
    a child without a parent keeps NULL parent columns."""
    _, ccol, _, pcol = RELATIONSHIPS[relationship]
    p = parent.select(*[F.col(c).alias(f"{prefix}{c}") for c in parent.columns])
    return child.join(p, child[ccol] == p[f"{prefix}{pcol}"], "left")


def within_bounds(df: DataFrame, bounds: DataFrame, time_col: str = "event_time",
                  lo_col: str = "lo", hi_col: str = "hi", half_open: bool = False) -> DataFrame:
    """Rows whose ``time_col`` lies within the bounds of a one-row relation.

    The bounds relation is broadcast; it must hold a single row, which is checked
    by the aggregate that builds it rather than trusted.
    """
    b = bounds.agg(F.max(lo_col).alias("_lo"), F.max(hi_col).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    upper = (F.col(time_col) < F.col("_hi")) if half_open else (F.col(time_col) <= F.col("_hi"))
    cond = (F.col(time_col) >= F.col("_lo")) & upper & (F.col("_n") == 1)
    return df.join(F.broadcast(b), cond, "inner").drop("_lo", "_hi", "_n")


def resolve_users(identifiers: DataFrame, users: DataFrame, col: str = "identifier") -> DataFrame:
    """Find each identifier's user: by email when it contains an at-sign, else by id.

    Two equi-joins on the distinct identifiers (never an OR join), one per kind;
    equal identifiers resolve alike, so results are joined back on the identifier
    text. ``matches`` counts the users found; ``user_id`` is set only when exactly
    one matches, and ``reject_reason`` says why not otherwise.
    """
    distinct = identifiers.select(F.col(col).alias("_ident")).distinct()
    u = users.select(F.col("id").alias("_uid"), F.col("email").alias("_email"))
    email_hits = (distinct.filter(F.col("_ident").contains("@"))
                  .join(u, F.col("_ident") == F.col("_email"), "left").select("_ident", "_uid"))
    ids = u.select("_uid").distinct()
    id_hits = (distinct.filter(~F.col("_ident").contains("@"))
               .join(ids, F.col("_ident").try_cast("bigint") == F.col("_uid"), "left").select("_ident", "_uid"))
    counted = (email_hits.unionByName(id_hits).groupBy("_ident")
               .agg(F.countDistinct("_uid").alias("matches"), F.min("_uid").alias("_first")))
    out = identifiers.join(counted, identifiers[col] == counted["_ident"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return out.select(
        *[identifiers[c] for c in identifiers.columns], matches.alias("matches"),
        F.when(matches == 1, F.col("_first")).alias("user_id"),
        F.when(matches == 0, F.lit("no such user"))
         .when(matches > 1, F.lit("ambiguous identifier")).alias("reject_reason"))
