"""Account and shop lifecycle facts, the dashboard flow and lifecycle checks.

Account and shop events arrive under three generations of type names and with
ids written as JSON numbers or strings. The ``*_facts`` functions read both and
return typed columns; everything else here is joins and aggregates over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.json import is_json_object, parse_payload, payload_id
from tallyline.operators.events import relabel, stored_names
from tallyline.session import cut_lineage

ACCOUNT_TYPES = ["ACCOUNT_CREATED", "ACCOUNT_DELETED", "ACCOUNT_DEACTIVATED", "ACCOUNT_REACTIVATED"]
SHOP_TYPES = ["SHOP_CREATED", "SHOP_DELETED", "SHOP_DEACTIVATED", "SHOP_REACTIVATED"]


def _parsed() -> Column:
    ok = is_json_object("event_metadata")
    return F.when(ok, parse_payload("event_metadata"))


def account_fields(events: DataFrame, types=ACCOUNT_TYPES) -> DataFrame:
    """Account events with ``account_id`` (payload ``user_id``, else ``fake_user_id``) and ``email``.

    ``events`` may be raw (types are filtered on stored names and relabelled) or
    already clean. A payload that is not a JSON object gives NULL fields.
    """
    kept = relabel(events.filter(F.col("event_type").isin(stored_names(types))))
    p = _parsed()
    return (kept.withColumn("_p", p)
            .withColumn("account_id", payload_id(F.col("_p"), "user_id", "fake_user_id"))
            .withColumn("email", F.col("_p").getItem("email"))
            .drop("_p"))


def shop_fields(events: DataFrame, types=SHOP_TYPES) -> DataFrame:
    """Shop events with ``shop_id``, ``shop_owner_id`` and ``shop_name`` from the payload."""
    kept = relabel(events.filter(F.col("event_type").isin(stored_names(types))))
    p = _parsed()
    return (kept.withColumn("_p", p)
            .withColumn("shop_id", payload_id(F.col("_p"), "shop_id"))
            .withColumn("shop_owner_id", payload_id(F.col("_p"), "shop_owner_id"))
            .withColumn("shop_name", F.col("_p").getItem("shop_name"))
            .drop("_p"))


def _date_range(df: DataFrame, start, end) -> DataFrame:
    """Events dated within ``[start, end]`` (inclusive UTC dates), as a pushable time range."""
    lo = F.lit(str(start)).cast("date").cast("timestamp")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp")
    return df.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))


# Dashboard flow ------------------------------------------------------------------------------

def lifecycle_flow(events: DataFrame, start, end) -> DataFrame:
    """Flow edges ``Users -> Shops | Active | Deleted`` and ``Shops -> Active | Deleted``.

    Users are payload ids of account events and owners of shop events (a NULL
    user forms one group); a user is Deleted with an account deletion in range.
    Shops group by ``(shop_id, owner)`` and are Deleted with a shop deletion. A
    user owning any pair flows to Shops whatever its status; the others flow to
    their own status. Edges count distinct non-null users or shop ids and exist
    whenever a group feeds them, possibly with value 0.
    """
    ranged = _date_range(events, start, end)
    accounts = account_fields(ranged, ["ACCOUNT_CREATED", "ACCOUNT_DELETED"]).select(
        F.col("account_id").alias("user"),
        (F.col("event_type") == "ACCOUNT_DELETED").alias("deleted"))
    shops = shop_fields(ranged, ["SHOP_CREATED", "SHOP_DELETED"]).select(
        "shop_id", F.col("shop_owner_id").alias("user"),
        (F.col("event_type") == "SHOP_DELETED").alias("deleted"))

    pairs = shops.groupBy("shop_id", "user").agg(F.max("deleted").alias("deleted"))
    owners = pairs.select("user").distinct().withColumn("has_shop", F.lit(True))
    users = (accounts.unionByName(shops.select("user", F.lit(False).alias("deleted")))
             .groupBy("user").agg(F.max("deleted").alias("deleted")))
    status = F.when(F.col("deleted"), F.lit("Deleted")).otherwise(F.lit("Active"))

    user_edges = (users.join(owners, users["user"].eqNullSafe(owners["user"]), "left")
                  .select(users["user"],
                          F.when(F.col("has_shop"), F.lit("Shops")).otherwise(status).alias("target"))
                  .groupBy("target").agg(F.countDistinct("user").alias("value"))
                  .select(F.lit("Users").alias("source"), "target", "value"))
    shop_edges = (pairs.select("shop_id", status.alias("target"))
                  .groupBy("target").agg(F.countDistinct("shop_id").alias("value"))
                  .select(F.lit("Shops").alias("source"), "target", "value"))
    return user_edges.unionByName(shop_edges).withColumn("value", F.col("value").cast("bigint"))


FLOW_EDGE_ORDER = [("Users", "Shops"), ("Users", "Active"), ("Users", "Deleted"),
                   ("Shops", "Active"), ("Shops", "Deleted")]


def flow_nodes(edges: DataFrame) -> DataFrame:
    """Number labels from 0 by first appearance and add index columns to each edge.

    Edges are read in the fixed dashboard order, source before target. There are
    at most five edges, so they are gathered into one ordered array (a bounded,
    single-row aggregate); ``array_distinct`` keeps first appearances in order and
    gives the numbering, and the edges are exploded back out. The edges are
    computed once.
    """
    order = F.lit(len(FLOW_EDGE_ORDER))
    for i, (s, t) in reversed(list(enumerate(FLOW_EDGE_ORDER))):
        order = F.when((F.col("source") == s) & (F.col("target") == t), F.lit(i)).otherwise(order)
    gathered = edges.agg(F.sort_array(F.collect_list(
        F.struct(order.alias("k"), "source", "target", "value"))).alias("e"))
    labels = F.array_distinct(F.flatten(F.transform("e", lambda x: F.array(x["source"], x["target"]))))
    return (gathered.select(labels.alias("labels"), F.explode("e").alias("x"))
            .select(F.col("x.source").alias("source"), F.col("x.target").alias("target"),
                    (F.array_position("labels", F.col("x.source")) - 1).cast("int").alias("source_index"),
                    (F.array_position("labels", F.col("x.target")) - 1).cast("int").alias("target_index"),
                    F.col("x.value").alias("value")))


# Identity repair and registries ----------------------------------------------------------------

def _earliest(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key``, ``value`` of the row with the smallest ``(event_time, event_id)``, null if that row has none."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.struct("event_time", "event_id", F.col(value).alias("v"))).alias("_m"))
            .select(F.col(key), F.col("_m.v").alias(alias)))


def resolve_identities(events: DataFrame) -> DataFrame:
    """Closing events with the missing account id, email or shop owner filled in.

    A missing account id comes from the earliest creation with the same email
    (exact text); a missing email from the earliest creation of the id; a missing
    shop owner from the earliest creation of the shop. Ties on time go to the
    smaller event id; no match leaves NULL.
    """
    accounts = account_fields(events, ["ACCOUNT_CREATED", "ACCOUNT_DELETED", "ACCOUNT_DEACTIVATED"])
    created = accounts.filter(F.col("event_type") == "ACCOUNT_CREATED")
    id_by_email = _earliest(created, "email", "account_id", "_id_from_email")
    email_by_id = _earliest(created, "account_id", "email", "_email_from_id")

    closing = (accounts.filter(F.col("event_type").isin("ACCOUNT_DELETED", "ACCOUNT_DEACTIVATED"))
               .dropDuplicates(["event_id"]))
    with_id = (closing.join(id_by_email, "email", "left")
               .withColumn("user_id", F.coalesce("account_id", "_id_from_email")))
    email_by_id = email_by_id.withColumnRenamed("account_id", "user_id")
    resolved_accounts = (with_id.join(email_by_id, "user_id", "left")
                         .select("event_id", "event_time", "event_type", "user_id",
                                 F.coalesce(F.col("email"), F.col("_email_from_id")).alias("email"),
                                 F.lit(None).cast("bigint").alias("shop_id"),
                                 F.lit(None).cast("bigint").alias("shop_owner_id")))

    shops = shop_fields(events, ["SHOP_CREATED", "SHOP_DELETED"])
    owner_by_shop = _earliest(shops.filter(F.col("event_type") == "SHOP_CREATED"),
                              "shop_id", "shop_owner_id", "_owner")
    deleted = (shops.filter(F.col("event_type") == "SHOP_DELETED").dropDuplicates(["event_id"])
               .join(owner_by_shop, "shop_id", "left")
               .select("event_id", "event_time", "event_type",
                       F.lit(None).cast("bigint").alias("user_id"),
                       F.lit(None).cast("string").alias("email"),
                       "shop_id", F.coalesce("shop_owner_id", "_owner").alias("shop_owner_id")))
    return resolved_accounts.unionByName(deleted)


def first_account_creation(events: DataFrame) -> DataFrame:
    """The earliest creation event of each account id; creations without an id dropped."""
    created = account_fields(events, ["ACCOUNT_CREATED"]).filter(F.col("account_id").isNotNull())
    return (created.groupBy(F.col("account_id").alias("user_id"))
            .agg(F.min(F.struct("event_time", "event_id", "email")).alias("_m"))
            .select("user_id", F.col("_m.event_id").alias("event_id"),
                    F.col("_m.event_time").alias("event_time"), F.col("_m.email").alias("email")))


def entity_registry(events: DataFrame) -> DataFrame:
    """Per user and shop: first creation, latest deactivation and latest reactivation."""
    t = F.col("event_type")
    users = account_fields(events).select(
        F.lit("USER").alias("entity_type"), F.col("account_id").alias("entity_id"), "event_time",
        (t == "ACCOUNT_CREATED").alias("c"), t.isin("ACCOUNT_DELETED", "ACCOUNT_DEACTIVATED").alias("d"),
        (t == "ACCOUNT_REACTIVATED").alias("r"))
    shops = shop_fields(events).select(
        F.lit("SHOP").alias("entity_type"), F.col("shop_id").alias("entity_id"), "event_time",
        (t == "SHOP_CREATED").alias("c"), t.isin("SHOP_DELETED", "SHOP_DEACTIVATED").alias("d"),
        (t == "SHOP_REACTIVATED").alias("r"))
    both = users.unionByName(shops).filter(F.col("entity_id").isNotNull())
    return both.groupBy("entity_type", "entity_id").agg(
        F.min(F.when(F.col("c"), F.col("event_time"))).alias("created_time"),
        F.max(F.when(F.col("d"), F.col("event_time"))).alias("deactivated_time"),
        F.max(F.when(F.col("r"), F.col("event_time"))).alias("reactivated_time"))


def lifecycle_violations(events: DataFrame) -> DataFrame:
    """Impossible sequences: shops before or after their owner's life, closures before
    creation, and every shop closure after the first."""
    # Both feed several checks; stored once, the log is scanned once.
    accounts = cut_lineage(account_fields(events, ["ACCOUNT_CREATED", "ACCOUNT_DELETED"]))
    shops = cut_lineage(shop_fields(events, ["SHOP_CREATED", "SHOP_DELETED"]))
    t = F.col("event_type")
    user_life = (accounts.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min(F.when(t == "ACCOUNT_CREATED", F.col("event_time"))).alias("user_created"),
        F.min(F.when(t == "ACCOUNT_DELETED", F.col("event_time"))).alias("user_closed")))
    shop_created_at = (shops.filter((t == "SHOP_CREATED") & F.col("shop_id").isNotNull())
                       .groupBy("shop_id").agg(F.min("event_time").alias("shop_created")))

    shop_creations = shops.filter(t == "SHOP_CREATED").join(
        user_life, shops["shop_owner_id"] == user_life["account_id"], "left")
    before_owner = shop_creations.filter(
        F.col("user_created").isNull() | (F.col("user_created") >= F.col("event_time"))
    ).select("event_id", F.lit("shop_before_owner").alias("kind"), "event_time")
    closed_owner = shop_creations.filter(F.col("user_closed") <= F.col("event_time")).select(
        "event_id", F.lit("closed_owner").alias("kind"), "event_time")

    account_closures = accounts.filter(t == "ACCOUNT_DELETED").join(user_life, "account_id", "left")
    shop_closures = shops.filter(t == "SHOP_DELETED").join(shop_created_at, "shop_id", "left")
    early_user = account_closures.filter(
        F.col("user_created").isNull() | (F.col("user_created") >= F.col("event_time"))
    ).select("event_id", F.lit("closed_before_created").alias("kind"), "event_time")
    early_shop = shop_closures.filter(
        F.col("shop_created").isNull() | (F.col("shop_created") >= F.col("event_time"))
    ).select("event_id", F.lit("closed_before_created").alias("kind"), "event_time")

    w = Window.partitionBy("shop_id").orderBy("event_time", "event_id")
    second = (shops.filter((t == "SHOP_DELETED") & F.col("shop_id").isNotNull())
              .dropDuplicates(["event_id"])
              .withColumn("_n", F.row_number().over(w)).filter(F.col("_n") > 1)
              .select("event_id", F.lit("second_closure").alias("kind"), "event_time"))
    return (before_owner.unionByName(closed_owner).unionByName(early_user)
            .unionByName(early_shop).unionByName(second).dropDuplicates(["event_id", "kind"]))


def cascade_deactivation(events: DataFrame) -> DataFrame:
    """Close each open shop of a closed user at the instant the user closes.

    A user closes at its earliest deletion (payload ``user_id``); a shop belongs
    to the owner on its earliest creation and opens then. Shops opened strictly
    before the closing instant and not deleted at or before it are closed.
    """
    t = F.col("event_type")
    deletions = relabel(events.filter(t.isin(stored_names(["ACCOUNT_DELETED"]))))
    closes = (deletions.withColumn("owner_id", payload_id(_parsed(), "user_id"))
              .filter(F.col("owner_id").isNotNull())
              .groupBy("owner_id").agg(F.min("event_time").alias("closed_time")))
    shops = shop_fields(events, ["SHOP_CREATED", "SHOP_DELETED"]).filter(F.col("shop_id").isNotNull())
    opened = (shops.filter(t == "SHOP_CREATED").groupBy("shop_id")
              .agg(F.min(F.struct("event_time", "event_id", "shop_owner_id")).alias("_m"))
              .select("shop_id", F.col("_m.event_time").alias("opened_time"),
                      F.col("_m.shop_owner_id").alias("owner_id")))
    deleted = (shops.filter(t == "SHOP_DELETED").groupBy("shop_id")
               .agg(F.min("event_time").alias("first_deleted")))
    return (opened.join(closes, "owner_id")
            .filter(F.col("opened_time") < F.col("closed_time"))
            .join(deleted, "shop_id", "left")
            .filter(F.col("first_deleted").isNull() | (F.col("first_deleted") > F.col("closed_time")))
            .select("shop_id", "owner_id", "closed_time"))
