from datetime import datetime

from pyspark.sql import Row

from tallyline.operators import lifecycle
from tallyline.plans import dashboard


def _events(spark, rows):
    schema = ("event_id string, event_time timestamp, event_type string, event_metadata string, "
              "caller_entity_id bigint, user_id bigint, extra_data string")
    return spark.createDataFrame([Row(*r, None, None, None) for r in rows], schema)


def _acc(eid, ts, typ, user):
    return (eid, ts, typ, f'{{"user_id": {user}, "email": "u{user}@example.com"}}')


def _shop(eid, ts, typ, owner, shop):
    owner_text = "null" if owner is None else owner
    return (eid, ts, typ, f'{{"shop_id": {shop}, "shop_owner_id": {owner_text}}}')


def hand_log(spark):
    """A made-up lifecycle log: four accounts, two shops, one shop deletion without its owner."""
    d = datetime
    return _events(spark, [
        _acc("e1", d(2024, 1, 1, 9), "ACCOUNT_CREATED", 1),
        _acc("e2", d(2024, 1, 1, 10), "ACCOUNT_CREATED", 2),
        _shop("e3", d(2024, 1, 1, 11), "SHOP_CREATED", 1, 1),
        _acc("e4", d(2024, 1, 1, 23, 59, 59, 999999), "ACCOUNT_CREATED", 3),
        _shop("e5", d(2024, 1, 2), "SHOP_CREATED", 1, 2),
        _acc("e6", d(2024, 1, 2, 8), "ACCOUNT_DELETED", 2),
        _shop("e7", d(2024, 1, 2, 12), "SHOP_DELETED", 1, 1),
        _shop("e8", d(2024, 1, 4, 7), "SHOP_DELETED", None, 2),
        _acc("e9", d(2024, 1, 4, 9), "ACCOUNT_CREATED", 4),
    ])


def test_flow_on_hand_log(spark):
    edges = lifecycle.lifecycle_flow(hand_log(spark), "2024-01-01", "2024-01-04")
    got = {(r.source, r.target): r.value for r in edges.collect()}
    assert got == {("Users", "Shops"): 1, ("Users", "Active"): 2, ("Users", "Deleted"): 1,
                   ("Shops", "Active"): 1, ("Shops", "Deleted"): 2}


def test_flow_nodes_numbering(spark, root):
    nodes = dashboard.flow_nodes(spark, root).collect()
    index = {}
    for r in nodes:
        index[r.source] = r.source_index
        index[r.target] = r.target_index
    assert index["Users"] == 0 and index["Shops"] == 1
    assert sorted(index.values()) == list(range(len(index)))
