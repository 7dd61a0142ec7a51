"""Column helpers: endpoint names, invoice numbers, ids, event types and payloads."""

from __future__ import annotations

import json

import re

from pyspark.sql import functions as F

from tallyline.functions.json import is_json_object, merge_payload, payload, payload_id, parse_payload
from tallyline.functions.text import (
    UUID4_PATTERN, endpoint_name, invoice_month, invoice_number, invoice_sequence, new_id,
    normalize_event_type,
)


def _one(spark, col, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("y")).first().y


def test_endpoint_names(spark):
    cases = {"/events/": "events", "//events//": "events", "/events/?page=2&limit=10": "events",
             "/": "", "/fake_users/deactivate": "fake_users_deactivate", "/2fa/verify": "_2fa_verify",
             "https://api.example.com/create-shop/": "create_shop", "/a.b/c d": "a_b_c_d"}
    df = spark.createDataFrame([(k,) for k in cases], "url string")
    got = {r.url: r.e for r in df.select("url", endpoint_name("url").alias("e")).collect()}
    assert got == cases


def test_invoice_number_parts_and_padding(spark):
    assert _one(spark, invoice_month(F.col("x")), "INV20240112345") == "202401"
    assert int(_one(spark, invoice_sequence(F.col("x")), "INV20240112345")) == 12345
    assert _one(spark, invoice_month(F.col("x")), "INV2024-01-1") is None
    assert _one(spark, invoice_number(F.lit("202401"), F.col("x")), 7, "x long") == "INV2024010007"
    # Padding never truncates: sequence 10000 keeps all five digits.
    assert _one(spark, invoice_number(F.lit("202401"), F.col("x")), 10000, "x long") == "INV20240110000"


def test_new_id_is_a_stable_version_4_uuid(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, n long")
    ids = [r.i for r in df.select(new_id("k", "n").alias("i")).collect()]
    assert ids[0] == ids[1] != ids[2]
    assert all(re.match(UUID4_PATTERN, i) for i in ids)


def test_event_type_relabelling(spark):
    names = ["user_account_creation", "fake_user_account_creation", "user_delete_account",
             "fake_user_delete_account", "fake_user_deactivate_account", "user_shop_create",
             "user_shop_delete", "ORDER_PLACED", "something_else"]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = [r.c for r in df.select(normalize_event_type("t").alias("c")).collect()]
    assert got == ["ACCOUNT_CREATED", "ACCOUNT_CREATED", "ACCOUNT_DELETED", "ACCOUNT_DELETED",
                   "ACCOUNT_DEACTIVATED", "SHOP_CREATED", "SHOP_DELETED", "ORDER_PLACED", "something_else"]


def test_payload_parsing(spark):
    # Made-up payloads for the test, including a deliberately truncated one.
    texts = ['{"user_id": 12, "email": "A@x.io "}', '{"user_id": "12"}', '{"fake_user_id": 7}',
             '{"shop_id": 12, "shop_name": "unterminated', "null", "[1, 2]", None, '{"a": {"b": 1}}']
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    rows = df.select(is_json_object("m").alias("ok"),
                     payload_id(parse_payload("m"), "user_id", "fake_user_id").alias("uid"),
                     payload("m", "email").alias("email")).collect()
    assert [r.ok for r in rows] == [True, True, True, False, False, False, False, True]
    assert [r.uid for r in rows][:3] == [12, 12, 7]
    assert rows[0].email == "A@x.io "


def test_only_one_whole_json_object_is_accepted(spark):
    # Made-up payloads that a lenient reader takes for objects.
    texts = ["{'a': 1}", '{"a": NaN}', '{"a":1}{"b":2}', '{"a":1} x }', '{"a":1},{"b":2}', "", ' {"a": [1, {"b": null}]}\n', "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    assert [r.ok for r in df.select(is_json_object("m").alias("ok")).collect()] == [False] * 6 + [True] * 2


def test_merge_payload_keeps_kinds_of_values(spark):
    out = _one(spark, merge_payload(F.col("x"), n=3), '{"a": {"b": [1, "2"]}, "k": 1.5, "t": true}')
    assert json.loads(out) == {"a": {"b": [1, "2"]}, "k": 1.5, "t": True, "n": 3}
    assert json.loads(_one(spark, merge_payload(F.col("x"), n="v"), "not json")) == {"n": "v"}


def test_merge_payload_new_values_win(spark):
    out = _one(spark, merge_payload(F.col("x"), user_id=F.lit(5), note="n"), '{"user_id": 1, "k": "v"}')
    assert _one(spark, payload(F.col("x"), "user_id"), out) == "5"
    assert _one(spark, payload(F.col("x"), "k"), out) == "v"
    assert _one(spark, payload(F.col("x"), "note"), out) == "n"


def test_request_validation_by_kind(spark):
    from tallyline.operators.quality import validate_requests
    # Made-up request bodies for the test, valid and invalid ones per kind.
    rows = [
        ("create_user", '{"email": "someone@example.com"}', True),
        ("create_user", '{"email": "not-an-email"}', False),
        ("deactivate_user", '{"identifier": "12345"}', True),
        ("deactivate_user", '{"identifier": "3f2b8c1e-9d4a-4b6e-8f1a-2c3d4e5f6a7b"}', True),
        ("deactivate_user", '{"identifier": "??"}', False),
        ("create_shop", '{"shop_owner_id": 7, "shop_name": "Corner"}', True),
        ("create_shop", '{"shop_owner_id": 7}', False),
        ("create_invoice", '{"user_id": 1, "shop_id": 2, "invoice_amount": 10.5, "event_time": "2024-01-05T10:00:00"}',
         True),
        ("create_invoice", '{"user_id": 1, "shop_id": 2, "invoice_amount": -3}', False),
        ("create_invoice", '{"user_id": 1, "shop_id": 2, "invoice_amount": 3, "event_time": "Aug 1 2024"}', False),
        ("pay_invoice", '{"invoice_id": 5, "payment_amount": 1}', True),
        ("event", '{"event_type": "ORDER_PLACED", "event_metadata": {"order_id": 1}}', True),
        ("event", "not json", False),
        ("mystery", "{}", False),
    ]
    df = spark.createDataFrame([(k, b) for k, b, _ in rows], "kind string, body string")
    got = [(r.kind, r.valid, r.reject_reason) for r in validate_requests(df).collect()]
    assert [v for _, v, _ in got] == [ok for _, _, ok in rows]
    assert all((reason is None) == valid for _, valid, reason in got)
    assert got[-1][2].startswith("unknown request kind")
