"""Invoices issued on request: complete, numbered on, and unchanged by another run."""

from __future__ import annotations

import json
from datetime import datetime as dt, timedelta

from tallyline.plans import billing

INVOICES = "invoice_id BIGINT, invoice_number STRING"
REQUESTS = "request_id BIGINT, received_time TIMESTAMP, kind STRING, body STRING"


def _request(number, received="2025-01-31 10:00:00", kind="CREATE_INVOICE", **body):
    return (number, dt.fromisoformat(received), kind, json.dumps(body))


def test_requests_become_numbered_invoices_once(spark, tmp_path, monkeypatch):
    """Requests made up for the test, usable and unusable."""
    good = dict(user_id=1, shop_id="2", invoice_amount=10.5)
    requests = [_request(5, **good), _request(4, **good, event_time="2025-02-01T01:30:00+02:00"),
                _request(3, **good, event_time="2025-02-03"), _request(2, **good, event_time=None),
                _request(9, **(good | {"user_id": 1.5})), _request(10, **(good | {"invoice_amount": "ten"})),
                _request(11, **good, event_time="yesterday"), _request(12, kind="create_invoice", **good),
                (13, dt(2025, 1, 1), "CREATE_INVOICE", None), (14, dt(2025, 1, 1), "CREATE_INVOICE", '{"user_id": 1')]
    stored = [(7, "INV2025019999"), (8, "INV202501123"), (6, "odd"), (5, None)]
    tables = {"service_requests": (requests, REQUESTS), "invoices": (stored, INVOICES)}
    monkeypatch.setattr(billing, "table", lambda spark, root, name: spark.createDataFrame(*tables[name]))

    def run():
        return {r.request_id: r for r in billing.issue_invoices(spark, "", "NET_15", str(tmp_path / "out")).collect()}
    first = run()
    assert {k: (r.invoice_number, r.issue_date) for k, r in first.items()} == {
        2: ("INV20250110000", dt(2025, 1, 31, 10)), 5: ("INV20250110001", dt(2025, 1, 31, 10)),
        4: ("INV20250110002", dt(2025, 1, 31, 23, 30)), 3: ("INV2025020001", dt(2025, 2, 3))}
    assert sorted(r.invoice_id for r in first.values()) == [8 + k for k in range(1, 5)]
    for r in first.values():
        assert (r.status, r.total_amount, r.payment_terms, r.due_date) == ("DRAFT", 10.5, "NET_15", r.issue_date + timedelta(15))
    assert spark.read.parquet(str(tmp_path / "out/rejected")).count() == 5
    assert run() == first
    requests.append(_request(1, **good))
    later = run()
    assert later.pop(1).invoice_number == "INV20250110003" and later == first
