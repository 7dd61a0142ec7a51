"""Find a shipped job by name among the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["billing", "carts", "commerce", "dashboard", "events", "metrics", "quality", "requests",
                "snapshots", "streams", "upkeep"]


def job(name: str):
    for module in PLAN_MODULES:
        found = getattr(importlib.import_module(f"tallyline.plans.{module}"), name, None)
        if callable(found):
            return found
    raise LookupError(name)
