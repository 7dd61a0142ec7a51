"""tallyline: commerce and customer-lifecycle analytics on Spark.

The library turns an append-only event log and the tables of a marketplace
(products, orders, payments, invoices, stock movements, promotions, reviews and
an HTTP request log) into daily entity snapshots, lifecycle flows and funnels,
billing and inventory state, hourly and daily metric tables and data-quality
reports. Every operator is a function from DataFrames to a DataFrame, planned by
Catalyst; streaming counterparts live in :mod:`tallyline.streaming`.
"""

__version__ = "0.1.0"
