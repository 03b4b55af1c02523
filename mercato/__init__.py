"""mercato: online-store analytics and batch processing on Apache Spark.

The package turns an online store's raw tables (accounts, catalog, orders,
lines, payments, shipping, reviews, returns, inbox, newsletter) and its request
logs (checkout carts, gateway callbacks and admin actions) into DataFrames of
reports, audits, nested documents and next-state snapshots.

Layout:

* ``mercato.sources``   - declared schemas, typed reads, snapshot writes.
* ``mercato.functions`` - column expressions shared by the operators.
* ``mercato.operators`` - DataFrame -> DataFrame operators by business area.
* ``mercato.plans``     - composite reports and runnable jobs over a folder.
* ``mercato.streaming`` - Structured Streaming versions of the request jobs.
"""

from mercato.policy import Policy

__all__ = ["Policy"]
