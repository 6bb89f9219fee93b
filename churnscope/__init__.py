"""churnscope: subscription-churn analytics as composable Spark DataFrame functions.

Billing systems record a plan change as a cancellation plus a new subscription
that starts at the same instant. Counting those cancellations as churn
overstates it badly, so every metric here reads "clean rows": subscriptions of
real customer accounts, each flagged when its end is really a plan change.

Layout:

* ``churnscope.sources``    -- typed table loading, ingest with quarantine, JDBC reads
* ``churnscope.functions``  -- column helpers: UTC month arithmetic, exact rounding, name rules
* ``churnscope.operators``  -- DataFrame -> DataFrame building blocks and metrics
* ``churnscope.plans``      -- jobs composed from operators (mart builds, checks, dashboard)
* ``churnscope.streaming``  -- keeping the current subscriptions table fresh from a change feed
"""

from churnscope.sources.tables import BillingTables, load_tables

__all__ = ["BillingTables", "load_tables"]
