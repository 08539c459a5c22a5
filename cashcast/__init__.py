"""cashcast: weekly cash-inflow forecasting on Spark.

From a receivables ledger the library learns how long each customer takes to
pay and on which weekdays, gives every open invoice an expected payment date
on a business-day calendar, turns a monthly revenue plan into future invoices
and receipts, and rolls both up into weekly totals and dashboard tables.
Everything is expressed with DataFrame operations and built-in Spark SQL
functions so that Catalyst can push filters down, prune columns and pick join
strategies.
"""

from cashcast.config import ForecastConfig

__all__ = ["ForecastConfig"]
