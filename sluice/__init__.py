"""sluice: an incremental data-quality gate built from Spark DataFrame operators.

Each month the gate selects the latest version of every changed or quarantined
record, enriches it from related tables, conforms its types and point
geometries, runs SQL rules over it, routes each record to a good or a bad table,
keeps a ledger of open violations and an append-only run summary, and applies
retention.  Every step is a ``DataFrame -> DataFrame`` function; only rule text
and run parameters ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
