"""Certificate-rollout and version-compliance analytics on Spark.

The package turns raw tables of users, certificate issues, app reports, devices
and measurements into dashboard series and CSV reports. Every report is a lazy
DataFrame built from Spark built-ins, so the same code runs on a laptop or on a
cluster; nothing is collected to the driver.

Layout:

- ``sources``: declared schemas, the table bundle and the replica reader.
- ``sinks``: CSV exports, dated snapshots and batch merges.
- ``functions``: column expressions (version keys, labels, dates).
- ``operators``: reusable DataFrame transforms (cohorts, latest row per key,
  account roles, totals, calendars, running totals, connected components).
- ``plans``: the reports, each a short composition of the above.
- ``streaming``: incremental versions of the reports on Structured Streaming.
- ``jobs``: one ``(spark, location)`` entry point per report.
"""

__version__ = "0.1.0"
