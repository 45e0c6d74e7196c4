"""Hourly page-view analytics on Spark.

The package turns landed hourly page-view dumps into clean records, sums them
into a fact table of views per language, page and hour, and reports from that
table.  Every step is a DataFrame operation, so Catalyst plans the whole chain
and the same code runs on one hour or on a year of dumps.

Subpackages:

* ``functions``  column expressions shared by the operators
* ``sources``    readers of dump files, clean CSV files, the fetch log and the
                 hour manifest, and the distributed fetch
* ``operators``  DataFrame -> DataFrame steps: cleaning, sums, ranks, changes,
                 audits
* ``plans``      table handling, sinks and the end-to-end jobs
* ``streaming``  incremental ingest of dump files as they land
"""
