"""Governed gross-to-net revenue metrics on Spark.

The package turns raw commercial feeds (sales, rebates, chargebacks, returns,
distributor sell-through and a market panel) into one agreed revenue fact, a
governed report, a report that measures how far rival metric definitions
diverge, named metrics, data-quality checks and a ledger reconciliation.
Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per job.

Layout:

* ``revgov.schemas``    declared input and output schemas
* ``revgov.functions``  column helpers: zero-defaults, exact percentages, months
* ``revgov.sources``    readers for raw tables and the ledger, view publishing
* ``revgov.operators``  staging, dimensions, aggregates, joins, governed
                        measures, divergence scenarios, checks, metrics,
                        dashboard reports and accounting rules
* ``revgov.plans``      whole jobs: the table build, incremental refreshes and
                        one function per named query taking an input folder
* ``revgov.streaming``  streaming totals of late-arriving claims and returns
"""

__version__ = "0.1.0"
