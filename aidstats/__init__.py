"""Spark jobs for periodic administrative statistics.

The package cleans report-style extracts of public-assistance statistics
(monthly case tables by district, monthly performance indicators with
revisions, and quarterly rejection reports by reason) and computes approval
rates, category shares, running totals, repaired series, reporting-year
averages, period-over-period growth and top-reason breakdowns.

Every operator takes series keys, so one Spark job handles all districts,
indicators, centres and programmes at once.

Layout:

* ``sources``    - table schemas, scans and CSV exports
* ``functions``  - column expressions (month parsing, counts as text, ratios)
* ``operators``  - DataFrame operators (null-strict aggregates, series windows,
                   ranking, reshaping)
* ``plans``      - the analyses, one function per report
* ``streaming``  - incremental loads of the indicator feed and rejection report
* ``jobs``       - every analysis as ``job(spark, data_dir)`` over stored tables
"""

__all__ = ["jobs"]
