"""The analyses, as functions from DataFrames to DataFrames.

Each module covers one family of extracts:

* ``state``       - monthly openings, closings and denials per district
* ``indicators``  - the monthly indicator feed with its revisions
* ``rejections``  - the quarterly rejection report by centre, programme and reason
* ``combined``    - analyses that join the indicator feed and the rejection report
* ``repairs``     - gaps and suspect months of monthly series
* ``restatements``, ``targets``, ``trends`` - restated figures, attained targets, trends and forecasts
* ``suppression`` - estimates of rejection counts that weren't published
* ``exports``     - the five CSV exports written in one run

A ``.sql`` file beside these modules states the result of an analysis in
plain SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement that defines the result of analysis ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
