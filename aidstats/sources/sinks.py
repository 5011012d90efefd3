"""CSV exports: header row, ISO dates, NA for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_export(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV.

    Each task writes its own part file, so the export scales with the
    cluster; a sorted DataFrame keeps its order across the numbered parts.
    Dates are written as ``yyyy-MM-dd`` and timestamps in ISO form; a quote
    inside a text is doubled, and blanks at its ends are kept, as :func:`aidstats.sources.tables.scan_csv` reads it.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "NA")
       .option("emptyValue", "")
       .option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .csv(path))
