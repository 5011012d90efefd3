"""The five published CSV exports, written in one run."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidstats.plans import indicators, rejections
from aidstats.session import new_work_dir
from aidstats.sources.sinks import write_csv_export

def file_order(name: str, columns: list[str]) -> list[Column]:
    """Order of the rows in an export's file: by its columns, but the Totals newest quarter first."""
    return [F.desc(c) if name == "quarterly_denial_totals" and c == "quarter_start_date" else F.asc(c) for c in columns]


def published_exports(ind: DataFrame, raw_report: DataFrame,
                      programme: str = rejections.CASH_ASSISTANCE) -> dict[str, DataFrame]:
    """The five exports by name, with their default parameters.

    The typed report and its panel feed both rejection exports; they are
    planned once and Spark reuses the shared exchanges within each write.
    """
    parsed = rejections.parse_rejections(raw_report).where(
        F.col(rejections.PROGRAMME) == F.lit(programme))
    panel = rejections.denial_reason_panel(parsed)
    labels = rejections.reason_labels(rejections.parse_rejections(raw_report))
    ranking = rejections.reason_ranking(panel, labels)
    return {
        "caseload_monthly": indicators.caseload_monthly(ind),
        "applications_monthly": indicators.applications_monthly(ind),
        "acceptance_rate_monthly": indicators.acceptance_rate_monthly(ind),
        "quarterly_denial_totals": rejections.quarterly_denial_totals(parsed, programme=programme),
        "denial_reason_matrix": rejections.denial_reason_matrix(panel, ranking, labels),
    }


def write_exports(spark: SparkSession, exports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each export to ``out_dir/<name>`` (replacing it) and count the rows written.

    The exports are independent small jobs, so they are submitted together
    from a thread pool and share the cluster's task slots instead of each
    leaving most of them idle.  Each result is stored once as Parquet, from
    which its rows are counted and its CSV is written in a fixed order.
    """
    def write_and_count(name: str) -> tuple[str, int]:
        path = os.path.join(out_dir, name)
        rows = new_work_dir(spark, "export-rows")
        exports[name].write.parquet(rows)
        stored = spark.read.parquet(rows)
        write_csv_export(stored.orderBy(*file_order(name, stored.columns)), path)
        return name, stored.count()

    with ThreadPoolExecutor(max_workers=max(1, len(exports))) as pool:
        counts = list(pool.map(write_and_count, list(exports)))
    schema = T.StructType([T.StructField("report", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)
