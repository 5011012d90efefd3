"""Column expressions used by the analyses; all evaluate inside the JVM."""

from aidstats.functions.dates import (
    iso_date_prefix,
    month_index,
    month_number,
    month_of_index,
    month_start,
    parse_month_day_year,
    quarter_start,
    reporting_year,
)
from aidstats.functions.numbers import ratio, rescale, row_total
from aidstats.functions.text import (
    count_from_text,
    label_part,
    split_piece,
    strip_marks,
)

__all__ = [
    "iso_date_prefix", "month_index", "month_number", "month_of_index", "month_start", "parse_month_day_year",
    "quarter_start", "reporting_year", "ratio", "rescale", "row_total",
    "count_from_text", "label_part", "split_piece", "strip_marks",
]
