"""Column-expression helpers shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation; none of them runs Python per row.
"""

from riskframe.functions.numbers import (
    ascii_digits,
    export_field_ok,
    strict_decimal,
    strict_int,
)
from riskframe.functions.times import (
    parse_record_time,
    record_time_text,
    utc_date,
)

__all__ = [
    "ascii_digits",
    "export_field_ok",
    "strict_decimal",
    "strict_int",
    "parse_record_time",
    "record_time_text",
    "utc_date",
]
