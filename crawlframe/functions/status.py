"""Status-code classes used by counters, reports and freshness rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_success(code: Column) -> Column:
    """200-399 or exactly 404; null for a null code."""
    return code.between(200, 399) | (code == 404)


def is_failure(code: Column) -> Column:
    """A response that is not a success; false for a missing response."""
    return code.isNotNull() & ~is_success(code)


def status_class(code: Column) -> Column:
    return (
        F.when(code.isNull(), F.lit("no_response"))
        .when(is_success(code), F.lit("success"))
        .otherwise(F.lit("failure"))
    )
