"""Named billing rates in force in a month, with caller overrides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.months import month_date, month_literal


def rates_as_of(rates: DataFrame, month: str, overrides: Mapping[str, object] | None = None) -> DataFrame:
    """(name, value) of every rate with a row in force in `month`.

    A row is in force when from_month <= month and until_month is NULL or at or
    after it. An override that is not None, even 0 or False, replaces the value
    and counts even when no rate of its name is in force.
    """
    m = month_literal(month)
    active = rates.filter(
        (month_date(F.col("from_month")) <= m)
        & (F.col("until_month").isNull() | (m <= month_date(F.col("until_month"))))
    )
    out = active.groupBy("name").agg(F.max_by("value", month_date(F.col("from_month"))).alias("value"))
    given = [(name, str(value)) for name, value in (overrides or {}).items() if value is not None]
    if not given:
        return out
    fixed = rates.sparkSession.createDataFrame(given, "name string, value string")
    return out.join(fixed, "name", "left_anti").unionByName(fixed)


def rate_values(rates: DataFrame, month: str, overrides: Mapping[str, object] | None = None) -> dict[str, str]:
    """The month's rates as a dict; one small row per rate name.

    Rates are parameters, not facts: there is one row per rate name, so
    bringing them to the driver and folding them into the plan as literals is
    bounded by the number of names.
    """
    return {r["name"]: r["value"] for r in rates_as_of(rates, month, overrides).collect()}
