"""The institution list: domains, flags and partnership months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.months import month_date, month_literal


def institution_domains(institutions: DataFrame) -> DataFrame:
    """One row per listed domain with its institution's flags and partner month."""
    return institutions.select(
        F.explode("domains").alias("domain"),
        "display_name",
        F.coalesce(F.col("courses_nonbillable"), F.lit(False)).alias("courses_free"),
        F.coalesce(F.col("include_in_consolidated"), F.lit(False)).alias("consolidated"),
        month_date(F.col("partnership_start")).alias("partner_since"),
    )


def active_partners(institutions: DataFrame, month: str) -> DataFrame:
    """Institutions whose partnership began in or before `month`."""
    since = month_date(F.col("partnership_start"))
    return institutions.select("display_name", since.alias("partner_since")).filter(
        F.col("partner_since").isNotNull() & (F.col("partner_since") <= month_literal(month))
    )
