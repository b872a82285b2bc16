"""The allocation registry export, flattened to one record per allocation and cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.text import yes_flag
from billforge.operators.enrich import normalize_cluster_expr
from billforge.policy import DEFAULT_POLICY, BillingPolicy

PROJECT_ID = "Allocated Project ID"
PROJECT_NAME = "Allocated Project Name"
INSTITUTION_CODE = "Institution-Specific Code"
IS_COURSE = "Is Course?"


def flatten_registry(registry: DataFrame, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One current record per (allocation_id, cluster).

    A record is usable when its attributes hold the project id and name and it
    has a PI and a resource. The cluster is the resource name with legacy names
    mapped. Among usable records of one key the latest in the export wins whole.
    The institution code defaults to 'N/A' when its key is absent (an empty
    value is kept), and the course flag is 'yes' in any case.
    """
    attrs = F.col("attributes")
    usable = registry.filter(
        F.map_contains_key(attrs, PROJECT_ID)
        & F.map_contains_key(attrs, PROJECT_NAME)
        & F.col("project.pi").isNotNull()
        & F.col("resource.name").isNotNull()
    )
    rec = usable.select(
        F.element_at(attrs, F.lit(PROJECT_ID)).alias("allocation_id"),
        normalize_cluster_expr(F.col("resource.name"), policy).alias("cluster"),
        F.struct(
            F.element_at(attrs, F.lit(PROJECT_NAME)).alias("allocation_name"),
            F.col("project.pi").alias("pi"),
            F.when(
                F.map_contains_key(attrs, INSTITUTION_CODE),
                F.element_at(attrs, F.lit(INSTITUTION_CODE)),
            )
            .otherwise(F.lit("N/A"))
            .alias("institution_code"),
            yes_flag(F.try_element_at(attrs, F.lit(IS_COURSE))).alias("is_course"),
        ).alias("rec"),
        F.col("export_pos"),
    )
    latest = rec.groupBy("allocation_id", "cluster").agg(F.max_by("rec", "export_pos").alias("rec"))
    return latest.select("allocation_id", "cluster", "rec.*")
