"""PI policy and nonbillable project rules, expanded for a billing month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.months import month_date, month_literal


def split_pi_policy(pi_policy: DataFrame) -> DataFrame:
    """(username, nonbillable, su_type) from the PI policy.

    An entry without a list of SU types makes the PI nonbillable (su_type NULL).
    An entry with a list, even an empty one, leaves the PI billable and exempts
    each listed SU type. Names are exact text.
    """
    nonbillable = pi_policy.filter(F.col("non_billed_su_types").isNull()).select(
        "username", F.lit(True).alias("nonbillable"), F.lit(None).cast("string").alias("su_type")
    )
    exempt = pi_policy.filter(F.col("non_billed_su_types").isNotNull()).select(
        "username", F.lit(False).alias("nonbillable"), F.explode("non_billed_su_types").alias("su_type")
    )
    return nonbillable.unionByName(exempt).distinct()


def _in_range(start, end, m):
    """start <= m <= end as months; a missing end is unbounded."""
    s, e = month_date(start), month_date(end)
    return (s <= m) & (end.isNull() | (m <= e))


def _present(c):
    return c.isNotNull() & (c != F.lit(""))


def active_project_rules(project_rules: DataFrame, month: str) -> DataFrame:
    """Flat rules in force in `month`: (name, cluster, timed, override).

    A rule with its own start month is kept only while its range holds the
    month, on each listed cluster or on all clusters (cluster NULL), timed.
    Otherwise each listed cluster entry applies: one with its own start month
    only while that range holds (timed), one without always (not timed). A rule
    with neither applies to all clusters, not timed. override is is_billable,
    NULL read as false. Rows are distinct.
    """
    return _in_force(project_rules, month_literal(month), [])


def project_rules_by_month(project_rules: DataFrame, months: Sequence[str]) -> DataFrame:
    """The rules in force in each of the months (see `active_project_rules`), with `feed_month`."""
    month = F.explode(F.array(*[F.lit(m) for m in months]).cast("array<string>"))
    return _in_force(project_rules.withColumn("feed_month", month), month_date(F.col("feed_month")), ["feed_month"])


def _in_force(project_rules: DataFrame, m: Column, keep: list[str]) -> DataFrame:
    override = F.coalesce(F.col("is_billable"), F.lit(False))
    has_start = _present(F.col("start_month"))
    has_clusters = F.col("clusters").isNotNull() & (F.size("clusters") > 0)

    timed = project_rules.filter(has_start & _in_range(F.col("start_month"), F.col("end_month"), m))
    timed_clusters = timed.filter(has_clusters).select(
        *keep, "name", F.explode("clusters").alias("c"), override.alias("override")
    ).select(*keep, "name", F.col("c.name").alias("cluster"), F.lit(True).alias("timed"), "override")
    timed_all = timed.filter(~has_clusters).select(
        *keep, "name", F.lit(None).cast("string").alias("cluster"), F.lit(True).alias("timed"), override.alias("override")
    )

    per_cluster = project_rules.filter(~has_start & has_clusters).select(
        *keep, "name", F.explode("clusters").alias("c"), override.alias("override")
    )
    cluster_timed = per_cluster.filter(
        _present(F.col("c.start_month")) & _in_range(F.col("c.start_month"), F.col("c.end_month"), m)
    ).select(*keep, "name", F.col("c.name").alias("cluster"), F.lit(True).alias("timed"), "override")
    cluster_always = per_cluster.filter(~_present(F.col("c.start_month"))).select(
        *keep, "name", F.col("c.name").alias("cluster"), F.lit(False).alias("timed"), "override"
    )
    untimed_all = project_rules.filter(~has_start & ~has_clusters).select(
        *keep, "name", F.lit(None).cast("string").alias("cluster"), F.lit(False).alias("timed"), override.alias("override")
    )
    return (
        timed_clusters.unionByName(timed_all)
        .unionByName(cluster_timed)
        .unionByName(cluster_always)
        .unionByName(untimed_all)
        .distinct()
    )


def timed_project_rules(project_rules: DataFrame, month: str) -> DataFrame:
    """Distinct (name, cluster) of the month's time-bound rules; NULL cluster is all."""
    return (
        active_project_rules(project_rules, month)
        .filter(F.col("timed"))
        .select("name", "cluster")
        .distinct()
    )
