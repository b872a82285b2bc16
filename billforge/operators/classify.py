"""Classification: which lines are billable, which lack a PI, which take which discount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.policy import DEFAULT_POLICY, BillingPolicy


def _not_in(c, values) -> "F.Column":
    """NOT IN that reads a NULL value as not listed."""
    return ~F.coalesce(c.isin(*values), F.lit(False))


def match_project_rules(
    usage: DataFrame, active_rules: DataFrame, policy: BillingPolicy = DEFAULT_POLICY, keep_hit: bool = False
) -> DataFrame:
    """Add `passes`: the line survives the month's nonbillable project rules.

    passes = (no all-cluster rule names the allocation AND no rule names its
    (allocation, cluster) AND the cluster is not a nonbillable cluster) OR a
    rule for its (allocation, cluster) is an override. Names compare in lower
    case; clusters exactly, with NULL equal to NULL. Repeated rules count once.
    Rules with a `feed_month` hold for lines of that month. With `keep_hit`,
    `rule_hit` tells whether any rule names the line.
    """
    month = [c for c in ("feed_month",) if c in active_rules.columns]
    rules = active_rules.select(
        F.lower("name").alias("_rn"), F.col("cluster").alias("_rc"), "override", *[F.col(c).alias("_rm") for c in month]
    )
    key = ["_rn", *["_rm" for _ in month]]
    all_cluster = rules.filter(F.col("_rc").isNull()).select(*key).distinct().withColumn("_all", F.lit(True))
    pair = rules.groupBy(*key, "_rc").agg(F.bool_or("override").alias("_ovr")).withColumn("_pair", F.lit(True))
    same = F.lower(F.col("allocation")) == F.col("_rn")
    for c in month:
        same = same & (F.col(c) == F.col("_rm"))
    d = usage.join(all_cluster, same, "left").drop(*key)
    d = d.join(pair, same & F.col("cluster").eqNullSafe(F.col("_rc")), "left")
    excluded_all = F.coalesce(F.col("_all"), F.lit(False))
    excluded_pair = F.coalesce(F.col("_pair"), F.lit(False))
    override = F.coalesce(F.col("_ovr"), F.lit(False))
    passes = (~excluded_all & ~excluded_pair & _not_in(F.col("cluster"), policy.nonbillable_clusters)) | override
    d = d.withColumn("passes", passes)
    if keep_hit:
        d = d.withColumn("rule_hit", excluded_all | excluded_pair)
    return d.drop(*key, "_rc", "_all", "_pair", "_ovr")


def flag_billable(
    usage: DataFrame,
    active_rules: DataFrame,
    pi_policy_split: DataFrame,
    institutions: DataFrame,
    policy: BillingPolicy = DEFAULT_POLICY,
    keep_passes: bool = False,
    keep_reasons: bool = False,
) -> DataFrame:
    """Set is_billable: PI not nonbillable, project rules pass, not a free course.

    A course line is not billable at an institution whose courses are free. A
    NULL PI is never on the nonbillable list. Never NULL. With `keep_reasons`,
    `reasons` lists what keeps the line from being paid, a missing PI included,
    in a fixed order.
    """
    d = match_project_rules(usage, active_rules, policy, keep_hit=keep_reasons)
    nb = pi_policy_split.filter(F.col("nonbillable")).select(F.col("username").alias("_nb_pi")).distinct()
    free = (
        institutions.filter(F.coalesce(F.col("courses_nonbillable"), F.lit(False)))
        .select(F.col("display_name").alias("_free_inst"))
        .distinct()
    )
    d = d.join(nb, F.col("pi") == F.col("_nb_pi"), "left")
    d = d.join(free, F.col("institution") == F.col("_free_inst"), "left")
    pi_ok = F.col("_nb_pi").isNull()
    free_course = F.coalesce(F.col("is_course"), F.lit(False)) & F.col("_free_inst").isNotNull()
    d = d.withColumn("is_billable", pi_ok & F.col("passes") & ~free_course)
    if keep_reasons:
        reasons = {
            "pi": ~pi_ok,
            "rule": ~F.col("passes") & F.col("rule_hit"),
            "cluster": ~F.col("passes") & ~_not_in(F.col("cluster"), policy.nonbillable_clusters),
            "course": free_course,
            "no_pi": F.col("pi").isNull(),
        }
        d = d.withColumn("reasons", F.concat_ws(",", *[F.when(holds, F.lit(name)) for name, holds in reasons.items()])).drop("rule_hit")
    d = d.drop("_nb_pi", "_free_inst")
    return d if keep_passes else d.drop("passes")


def flag_missing_pi(usage: DataFrame) -> DataFrame:
    """missing_pi is true exactly when the PI is NULL; '' is not missing."""
    return usage.withColumn("missing_pi", F.col("pi").isNull())


def payable(df: DataFrame) -> "F.Column":
    """A line that is billed to its PI: billable and with a PI."""
    return F.coalesce(F.col("is_billable"), F.lit(False)) & ~F.coalesce(F.col("missing_pi"), F.lit(False))


def partner_limit_on(rates: Mapping[str, str], policy: BillingPolicy = DEFAULT_POLICY) -> bool:
    value = rates.get(policy.partner_limit_rate)
    return value is not None and str(value).strip().lower() == "true"


def credit_eligible(
    usage: DataFrame,
    rates: Mapping[str, str],
    partners: DataFrame,
    policy: BillingPolicy = DEFAULT_POLICY,
    col: str = "eligible",
) -> DataFrame:
    """Lines on which the new-PI credit may be spent.

    Payable, SU type not excluded and, when the month's partner limit is true,
    institution among the active partners. Never NULL.
    """
    ok = payable(usage) & _not_in(F.col("su_type"), policy.credit_excluded_su_types)
    if partner_limit_on(rates, policy):
        p = partners.select(F.col("display_name").alias("_partner")).distinct()
        usage = usage.join(p, F.col("institution") == F.col("_partner"), "left")
        ok = ok & F.col("_partner").isNotNull()
        return usage.withColumn(col, ok).drop("_partner")
    return usage.withColumn(col, ok)


def subsidy_eligible(usage: DataFrame, policy: BillingPolicy = DEFAULT_POLICY, col: str = "eligible") -> DataFrame:
    """Payable lines of the sponsor institution (exact name). Never NULL."""
    ok = payable(usage) & F.coalesce(F.col("institution") == F.lit(policy.sponsor_institution), F.lit(False))
    return usage.withColumn(col, ok)
