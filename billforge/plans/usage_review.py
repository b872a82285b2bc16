"""Usage of all months at once: what nobody pays for, and costs while feeds still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.operators import classify, enrich
from billforge.policy import DEFAULT_POLICY, BillingPolicy
from billforge.schema import MONEY
from billforge.sources.aliases import read_aliases
from billforge.sources.institutions import institution_domains
from billforge.sources.registry import flatten_registry
from billforge.sources.rules import project_rules_by_month, split_pi_policy
from billforge.sources.tables import BillingTables
from billforge.sources.usage import conform_usage


class LineClassifier:
    """Classifies lines of any months, each by the rules of its own month, as a close of that month does.

    The alias chains are resolved once, so a stream can use it for every batch.
    """

    def __init__(self, tables: BillingTables, policy: BillingPolicy = DEFAULT_POLICY):
        self.tables, self.policy = tables, policy
        self.registry = flatten_registry(tables.registry, policy)
        self.aliases = enrich.alias_resolution(read_aliases(tables.aliases))
        self.domains = institution_domains(tables.institutions)

    def __call__(self, lines: DataFrame) -> DataFrame:
        """Add project, is_billable, missing_pi and the reasons why a line isn't paid ('' if it is)."""
        months = [r.feed_month for r in lines.select("feed_month").distinct().collect()]
        d = enrich.normalize_clusters(enrich.init_billing_columns(conform_usage(lines)), self.policy)
        names = d.select("pi").union(self.registry.select("pi")).union(self.aliases.select("canonical"))
        d = enrich.resolve_aliases(enrich.enrich_allocations(d, self.registry), self.aliases)
        d = classify.flag_billable(
            enrich.assign_institution_by_domain(d, self.domains, names), project_rules_by_month(self.tables.project_rules, months),
            split_pi_policy(self.tables.pi_policy), self.tables.institutions, self.policy, keep_reasons=True,
        )
        return enrich.derive_project(classify.flag_missing_pi(d))


def _summed(lines: DataFrame, *key: str) -> DataFrame:
    cost = F.sum(F.coalesce(F.col("cost"), F.lit(0).cast(MONEY))).cast(MONEY)
    return lines.groupBy(*key).agg(F.count("*").alias("lines"), cost.alias("cost"))


def unbilled_usage(classified: DataFrame) -> DataFrame:
    """Lines and cost that nobody pays for, by month, project and every reason that holds."""
    return _summed(classified.filter(~classify.payable(classified)), "feed_month", "project", "reasons")


def month_to_date(classified: DataFrame) -> DataFrame:
    """Payable lines and their cost before discounts, by month, PI and project."""
    return _summed(classified.filter(classify.payable(classified)), "feed_month", "pi", "project")


def added_up(parts: DataFrame) -> DataFrame:
    """Several month-to-date tables as one."""
    return parts.groupBy("feed_month", "pi", "project").agg(
        F.sum("lines").alias("lines"), F.sum("cost").cast(MONEY).alias("cost")
    )
