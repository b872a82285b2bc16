"""The stages of a billing month, each a lazy DataFrame built on the one before.

Stage order: conform the month's lines, add billing defaults, map legacy
clusters, overwrite from the registry, resolve PI aliases, assign
institutions, charge vendor rates (together: enrichment), then decide
billability and missing PIs (classification), then spend the SU-type credit,
the new-PI credit and the subsidy per PI, tag prepaid groups and draw their
balances (the discounts).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge import schema as S
from billforge.functions.months import normalize_month
from billforge.operators import checks, classify, discounts, enrich, prepay
from billforge.operators.allocate import line_chunk
from billforge.policy import DEFAULT_POLICY, BillingPolicy
from billforge.sources import aliases as alias_src
from billforge.sources import institutions as inst_src
from billforge.sources import rates as rate_src
from billforge.sources import registry as reg_src
from billforge.sources import rules as rule_src
from billforge.sources.tables import BillingTables
from billforge.sources.usage import ORDER, conform_usage, month_lines



def _zero():
    return F.lit(0).cast(S.MONEY)


@dataclass(frozen=True)
class Directory:
    """Who is who, the same for every month: stored once, so that closes of several months can share it."""

    registry: DataFrame
    alias_resolution: DataFrame
    pi_institutions: DataFrame


def directory(
    tables: BillingTables, months: Sequence[str], keep: Callable[[DataFrame, str], DataFrame], policy: BillingPolicy = DEFAULT_POLICY
) -> Directory:
    """The flattened registry, final names of aliases, and (email, institution) of every PI.

    The PIs are those that the registry or lines of the months name. All is
    stored by `keep`, so that the planner knows the sizes and leaves the lines
    where they are if these are small.
    """
    registry = keep(reg_src.flatten_registry(tables.registry, policy), "registry")
    aliases = keep(enrich.alias_resolution(alias_src.read_aliases(tables.aliases)), "alias_resolution")
    lines = conform_usage(tables.usage.filter(F.col("feed_month").isin([normalize_month(m) for m in months])))
    named = registry.select("pi").unionByName(lines.select("pi")).filter(F.col("pi").isNotNull()).distinct()
    resolved = enrich.resolve_aliases(named, aliases).withColumnRenamed("pi", "email")
    by_pi = enrich.institution_by_email(resolved, inst_src.institution_domains(tables.institutions))
    return Directory(registry, aliases, keep(by_pi, "pi_institutions"))


class MonthPipeline:
    """Lazy stages of one billing month over a set of billing tables.

    `materialize`, when given, is called with (DataFrame, stage name) at the
    stages that later stages and reports reuse, and returns the stored copy.
    `known` may give the directory of months that include this one; without
    it, a pipeline that stores its stages makes one for itself.
    """

    def __init__(
        self,
        tables: BillingTables,
        month: str,
        policy: BillingPolicy = DEFAULT_POLICY,
        rate_overrides: Mapping[str, object] | None = None,
        materialize=None,
        known: Directory | None = None,
    ):
        self.tables = tables
        self.month = normalize_month(month)
        self.policy = policy
        self.rate_overrides = dict(rate_overrides or {})
        self._materialize = materialize
        self._known = known

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self._materialize(df, name) if self._materialize is not None else df

    # Side tables -----------------------------------------------------------

    @cached_property
    def directory(self) -> Directory | None:
        """None when stages are not stored; each table is then worked out where it is used."""
        if self._known is None and self._materialize is not None:
            return directory(self.tables, [self.month], self._keep, self.policy)
        return self._known

    @cached_property
    def registry_flat(self) -> DataFrame:
        return self.directory.registry if self.directory else reg_src.flatten_registry(self.tables.registry, self.policy)

    @cached_property
    def aliases(self) -> DataFrame:
        return alias_src.read_aliases(self.tables.aliases)

    @cached_property
    def alias_resolution(self) -> DataFrame:
        return self.directory.alias_resolution if self.directory else enrich.alias_resolution(self.aliases)

    @cached_property
    def domains(self) -> DataFrame:
        return inst_src.institution_domains(self.tables.institutions)

    @cached_property
    def rates(self) -> dict[str, str]:
        return rate_src.rate_values(self.tables.rates, self.month, self.rate_overrides)

    @cached_property
    def active_rules(self) -> DataFrame:
        return rule_src.active_project_rules(self.tables.project_rules, self.month)

    @cached_property
    def policy_split(self) -> DataFrame:
        return rule_src.split_pi_policy(self.tables.pi_policy)

    @cached_property
    def partners(self) -> DataFrame:
        return inst_src.active_partners(self.tables.institutions, self.month)

    @cached_property
    def memberships(self) -> DataFrame:
        return prepay.active_memberships(self.tables.prepay_projects, self.month)

    @cached_property
    def opening(self) -> DataFrame:
        t = self.tables
        opening = prepay.prepay_opening_balance(t.prepay_contacts, t.prepay_credits, t.prepay_debits, self.month)
        return self._keep(opening, "opening")

    @cached_property
    def project_groups(self) -> DataFrame:
        groups = prepay.project_groups(self.memberships, self.tables.prepay_contacts, self.domains)
        return self._keep(groups, "project_groups")

    def rate(self, name: str) -> str:
        value = self.rates.get(name)
        if value is None:
            raise ValueError(f"no rate named {name!r} in force in {self.month}")
        return value

    # Usage stages ----------------------------------------------------------

    @cached_property
    def conformed(self) -> DataFrame:
        return conform_usage(month_lines(self.tables.usage, self.month, self.policy))

    @cached_property
    def initialized(self) -> DataFrame:
        return enrich.init_billing_columns(self.conformed)

    @cached_property
    def normalized(self) -> DataFrame:
        return enrich.normalize_clusters(self.initialized.withColumn("raw_cluster", F.col("cluster")), self.policy)

    @cached_property
    def registry_enriched(self) -> DataFrame:
        return enrich.enrich_allocations(self.normalized, self.registry_flat, keep_match=True)

    @cached_property
    def alias_resolved(self) -> DataFrame:
        return enrich.resolve_aliases(self.registry_enriched.withColumn("pi_in", F.col("pi")), self.alias_resolution)

    @cached_property
    def institution_assigned(self) -> DataFrame:
        by_pi = self.directory.pi_institutions if self.directory else None
        return enrich.assign_institution(self.alias_resolved, self.domains, by_pi)

    @cached_property
    def enriched(self) -> DataFrame:
        """Enrichment done: registry names, canonical PIs, institutions, vendor charges."""
        df = enrich.vendor_charges(self.institution_assigned, self.rates, self.policy)
        return df.drop("raw_cluster", "matched", "pi_in")

    @cached_property
    def classified(self) -> DataFrame:
        """Billability and missing PIs, plus each line's eligibility for each discount; `_prepaid`: has a prepaid group.

        Materialised: the checks, the discounts and several reports reuse it.
        """
        d = classify.flag_billable(
            self.enriched, self.active_rules, self.policy_split, self.tables.institutions, self.policy,
            keep_passes=True,
        )
        d = classify.flag_missing_pi(d)
        d = discounts.su_credit_lines(d, self.policy_split, col="_su_elig")
        d = classify.credit_eligible(d, self.rates, self.partners, self.policy, col="credit_eligible")
        d = classify.subsidy_eligible(d, self.policy, col="_sub_elig")
        groups = self.project_groups.select(F.col("project").alias("_p"))
        d = d.join(groups, enrich.project_name(F.col("allocation")) == F.col("_p"), "left")
        d = d.withColumn("_prepaid", F.col("_p").isNotNull() | F.col("group_name").isNotNull()).drop("_p")
        return self._keep(d, "classified")

    @cached_property
    def pi_budgets(self) -> DataFrame:
        """Each named PI's budgets; stored, since the checks, the passes and the ledger use them."""
        budgets = discounts.pi_budgets(
            self.classified, self.tables.credit_ledger, self.month, self.rate(self.policy.new_pi_credit_rate)
        )
        return self._keep(budgets, "pi_budgets")

    @cached_property
    def pi_age(self) -> DataFrame:
        """Months since each named PI's first invoice (from the stored stage when there is one)."""
        lines = self.classified if self._materialize is not None else self.alias_resolved
        return discounts.pi_age(lines, self.tables.credit_ledger, self.month)

    # Fatal checks -----------------------------------------------------------

    # The eligibility column of each PI pass, in the order the passes run.
    PI_PASSES = ("_su_elig", "credit_eligible", "_sub_elig")
    # Everything else that the PI passes read or change on a line.
    PI_PASS_COLUMNS = ("pi", "_chunk", *ORDER, "_b_su", "_b_new", "credit", "credit_code", "subsidy", "balance", "pi_balance")

    def null_cost_lines(self, pi_passes: int = 3, prepay_pass: bool = True) -> DataFrame:
        """Lines with no cost that are eligible for a budget other than zero: one of
        the first `pi_passes` PI passes, or (with `prepay_pass`) their prepaid group's."""
        budgets = self.pi_budgets.select(F.col("pi").alias("_bpi"), "_b_su", "_b_new")
        subsidy = F.lit(self.rate(self.policy.subsidy_rate)).cast(S.MONEY)
        d = self.classified.filter(F.col("cost").isNull()).join(budgets, F.col("pi") == F.col("_bpi"), "left")
        reached = F.lit(False)
        for eligible, budget in list(zip(self.PI_PASSES, (F.col("_b_su"), F.col("_b_new"), subsidy)))[:pi_passes]:
            reached = reached | (F.col(eligible) & F.coalesce(budget != 0, F.lit(False)))
        d = d.withColumn("_reached", reached)
        if prepay_pass:
            opening = self.opening.select(F.col("group_name").alias("_og"), F.col("opening").alias("_open"))
            d = prepay.attach_prepay_group(enrich.derive_project(d), self.project_groups)
            d = d.join(opening, F.col("group_name") == F.col("_og"), "left")
            drawn = F.coalesce(F.col("_open") != 0, F.lit(False)) & self.takes_prepayment(d)
            d = d.withColumn("_reached", F.col("_reached") | drawn)
        return d.filter("_reached").select("source_file", "line_no")

    def takes_prepayment(self, lines: DataFrame) -> Column:
        """Which lines of a prepaid group its balance may be spent on."""
        return classify.payable(lines) if self.policy.prepay_payable_only else F.lit(True)

    def fatal_checks(self) -> dict[str, DataFrame]:
        t = self.tables
        return {
            "unregistered_allocations": checks.unregistered_allocations(self.classified, self.registry_flat),
            "check_future_first_month": checks.check_future_first_month(self.pi_age),
            "check_prepay_overdraft": checks.check_prepay_overdraft(
                t.prepay_contacts, t.prepay_credits, t.prepay_debits, self.month
            ),
            "check_prepay_groups": checks.check_prepay_groups(
                t.prepay_contacts, t.prepay_credits, t.prepay_debits, t.prepay_projects, self.month
            ),
            "check_institution_fields": checks.check_institution_fields(t.institutions),
            "check_institution_unique": checks.check_institution_unique(t.institutions),
            "null_allocation": self.classified.filter(F.col("allocation").isNull()).select("source_file", "line_no"),
            "null_cost": self.null_cost_lines(),
        }

    def run_fatal_checks(self) -> None:
        """Run every fatal check in one action; any row fails the close, naming its check."""
        checks.require_all_empty(self.fatal_checks())

    # Discounts --------------------------------------------------------------

    def _spend_with_stored_summary(self, name: str):
        """Store each pass's per-chunk summary (small) so the lines' plan stays one chain."""

        def spend(local: DataFrame, bp) -> DataFrame:
            return bp.apply(local, self._keep(bp.summary(local), f"summary_{name}"))

        return spend if self._materialize is not None else None

    def _spend_pi_budget(self, name: str):
        return self._spend_with_stored_summary(name) if self.pi_chunk else None

    @cached_property
    def budgeted(self) -> DataFrame:
        """Classified lines with their PI budgets; `_reached`: one of the PI passes may spend on the line."""
        b = self.pi_budgets.select(F.col("pi").alias("_bpi"), "_b_su", "_b_new", F.col("prepaid").alias("_pi_prepaid"))
        lines = self.classified
        d = lines.join(b, (enrich.spread_key(lines, "pi") == F.col("_bpi")) & F.col("pi").isNotNull(), "left").drop("_bpi")
        subsidy = F.lit(self.rate(self.policy.subsidy_rate)).cast(S.MONEY)
        reached = F.lit(False)
        for eligible, budget in zip(self.PI_PASSES, (F.col("_b_su"), F.col("_b_new"), subsidy), strict=True):
            reached = reached | F.coalesce(F.col(eligible) & (budget != 0), F.lit(False))
        d = d.withColumn("_reached", reached)
        return d.withColumn("_chunk", line_chunk("_rank", "source_file", "line_no", self.policy.chunk_lines))

    @cached_property
    def pi_chunk(self) -> str | None:
        """The column that cuts the lines of a PI into chunks; None if no PI has more lines than a chunk may."""
        if self._materialize is None:
            return "_chunk"
        return None if self.pi_budgets.filter(F.col("lines") > self.policy.chunk_lines).isEmpty() else "_chunk"

    @cached_property
    def discount_input(self) -> DataFrame:
        """The lines that a PI budget reaches.

        The three PI passes run over one partitioning of them. If some PI has
        very many lines, that is by (PI, ordered chunk), and it is kept (memory
        and disk) for the passes and their stored summaries. Otherwise it is by
        PI, and the passes follow each other without a stop. Columns that no
        pass needs travel as one, `_line`, so that no step takes them apart.
        The key tells whether the PI has lines of prepaid groups, so the lines
        of such PIs can be had without running the passes for all others.
        """
        d = self.budgeted.filter("_reached")
        used = [c for c in d.columns if c in self.PI_PASSES + self.PI_PASS_COLUMNS]
        line = F.struct(*[c for c in d.columns if c not in (*used, "_pi_prepaid")]).alias("_line")
        d = d.select(F.struct("pi", "_pi_prepaid").alias("_kpi"), *used, line)
        if self.pi_chunk is None:
            return d
        d = d.repartition("_kpi", "_chunk")
        return d.persist(StorageLevel.MEMORY_AND_DISK) if self._materialize is not None else d

    def _with_unreached(self, spent: DataFrame, *prefixes: str) -> DataFrame:
        """The lines of the passes so far and all others, on which these spend nothing."""
        rest = self.budgeted.filter(~F.col("_reached")).withColumn("_pi_prepaid", F.col("_prepaid"))
        for prefix in prefixes:
            rest = rest.withColumns({f"{prefix}_touched": F.lit(False), f"{prefix}_applied": F.lit(None).cast(S.MONEY)})
        spent = spent.select("*", "_line.*", "_kpi._pi_prepaid").drop("_kpi", "_line")
        return spent.unionByName(rest).drop("_reached", "_b_su", "_b_new")

    @cached_property
    def _su_pass(self) -> DataFrame:
        return discounts.apply_credit_pass(
            self.discount_input, "_kpi", F.col("_b_su"), F.col("_su_elig"), ORDER, self.pi_chunk, "_su",
            self.policy.su_credit_code, spend=self._spend_pi_budget("su"),
        )

    @cached_property
    def _new_pi_pass(self) -> DataFrame:
        return discounts.apply_credit_pass(
            self._su_pass, "_kpi", F.col("_b_new"), F.col("credit_eligible"), ORDER, self.pi_chunk, "_new",
            self.policy.new_pi_credit_code, spend=self._spend_pi_budget("new"),
        )

    @cached_property
    def after_su_credit(self) -> DataFrame:
        """Each PI's exempt SU types credited at full cost, code 0005."""
        return self._with_unreached(self._su_pass, "_su")

    @cached_property
    def after_new_pi_credit(self) -> DataFrame:
        """The new-PI welcome credit spent on credit-eligible lines, code 0002."""
        return self._with_unreached(self._new_pi_pass, "_su", "_new")

    @cached_property
    def after_subsidy(self) -> DataFrame:
        """Project names derived, then the sponsor's subsidy spent per PI."""
        d = discounts.apply_subsidy_pass(
            self._new_pi_pass, "_kpi", F.lit(self.rate(self.policy.subsidy_rate)), F.col("_sub_elig"), ORDER,
            self.pi_chunk, spend=self._spend_pi_budget("subsidy"),
        )
        return enrich.derive_project(self._with_unreached(d, "_su", "_new", "_sub"))

    @cached_property
    def discounted(self) -> DataFrame:
        """All four discounts applied; keeps each pass's touched/applied columns.

        Lines without a prepaid group bypass the group pass; the grouped ones
        are stored and then partitioned by (group, ordered chunk).
        """
        def keep(grouped: DataFrame) -> DataFrame:
            # all grouped lines pass this filter, which the planner moves to where lines are read
            return self._keep(grouped.filter("_pi_prepaid AND _prepaid"), "prepaid_lines")

        d = prepay.attach_prepay_group(self.after_subsidy, self.project_groups)
        d = prepay.apply_prepayments(d, self.opening, ORDER, "_chunk", prefix="_pp",
                                     spend=self._spend_with_stored_summary("prepay"), eligible=self.takes_prepayment(d),
                                     keep=keep)
        return d.drop("_prepaid", "_pi_prepaid")

    def release(self) -> None:
        """Free the lines kept for the PI passes once the discounted lines are stored."""
        kept = self.__dict__.get("discount_input")
        if kept is not None:
            kept.unpersist()


def facts_of(work: DataFrame) -> DataFrame:
    """The closed billing lines: the fact columns in order, plus feed_rank for ordering."""
    return work.select(*S.FACT_NAMES, "feed_rank")


def budget_used(work: DataFrame) -> DataFrame:
    """(kind, key, used) for every budget that touched at least one line."""
    parts = []
    for kind, prefix, key in (
        ("su_credit", "_su", "pi"),
        ("new_pi_credit", "_new", "pi"),
        ("subsidy", "_sub", "pi"),
        ("prepay", "_pp", "group_name"),
    ):
        parts.append(
            work.filter(F.col(f"{prefix}_touched"))
            .groupBy(F.col(key).alias("key"))
            .agg(F.sum(f"{prefix}_applied").cast(S.MONEY).alias("used"))
            .select(F.lit(kind).alias("kind"), "key", "used")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spent_by(work: DataFrame, prefix: str, key: str) -> DataFrame:
    """(key, spent): what one pass applied per key, 0.00 when only zero lines were touched."""
    return (
        work.filter(F.col(f"{prefix}_touched"))
        .groupBy(key)
        .agg(F.sum(f"{prefix}_applied").cast(S.MONEY).alias("spent"))
    )
