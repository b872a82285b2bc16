"""Data checks and audits. Each returns its violations as rows.

Fatal checks stop a close before anything is written (see `require_empty`);
audits and warnings are returned alongside the closed month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.months import MONTH_PATTERN, month_date, month_literal
from billforge.plans.store import new_workspace
from billforge.schema import MONEY


def _zero():
    return F.lit(0).cast(MONEY)

# A domain: two or more dot-separated labels of letters, digits or hyphens, no
# label starting or ending with a hyphen, the last label alphabetic.
DOMAIN_PATTERN = r"^([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+[A-Za-z]{1,63}\z"


class BillingCheckError(RuntimeError):
    """A fatal billing check found rows; `listings` has the folder that lists them, by check."""

    def __init__(self, message: str, listings: dict[str, str] | None = None):
        super().__init__(message)
        self.listings = listings or {}


def list_violations(named: dict[str, DataFrame]) -> dict[str, str]:
    """Write all rows of each check as JSON lines, sorted, and return the folders by check.

    Rows are sorted and written in parallel, in parts that follow each other
    by name, so a month whose every line breaks a check can still be listed.
    """
    folders = {}
    for name, rows in named.items():
        folders[name] = new_workspace(rows.sparkSession, "violations").path(name.replace(" ", "_"))
        rows.orderBy(*rows.columns).write.option("ignoreNullFields", False).json(folders[name])
    return folders


def require_empty(name: str, violations: DataFrame) -> None:
    """Fail when a fatal check returns rows, naming their number and the folder that lists them."""
    require_all_empty({name: violations})


def violation_counts(named: dict[str, DataFrame]) -> dict[str, int]:
    """Number of rows of every check that has any, counted in one job."""
    parts = [v.select(F.lit(name).alias("check")) for name, v in named.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["check"]: r["count"] for r in union.groupBy("check").count().collect()}


def require_all_empty(named: dict[str, DataFrame]) -> None:
    """Run several fatal checks as one job; fail if any has rows, which are all listed in files."""
    found = violation_counts(named)
    if found:
        listings = list_violations({name: rows for name, rows in named.items() if name in found})
        raise BillingCheckError(
            "fatal checks failed: " + " | ".join(f"{k} ({found[k]} rows, listed in {v})" for k, v in listings.items()), listings
        )


def unregistered_allocations(enriched_with_passes: DataFrame, registry_flat: DataFrame) -> DataFrame:
    """Distinct (allocation, cluster) of lines passing the project rules that the registry lacks."""
    pairs = enriched_with_passes.filter(F.col("passes")).select("allocation", "cluster").distinct()
    known = registry_flat.select(F.col("allocation_name").alias("allocation"), "cluster")
    return pairs.join(
        known,
        (pairs["allocation"] == known["allocation"]) & (pairs["cluster"] == known["cluster"]),
        "left_anti",
    )


def check_future_first_month(ages: DataFrame) -> DataFrame:
    """Invoiced PIs whose ledger first month is after the billing month."""
    return ages.filter(F.col("age") < 0).select("pi", "first_invoice_month", "age")


def check_prepay_overdraft(contacts: DataFrame, credits: DataFrame, debits: DataFrame, month: str) -> DataFrame:
    """Groups whose balance falls below 0 after an earlier-month debit, in line order.

    The balance starts at the credits dated up to the month; debits dated
    before it are subtracted one at a time by line_no. The row names the
    debtor group, the first debit that makes it negative and the balance after.
    """
    m = month_literal(month)
    groups = contacts.select("group_name").distinct()
    start = (
        credits.filter(month_date(F.col("month")) <= m)
        .groupBy("group_name")
        .agg(F.sum("credit").alias("_credits"))
    )
    deb = debits.filter(month_date(F.col("month")) < m).join(groups, "group_name", "left_semi")
    w = Window.partitionBy("group_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = deb.withColumn("_spent", F.sum("debit").over(w)).join(start, "group_name", "left")
    run = run.withColumn("balance", (F.coalesce(F.col("_credits"), _zero()) - F.col("_spent")).cast(MONEY))
    neg = run.filter(F.col("balance") < 0)
    return neg.groupBy("group_name").agg(F.min_by(F.struct("line_no", "balance"), "line_no").alias("f")).select(
        "group_name", F.col("f.line_no").alias("line_no"), F.col("f.balance").alias("balance")
    )


def check_prepay_groups(
    contacts: DataFrame, credits: DataFrame, debits: DataFrame, projects: DataFrame, month: str
) -> DataFrame:
    """In-scope prepay entries whose group has no contact: (group_name, kind)."""
    m = month_literal(month)
    scope = (
        credits.filter(month_date(F.col("month")) <= m).select("group_name", F.lit("credit").alias("kind"))
        .unionByName(debits.filter(month_date(F.col("month")) < m).select("group_name", F.lit("debit").alias("kind")))
        .unionByName(
            projects.filter((month_date(F.col("start_date")) <= m) & (m <= month_date(F.col("end_date")))).select(
                "group_name", F.lit("membership").alias("kind")
            )
        )
    )
    known = contacts.select("group_name").distinct()
    return scope.join(known, "group_name", "left_anti").distinct()


def check_institution_fields(institutions: DataFrame) -> DataFrame:
    """Field errors of the institution list: (display_name, field, value, problem)."""
    null_s = F.lit(None).cast("string")
    name_missing = institutions.filter(F.col("display_name").isNull() | (F.col("display_name") == "")).select(
        "display_name", F.lit("display_name").alias("field"), null_s.alias("value"), F.lit("missing").alias("problem")
    )
    domains_missing = institutions.filter(F.col("domains").isNull() | (F.size("domains") == 0)).select(
        "display_name", F.lit("domains").alias("field"), null_s.alias("value"), F.lit("missing").alias("problem")
    )
    bad_month = institutions.filter(
        F.col("partnership_start").isNotNull() & ~F.col("partnership_start").rlike(MONTH_PATTERN)
    ).select(
        "display_name",
        F.lit("partnership_start").alias("field"),
        F.col("partnership_start").alias("value"),
        F.lit("bad_month").alias("problem"),
    )
    doms = institutions.select("display_name", F.explode("domains").alias("value"))
    bad_domain = doms.filter(~F.coalesce(F.col("value").rlike(DOMAIN_PATTERN), F.lit(False))).select(
        "display_name", F.lit("domains").alias("field"), "value", F.lit("bad_domain").alias("problem")
    )
    return name_missing.unionByName(domains_missing).unionByName(bad_month).unionByName(bad_domain)


def check_institution_unique(institutions: DataFrame) -> DataFrame:
    """Display names or domains occurring more than once: (kind, value, occurrences)."""
    names = institutions.select(F.lit("display_name").alias("kind"), F.col("display_name").alias("value"))
    doms = institutions.select(F.lit("domain").alias("kind"), F.explode("domains").alias("value"))
    return (
        names.unionByName(doms)
        .filter(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def validate_institution_list(institutions: DataFrame) -> DataFrame:
    """Every field and uniqueness error of the institution list, as one table."""
    fields = check_institution_fields(institutions).select(
        F.lit("fields").alias("check"), "display_name", "field", "value", "problem"
    )
    unique = check_institution_unique(institutions).select(
        F.lit("unique").alias("check"),
        F.lit(None).cast("string").alias("display_name"),
        F.col("kind").alias("field"),
        "value",
        F.lit("repeated").alias("problem"),
    )
    return fields.unionByName(unique)


def audit_credit_restatement(budgets: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Age-1 PIs whose recorded non-zero used_2 differs from the recomputed one."""
    new = new_ledger.select(F.col("pi").alias("_npi"), F.col("used_2").alias("new_used"))
    return (
        budgets.filter((F.col("age") == 1) & F.col("ledger_used_2").isNotNull() & (F.col("ledger_used_2") != _zero()))
        .join(new, F.col("pi") == F.col("_npi"), "inner")
        .filter(F.col("ledger_used_2") != F.col("new_used"))
        .select("pi", F.col("ledger_used_2").alias("old_used"), "new_used")
    )


def audit_unmatched_institution(lines: DataFrame) -> DataFrame:
    """Named PIs whose institution came out '' with their line counts, and NULL-PI lines."""
    unmatched = lines.filter(F.col("pi").isNotNull() & (F.col("institution") == "")).groupBy("pi").agg(
        F.count(F.lit(1)).alias("lines")
    )
    no_pi = lines.filter(F.col("pi").isNull()).groupBy("pi").agg(F.count(F.lit(1)).alias("lines"))
    return unmatched.unionByName(no_pi)


def check_balance_identities(facts: DataFrame) -> DataFrame:
    """Lines breaking balance = cost - credit - group_used or pi_balance = balance - subsidy."""
    def z(c):
        return F.coalesce(F.col(c), _zero())

    gap1 = (z("balance") - (z("cost") - z("credit") - z("group_used"))).cast(MONEY)
    gap2 = (z("pi_balance") - (z("balance") - z("subsidy"))).cast(MONEY)
    return (
        facts.select("source_file", "line_no", gap1.alias("balance_gap"), gap2.alias("pi_balance_gap"))
        .filter((F.col("balance_gap") != 0) | (F.col("pi_balance_gap") != 0))
    )


def billing_warnings(classified: DataFrame, active_rules: DataFrame) -> DataFrame:
    """Billable lines without a PI ('file:line'), and override rules naming no cluster."""
    missing = classified.filter(F.col("is_billable") & F.col("missing_pi")).select(
        F.lit("billable_missing_pi").alias("kind"),
        F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string")).alias("subject"),
    )
    overrides = (
        active_rules.filter(F.col("override") & F.col("cluster").isNull())
        .select(F.lit("override_without_cluster").alias("kind"), F.col("name").alias("subject"))
        .distinct()
    )
    return missing.unionByName(overrides)
