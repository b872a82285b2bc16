"""Enrichment: billing defaults, cluster names, registry, aliases, institutions, charges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge import schema as S
from billforge.functions.text import domain_suffixes, email_domain
from billforge.policy import DEFAULT_POLICY, BillingPolicy


def init_billing_columns(usage: DataFrame) -> DataFrame:
    """Add the derived billing columns with their defaults; existing ones are only cast.

    is_course is false, balance and pi_balance start at cost, subsidy at 0.00,
    and every other derived column is NULL.
    """
    defaults: dict[str, Column] = {
        "is_course": F.lit(False),
        "balance": F.col("cost"),
        "pi_balance": F.col("cost"),
        "subsidy": F.lit(0),
    }
    cols = {}
    for name in S.BILLING_NAMES:
        dtype = S.TYPES[name]
        if name in usage.columns:
            cols[name] = F.col(name).cast(dtype)
        else:
            cols[name] = defaults.get(name, F.lit(None)).cast(dtype)
    return usage.withColumns(cols)


def normalize_cluster_expr(c: Column, policy: BillingPolicy = DEFAULT_POLICY) -> Column:
    """Legacy cluster names mapped to current ones; other values, NULL too, unchanged."""
    out = None
    for old, new in policy.legacy_clusters.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def normalize_clusters(usage: DataFrame, policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    return usage.withColumn("cluster", normalize_cluster_expr(F.col("cluster"), policy))


def enrich_allocations(usage: DataFrame, registry_flat: DataFrame, keep_match: bool = False) -> DataFrame:
    """Overwrite allocation name, PI, institution code and course flag from the registry.

    Lines match on (allocation_id, cluster) as exact text. A matched line takes
    the registry's values even where they are empty; an unmatched line keeps its
    own and is not a course.
    """
    reg = registry_flat.select(
        F.col("allocation_id").alias("_r_id"),
        F.col("cluster").alias("_r_cluster"),
        F.col("allocation_name").alias("_r_name"),
        F.col("pi").alias("_r_pi"),
        F.col("institution_code").alias("_r_code"),
        F.col("is_course").alias("_r_course"),
        F.lit(True).alias("_r_hit"),
    )
    joined = usage.join(
        reg,
        (F.col("allocation_id") == F.col("_r_id")) & (F.col("cluster") == F.col("_r_cluster")),
        "left",
    )
    hit = F.coalesce(F.col("_r_hit"), F.lit(False))
    out = joined.withColumns(
        {
            "allocation": F.when(hit, F.col("_r_name")).otherwise(F.col("allocation")),
            "pi": F.when(hit, F.col("_r_pi")).otherwise(F.col("pi")),
            "institution_code": F.when(hit, F.col("_r_code")).otherwise(F.col("institution_code")),
            "is_course": F.when(hit, F.col("_r_course")).otherwise(F.lit(False)),
        }
    )
    if keep_match:
        out = out.withColumn("matched", hit)
    return out.drop("_r_id", "_r_cluster", "_r_name", "_r_pi", "_r_code", "_r_course", "_r_hit")


def alias_resolution(aliases: DataFrame) -> DataFrame:
    """(alias, canonical): the name each alias finally resolves to.

    Canonical names are applied one at a time in first_line order, each
    replacing a PI that equals one of its aliases, so a chain resolves only
    forwards: an alias first becomes the earliest canonical listing it, and
    that name becomes a later canonical only when a later line lists it. So
    each canonical name has at most one next name. Every round lets a name
    point to where its next name points, which doubles the steps taken: a
    chain of n names takes log n rounds. Each round is checkpointed (to the
    session's checkpoint folder), so plans don't grow with the rounds.
    """
    names = aliases.select("canonical", "first_line").distinct()
    later = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_to"), F.col("first_line").alias("_at"))
    ends = (
        names.join(later, (F.col("canonical") == F.col("_alias")) & (F.col("_at") > F.col("first_line")))
        .groupBy("canonical")
        .agg(F.min_by("_to", "_at").alias("end"))
        .checkpoint()
    )
    while True:
        beyond = ends.select(F.col("canonical").alias("_name"), F.col("end").alias("_beyond"))
        step = ends.join(beyond, F.col("end") == F.col("_name"), "left")
        if step.filter(F.col("_beyond").isNotNull()).isEmpty():
            break
        ends = step.select("canonical", F.coalesce("_beyond", "end").alias("end")).checkpoint()
    first = aliases.groupBy("alias").agg(F.min_by("canonical", "first_line").alias("_first"))
    ends = ends.withColumnRenamed("canonical", "_name")
    return first.join(ends, F.col("_first") == F.col("_name"), "left").select(
        "alias", F.coalesce("end", "_first").alias("canonical")
    )


def spread_key(usage: DataFrame, name: str) -> Column:
    """A join key for a text column that is never NULL, so that rows without a value don't meet in one task.

    Where the column is NULL the key is made from the line; joins must still
    require the column itself.
    """
    line = [F.col(c) for c in S.LINE_KEY if c in usage.columns]
    return F.coalesce(F.col(name), F.concat(F.lit("\u0000"), F.xxhash64(*line, F.lit(0)).cast("string")))


def resolve_aliases(usage: DataFrame, resolution: DataFrame) -> DataFrame:
    """Replace each line's PI by its canonical name (exact, case-sensitive)."""
    res = resolution.select(F.col("alias").alias("_a"), F.col("canonical").alias("_canon"))
    joined = usage.join(res, (spread_key(usage, "pi") == F.col("_a")) & F.col("pi").isNotNull(), "left")
    return joined.withColumn("pi", F.coalesce(F.col("_canon"), F.col("pi"))).drop("_a", "_canon")


def institution_by_email(emails: DataFrame, domains: DataFrame, email_col: str = "email") -> DataFrame:
    """(email, institution) for distinct e-mails by longest listed domain suffix.

    The domain is the text after the last '@'. It and each remainder after
    dropping leading labels are tried in turn; the first exact, case-sensitive
    match names the institution, and none gives ''.
    """
    distinct = emails.select(F.col(email_col).alias("_email")).filter(F.col("_email").isNotNull()).distinct()
    suffixes = distinct.select(
        "_email", F.posexplode(domain_suffixes(email_domain(F.col("_email")))).alias("_pos", "_suffix")
    )
    dom = domains.select(F.col("domain").alias("_suffix"), F.col("display_name").alias("_name"))
    best = (
        suffixes.join(dom, "_suffix", "inner")
        .groupBy("_email")
        .agg(F.min_by("_name", F.struct("_pos", "_name")).alias("_name"))
    )
    return distinct.join(best, "_email", "left").select(
        F.col("_email").alias(email_col), F.coalesce(F.col("_name"), F.lit("")).alias("institution")
    )


def assign_institution(usage: DataFrame, domains: DataFrame, by_pi: DataFrame | None = None) -> DataFrame:
    """Set each line's institution from its PI's e-mail; a NULL PI keeps its own.

    The suffix search runs once per distinct PI, not per line. `by_pi` may give
    its result (see `institution_by_email`) for at least the PIs of the lines.
    """
    if by_pi is None:
        by_pi = institution_by_email(usage.select(F.col("pi").alias("email")), domains)
    by_pi = by_pi.select(F.col("email").alias("_pi"), F.col("institution").alias("_inst"))
    joined = usage.join(by_pi, (spread_key(usage, "pi") == F.col("_pi")) & F.col("pi").isNotNull(), "left")
    return joined.withColumn(
        "institution", F.when(F.col("pi").isNull(), F.col("institution")).otherwise(F.col("_inst"))
    ).drop("_pi", "_inst")


def assign_institution_by_domain(usage: DataFrame, domains: DataFrame, names: DataFrame) -> DataFrame:
    """As `assign_institution`, with a table of e-mail domains sent to the lines, which stay where they are.

    `names` (pi) holds at least the PIs of the lines. Only their domains that
    belong to an institution are sent, which are far fewer than the PIs.
    """
    by_domain = institution_by_email(names.select(email_domain(F.col("pi")).alias("email")), domains)
    known = by_domain.filter("institution != ''").select(F.col("email").alias("_domain"), F.col("institution").alias("_inst"))
    joined = usage.join(F.broadcast(known), email_domain(F.col("pi")) == F.col("_domain"), "left")
    found = F.coalesce(F.col("_inst"), F.lit(""))
    return joined.withColumn("institution", F.when(F.col("pi").isNull(), F.col("institution")).otherwise(found)).drop("_domain", "_inst")


def vendor_rate_expr(su_type: Column, rates: Mapping[str, str], policy: BillingPolicy = DEFAULT_POLICY) -> Column:
    """Rate of the first configured name occurring in the SU type, else 0.00."""
    out = None
    for needle, rate_name in policy.vendor_rates:
        value = rates.get(rate_name)
        if value is None:
            raise ValueError(f"no rate named {rate_name!r} in force")
        rate = F.lit(value).cast(S.MONEY)
        cond = su_type.contains(F.lit(needle))
        out = F.when(cond, rate) if out is None else out.when(cond, rate)
    zero = F.lit(0).cast(S.MONEY)
    return zero if out is None else out.otherwise(zero)


def vendor_charges(usage: DataFrame, rates: Mapping[str, str], policy: BillingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Vendor rate by SU type substring and charge = hours x rate, on every line."""
    return usage.withColumn("vendor_rate", vendor_rate_expr(F.col("su_type"), rates, policy)).withColumn(
        "vendor_charge", (F.col("su_hours") * F.col("vendor_rate")).cast(S.MONEY)
    )


def project_name(allocation: Column) -> Column:
    """Allocation name without its last hyphen and what follows it."""
    return F.regexp_replace(allocation, r"-[^-]*$", "")


def derive_project(usage: DataFrame) -> DataFrame:
    return usage.withColumn("project", project_name(F.col("allocation")))
