"""Spend a budget across each key's lines in input order.

Every discount in the pipeline is this one primitive. For budget B and the
eligible line balances b of one key, visited in order:

    run_i     = sum of b over eligible lines 1..i
    peak_i    = max of run over eligible lines before i (NULL when there is none)
    touched_i = B <> 0 AND (peak_i IS NULL OR peak_i < B)
    applied_i = least(b_i, B - (run_i - b_i)) when touched, else NULL

So the budget stops exactly when it is used up, a zero line reached while budget
remains is touched with 0.00, and a negative line refills the budget only
before exhaustion.

The running sum and running maximum are prefix scans, and prefix scans
compose: each key's lines are cut into ordered chunks, each chunk is scanned
locally in its own window partition, and a small per-chunk summary (chunk
total, chunk peak) is scanned per key to give every chunk its starting offset
and peak. A key that holds a third of all lines is therefore spread over many
tasks instead of one, and only the per-chunk summary, whose size is lines
divided by the chunk length, is shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billforge.schema import MONEY

_UNBOUNDED = Window.unboundedPreceding


def line_chunk(rank: str, file: str, line: str, chunk_lines: int) -> Column:
    """Ordered chunk id of a usage line: (feed rank, file, line // chunk_lines).

    It never decreases along the input order (rank, file, line), which is all
    the chunked scans need.
    """
    return F.struct(
        F.col(rank).alias("r"),
        F.col(file).alias("f"),
        F.floor(F.col(line) / F.lit(chunk_lines)).alias("c"),
    )


def _key_struct(df: DataFrame, key: str | Sequence[str]) -> tuple[DataFrame, str, bool]:
    """A single non-NULL key column; NULL key values form their own group.

    A struct column is used as it is, so callers that run several passes over
    the same key can build it once and let the passes share one partitioning.
    """
    if isinstance(key, str):
        key = [key]
    key = list(key)
    if len(key) == 1 and isinstance(df.schema[key[0]].dataType, T.StructType):
        return df, key[0], False
    return df.withColumn("_k", F.struct(*[F.col(k) for k in key])), "_k", True


def _chunk_col(df: DataFrame, chunk: str | Column | None) -> tuple[DataFrame, str, bool]:
    """The chunk as a column name; an existing column is reused as it is."""
    if isinstance(chunk, str):
        return df, chunk, False
    return df.withColumn("_c", chunk if chunk is not None else F.lit(0)), "_c", True


class BudgetPass:
    """One budget spend split into its three steps, for plans that chain passes.

    `local` scans each (key, chunk) window; `summary` is the small per-chunk
    table (one row per key and chunk) that carries each chunk's starting
    offset and peak; `apply` joins it back and adds the touched and applied
    columns. A caller chaining several passes can store each summary (it is
    small) so that the plan of the lines stays one straight chain. Without a
    `chunk` column each key's lines are one chunk, which needs no summary.
    """

    def __init__(self, key: str, chunk: str | None, budget: Column, balance: Column, order: Sequence[str],
                 eligible: Column | None = None, touched_col: str = "touched", applied_col: str = "applied"):
        self.key, self.chunk = key, chunk
        self.budget, self.balance, self.order = budget, balance, list(order)
        self.eligible = eligible
        self.touched_col, self.applied_col = touched_col, applied_col

    def spend(self, df: DataFrame) -> DataFrame:
        """All steps, with the summary computed from the same lines."""
        local = self.local(df)
        return self.apply(local, self.summary(local) if self.chunk else None)

    def local(self, df: DataFrame) -> DataFrame:
        part = [self.key, self.chunk] if self.chunk else [self.key]
        elig = F.coalesce(self.eligible, F.lit(False)) if self.eligible is not None else F.lit(True)
        d = (
            df.withColumn("_e", elig)
            .withColumn("_bb", F.when(F.col("_e"), self.balance.cast(MONEY)))
            .withColumn("_bz", F.coalesce(F.col("_bb"), F.lit(0).cast(MONEY)))
        )
        w = Window.partitionBy(*part).orderBy(*self.order)
        d = d.withColumn("_lr", F.sum("_bz").over(w.rowsBetween(_UNBOUNDED, Window.currentRow)))
        return d.withColumn("_lp", F.max(F.when(F.col("_e"), F.col("_lr"))).over(w.rowsBetween(_UNBOUNDED, -1)))

    def summary(self, local: DataFrame) -> DataFrame:
        k, c = self.key, self.chunk
        s = local.groupBy(k, c).agg(
            F.sum("_bz").alias("_t"),
            F.max(F.when(F.col("_e"), F.col("_lr"))).alias("_m"),
        )
        across = Window.partitionBy(k).orderBy(c).rowsBetween(_UNBOUNDED, -1)
        s = s.withColumn("_o", F.coalesce(F.sum("_t").over(across), F.lit(0)))
        s = s.withColumn("_p", F.max(F.col("_o") + F.col("_m")).over(across))
        return s.select(k, c, "_o", "_p")

    def apply(self, local: DataFrame, summary: DataFrame | None) -> DataFrame:
        d, run, peak = local, F.col("_lr"), F.col("_lp")
        if summary is not None:
            d = local.join(summary, on=[self.key, self.chunk], how="left")
            run, peak = F.col("_o") + run, F.greatest(F.col("_p"), F.col("_o") + peak)
        b_total = self.budget.cast(MONEY)
        touched = (
            F.col("_e")
            & b_total.isNotNull()
            & (b_total != F.lit(0))
            & (peak.isNull() | (peak < b_total))
        )
        applied = F.when(
            touched,
            F.when(
                F.col("_bb").isNull(),
                F.raise_error(F.lit("a line taking a budget has no balance")),
            ).otherwise(F.least(F.col("_bb"), b_total - (run - F.col("_bb")))),
        ).cast(MONEY)
        out = d.withColumn(self.touched_col, touched).withColumn(self.applied_col, applied)
        return out.drop("_e", "_bb", "_bz", "_lr", "_lp", "_o", "_p")


def allocate_budget(
    df: DataFrame,
    key: str | Sequence[str],
    budget: Column,
    balance: Column,
    order: Sequence[str],
    eligible: Column | None = None,
    chunk: str | Column | None = None,
    touched_col: str = "touched",
    applied_col: str = "applied",
) -> DataFrame:
    """Add `touched` and `applied` columns: what the key's budget spends on each line.

    key      -- column name(s) grouping the lines that share one budget
    budget   -- the key's budget B (the same on all of a key's lines)
    balance  -- the line's balance b before this pass
    order    -- columns giving the input order within a key
    eligible -- lines that may take the budget; others are untouched and do not
                count in the running sums (default: every line)
    chunk    -- ordered chunk id, non-decreasing along `order` (default: one chunk)

    Lines are neither added nor dropped. An eligible line with a NULL balance
    makes the job fail when the result is computed.
    """
    df, k, made_key = _key_struct(df, key)
    df, c, made_chunk = _chunk_col(df, chunk) if chunk is not None else (df, None, False)
    out = BudgetPass(k, c, budget, balance, order, eligible, touched_col, applied_col).spend(df)
    return out.drop(*(["_k"] if made_key else []), *(["_c"] if made_chunk else []))


def ordered_position(
    df: DataFrame,
    key: str | Sequence[str] | None,
    order: Sequence[str],
    chunk: str | Column | None = None,
    position_col: str = "position",
) -> DataFrame:
    """Number each key's rows 1..n in `order`, chunk by chunk.

    Rows are numbered within their chunk, and each chunk is offset by the row
    counts of the key's earlier chunks, so no key is numbered in a single task.
    With key None all rows form one sequence.
    """
    if key is None:
        df = df.withColumn("_k", F.lit(0))
        k, made_key = "_k", True
    else:
        df, k, made_key = _key_struct(df, key)
    d, c, made_chunk = _chunk_col(df, chunk)
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy(k, c).orderBy(*order)))
    counts = d.groupBy(k, c).agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(k).orderBy(c).rowsBetween(_UNBOUNDED, -1)
    counts = counts.withColumn("_o", F.coalesce(F.sum("_n").over(across), F.lit(0)))
    d = d.join(counts.select(k, c, "_o"), on=[k, c], how="left")
    d = d.withColumn(position_col, (F.col("_o") + F.col("_rn")).cast("long"))
    return d.drop("_rn", "_o", *(["_k"] if made_key else []), *(["_c"] if made_chunk else []))


def ordered_sum(df: DataFrame, order: Sequence[str], chunk: str, amount: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `amount` over all rows that come before in `order`, chunk by chunk.

    `chunk` never decreases along `order`; each chunk is summed by itself and
    offset by the sums of the chunks before it.
    """
    d = df.withColumn("_amount", amount)
    sums = d.groupBy(chunk).agg(F.sum("_amount").alias("_n")).withColumn("_all", F.lit(0))
    across = Window.partitionBy("_all").orderBy(chunk).rowsBetween(_UNBOUNDED, -1)
    sums = sums.select(chunk, F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_o"))
    within = Window.partitionBy(chunk).orderBy(*order).rowsBetween(_UNBOUNDED, -1)
    d = d.withColumn(name, F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    return d.join(sums, chunk).withColumn(name, F.col(name) + F.col("_o")).drop("_amount", "_o")
