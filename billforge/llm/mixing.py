"""Mix sources to target weights: how often each document of a training mix is read.

A source whose target is larger than itself is read whole as often as it fits.
What is left of the target is drawn without replacement by the method of
Efraimidis and Spirakis: every document gets an exponential arrival time, sped
up by its quality, and the earliest are taken until the words suffice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm.ordered import running_totals
from billforge.llm.storage import stored

WEIGHTS = (1, 2, 3)
MOST = 3
WORD = r"[^\x20\x09-\x0D]+"


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of letters among its characters, 0.01 at least."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)), F.lit(0.01))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Add `target` to rows of `source` and `source_size`: the words that the mix should take from it.

    The targets add up to all words. Sources in the order of their names, null
    last, take the weights in turn. No target is above `most` times the
    source's size; what a source can't take, the others share by weight. So
    every target is its weight times one common level, or the source's limit.
    The level would be `(words - limits) / weights` if exactly the sources that
    reach their limits first were left out, and it is the highest such value.
    """
    placed = running_totals(sources, [], [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    limited = placed.select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("limit")
    )
    filled = stored(
        running_totals(
            limited, [], [F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()],
            {"limits": F.col("limit"), "weights": F.col("weight")},
        ),
        "targets",
    )
    whole = filled.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights")).first()
    if not whole.words:
        return filled.select("source", "source_size", F.lit(0.0).alias("target"))
    level = filled.agg(F.max((F.lit(float(whole.words)) - F.col("limits")) / (F.lit(whole.weights) - F.col("weights")))).first()[0]
    return filled.select("source", "source_size", F.least(F.col("weight") * F.lit(level), F.col("limit")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, quality: Column | None = None
) -> DataFrame:
    """How many words of each document a mix by source takes, repeats counted.

    Returns `doc_id`, `source`, `size` (words of the text, 0 for null),
    `source_size`, `target` and `taken`, a row for each row of `docs`; other
    columns are not read. `quality` is a positive weight, by default the share
    of letters. Each source's words reach its target, rounded: the last
    document drawn is cut to its first words. The draw depends on ids and
    texts alone, so the same rows give the same mix in any order. A null
    source is a source. Rows equal in id and text may swap their shares.
    """
    text = F.col("text").cast("string")
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 1) * F.lit(2.0**-53)
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (-F.ln(chance) / (letter_share(text) if quality is None else quality)).alias("arrival"),
        ),
        "sizes",
    )
    targets = stored(
        source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets"
    ).withColumnRenamed("source", "_source")
    drawn = running_totals(sizes, ["source"], [F.col("arrival"), F.col("doc_id"), F.col("size")], {"before": F.col("size")})
    epochs = F.coalesce(F.floor(F.round("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.round("target").cast("long") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return drawn.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken")
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all `documents` by source, with weights 1, 2 and 3 in turn."""
    mixed = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
