"""Interpretable quality rules: text statistics and a decision list learned from labels.

Everything here is DataFrame expressions: the statistics, the counts that the
learner asks for, and the learned list itself, which is one ordered CASE.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm.sampling import labelled_documents
from billforge.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ!"
WINDOW = 8
#: About as many labelled documents are used for learning, chosen by a hash of their ids.
TRAINING_ROWS = 20_000

#: What rules may test, as expressions of the statistics.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that the text has twice or more."""

    def windows(hashes: Column) -> Column:
        inner = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(inner, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(found: Column) -> Column:
        pairs = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        places = _let(
            pairs,
            lambda p: F.array_sort(
                F.transform(
                    F.filter(
                        p,
                        lambda s, j: F.coalesce(F.get(p, j + 1)["x"] == s["x"], F.lit(False))
                        | F.when(j > 0, F.get(p, j - 1)["x"] == s["x"]).otherwise(False),
                    ),
                    lambda s: s["i"],
                )
            ),
        )
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_let(places, covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(_let(hashes, windows), repeated)


def text_statistics(docs: DataFrame, *carried: Column) -> DataFrame:
    """Counts of the words, characters, symbols, lines and repetitions of every text.

    Words are runs of characters other than ASCII white space. A null text
    counts as empty and has zeros. Of the columns only `doc_id`, `text` and
    those in `carried` are taken along, and rows that repeat an id are
    counted each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    # tied to the row's number, or Spark would move later filters down here and count once for each condition
    once = F.monotonically_increasing_id() >= 0
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct(F.lit(0), *carried).alias("carried"),
        F.when(once, _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        )).alias("of_words"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without(CAPITALS).cast("long").alias("n_capitals"),
        _let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("of_lines"),
    )
    return counted.select(
        "doc_id", "of_words.n_words", "of_words.word_chars", "n_symbols", "of_lines.n_dup_lines",
        "of_words.n_repeat_words", "n_capitals", "of_lines.n_lines", "carried",
    )


def base_failed() -> Column:
    """Texts that are too short or mostly repetition, whatever was learned."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float
    step: int

    def on_values(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def on_steps(self) -> Column:
        return F.col(self.feature) > self.step if self.above else F.col(self.feature) <= self.step

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def learn_rules(
    rows: DataFrame, steps: int = 24, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.85,
    least: int = 5,
) -> list[list[Condition]]:
    """Ordered rules for rejecting documents, by sequential covering.

    `rows` has the text statistics and a boolean `junk`. A rule grows on two
    thirds of the rows by the condition of highest information gain, loses its
    last conditions while that does not hurt it on the remaining third, and is
    added if that third confirms `precision`. The rows that it covers are then
    left out. Each step is one aggregate with a count for every threshold.
    """
    named = rows.select("junk", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), *(F.expr(e).alias(n) for n, e in FEATURES.items()))
    shares = [i / steps for i in range(steps + 1)]
    cuts = named.groupBy("junk").agg(*(F.percentile_approx(n, shares, 10_000).alias(n) for n in FEATURES)).collect()
    seen_at = {n: sorted({float(v) for row in cuts for v in (row[n] or [])}) for n in FEATURES}
    levels = {n: [(a + b) / 2 for a, b in pairwise(values)] or values for n, values in seen_at.items()}
    place = lambda n: F.size(F.filter(F.array(*map(F.lit, levels[n])), lambda t: t < F.col(n)))
    if not cuts:
        return []
    left = stored(named.select("junk", "grow", *(place(n).alias(n) for n in FEATURES)), "labelled")

    def counts(where: Column) -> dict[str, list[list[int]]]:
        """For each feature, rows at each step: junk and other ones."""
        each = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("step")) for n in FEATURES)))
        found = (
            left.where(where).select("junk", each.alias("at")).groupBy("at.name", "at.step")
            .agg(F.count_if("junk").alias("junk"), F.count_if(~F.col("junk")).alias("other")).collect()
        )
        table = {n: [[0, 0] for _ in range(len(levels[n]) + 1)] for n in FEATURES}
        for row in found:
            table[row["name"]][row["step"]] = [row["junk"], row["other"]]
        return table

    rules: list[list[Condition]] = []
    covered = F.lit(False)
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            table = counts(F.col("grow") & ~covered & _all([c.on_steps() for c in rule]))
            junk, other = (sum(x[i] for x in next(iter(table.values()))) for i in (0, 1))
            if not junk or not other:
                break
            best, chosen = 0.0, None
            for name, cells in table.items():
                p = n = 0
                for k, threshold in enumerate(levels[name]):
                    p, n = p + cells[k][0], n + cells[k][1]
                    for above, (a, b) in ((False, (p, n)), (True, (junk - p, other - n))):
                        if a >= least:
                            gain = a * (math.log2(a / (a + b)) - math.log2(junk / (junk + other)))
                            if gain > best + 1e-9:
                                best, chosen = gain, Condition(name, above, threshold, k)
            if chosen is None:
                break
            rule.append(chosen)
        if not rule:
            break
        tests = [
            F.count_if(_all([c.on_steps() for c in rule[:k]]) & (F.col("junk") == kind))
            for k in range(1, len(rule) + 1) for kind in (True, False)
        ]
        held = left.where(~F.col("grow") & ~covered).agg(*(t.alias(f"c{i}") for i, t in enumerate(tests))).first()
        worth = [((held[2 * k] + 1) / (held[2 * k] + held[2 * k + 1] + 2), held[2 * k]) for k in range(len(rule))]
        length = max(range(len(rule)), key=lambda k: (round(worth[k][0], 3), -k)) + 1
        right, seen = worth[length - 1]
        if right < precision or seen < least:
            break
        rules.append(rule[:length])
        covered = covered | _all([c.on_steps() for c in rule[:length]])
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: false for a document that a rule rejects."""
    listed = F.when(base_failed(), False)
    for rule in rules:
        listed = listed.when(_all([c.on_values() for c in rule]), False)
    return listed.otherwise(True)


def train_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[list[Condition]]:
    """Rules learned from about `training_rows` labelled documents that pass the base rules.

    `labels` has `doc_id` and `quality`, 0 for junk and 1 for good; other
    values are left out, and of several labels of a document the lowest
    counts. Too few labels give no rules, and then the base rules alone decide.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg((F.min("quality") == 0).alias("junk"))
    sample = labelled_documents(docs, known, training_rows)
    return learn_rules(text_statistics(sample, F.col("junk")).where(~base_failed()).withColumn("junk", F.col("carried.junk")))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with `base_failed` and `kept`."""
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict(train_rules(docs, labels)).alias("kept"),
    )


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return text_statistics(docs, row).where(verdict(train_rules(docs, labels))).select("carried.row.*")


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the table `documents`, with rules learned from the table `labels`."""
    return judge_documents(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    )
