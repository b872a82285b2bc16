"""The PI alias file: `canonical,alias[,alias...]` per line, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_aliases(lines: DataFrame) -> DataFrame:
    """Canonical PI names and their aliases: (canonical, first_line, pos, alias).

    Each line is stripped of surrounding white space, then split on every comma;
    the first field is the canonical name and the rest, untrimmed, its aliases.
    A canonical name heading several lines keeps the last line's aliases, and
    first_line is the number of its first line. A header-like line is data.
    """
    parts = lines.select(
        F.col("line_no"),
        F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), ",", -1).alias("fields"),
    ).select(
        F.col("line_no"),
        F.col("fields")[0].alias("canonical"),
        F.slice(F.col("fields"), 2, F.greatest(F.size("fields") - 1, F.lit(0))).alias("aliases"),
    )
    per_name = parts.groupBy("canonical").agg(
        F.min("line_no").alias("first_line"),
        F.max_by("aliases", "line_no").alias("aliases"),
    )
    return per_name.select(
        "canonical",
        "first_line",
        F.posexplode("aliases").alias("pos", "alias"),
    ).select("canonical", "first_line", (F.col("pos") + 1).cast("int").alias("pos"), "alias")
