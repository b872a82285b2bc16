"""Jobs over closed months: ledgers kept, closed again, carried on and corrected."""

import pytest
from pyspark.sql import functions as F

from billforge import schema as S
from billforge.operators.checks import BillingCheckError
from billforge.plans import jobs
from billforge.plans.run import close_months
from billforge.plans.store import new_workspace
from billforge.sources.tables import load_tables
from tests.conftest import data_dir
from tests.helpers import rows_of


def test_ledger_jobs_agree_on_the_month(spark):
    folder = data_dir("sf0.001")
    after = rows_of(jobs.upsert_credit_ledger(spark, folder))
    versions = jobs.write_ledger(spark, folder)
    assert rows_of(versions.where("version = 'current'").drop("version")) == after
    given = load_tables(spark, folder).credit_ledger
    assert rows_of(versions.where("version = 'previous'").drop("version")) == rows_of(given) != after
    assert rows_of(jobs.rerun_closed_month(spark, folder)) == after
    assert rows_of(jobs.close_month_sequence(spark, folder, "2025-06", "2025-06")) == after


def test_a_replay_equals_months_that_were_right_at_once(spark):
    folder = data_dir("sf0.001")
    tables = load_tables(spark, folder)
    july = F.col("feed_month") == "2025-07"
    usage = tables.usage.withColumn("cost", F.when(july, F.lit("0.10").cast(S.MONEY)).otherwise(F.col("cost")))
    want = close_months(tables.with_usage(usage), ["2025-06", "2025-07"], new_workspace(spark, "right")).credit_ledger
    got = jobs.replay_from_month(spark, folder, "2025-06", "2025-07", "2025-07", usage=usage)
    assert rows_of(got) == rows_of(want) != rows_of(jobs.close_month_sequence(spark, folder, "2025-06", "2025-07"))


def test_usage_stages_carry_what_their_steps_add(spark):
    folder = data_dir("sf0.001")
    classified = jobs.classify_usage(spark, folder)
    enriched = jobs.enrich_usage(spark, folder)
    assert rows_of(classified.drop("is_billable", "missing_pi")) == rows_of(enriched)
    flags = jobs.flag_billable(spark, folder).select("source_file", "line_no", "is_billable")
    assert rows_of(classified.select("source_file", "line_no", "is_billable")) == rows_of(flags)
    assert rows_of(enriched.select("source_file", "line_no", "institution")) == rows_of(
        jobs.assign_institution(spark, folder).select("source_file", "line_no", "institution")
    )


def test_an_institution_list_with_errors_stops_the_job(spark, tmp_path):
    assert jobs.validate_institution_list(spark, data_dir("sf0.001")).isEmpty()
    row = ("Same", ["ok.edu", "bad"], "2025-06", True, False)
    spark.createDataFrame([row, row], S.INSTITUTIONS_SCHEMA).write.parquet(f"{tmp_path}/institutions.parquet")
    with pytest.raises(BillingCheckError, match="5 rows") as failure:
        jobs.validate_institution_list(spark, str(tmp_path))
    listed = spark.read.json(failure.value.listings["institution list"])
    assert sorted(r.problem for r in listed.collect()) == ["bad_domain"] * 2 + ["repeated"] * 3
