"""Nothing is skipped in silence."""

import os

from billforge.operators import checks
from billforge.streaming.feeds import FEED_HEADER, read_ingested, start_usage_stream


def test_domains_and_months_end_where_they_end(spark):
    row = ("A", ["a.edu\n"], "2025-06\n", True, False)
    schema = (
        "display_name string, domains array<string>, partnership_start string, "
        "include_in_consolidated boolean, courses_nonbillable boolean"
    )
    assert checks.check_institution_fields(spark.createDataFrame([row], schema)).count() == 2


def test_stream_reads_old_files_once(spark, tmp_path):
    folder = tmp_path / "usage" / "2025-06" / "feeds"
    folder.mkdir(parents=True)

    def drop(name, days_old):
        path = folder / name
        path.write_text(",".join(FEED_HEADER) + "\n" + "," * (len(FEED_HEADER) - 1) + "\n")
        time = 1_750_000_000 - days_old * 86_400
        os.utime(path, (time, time))

    def lines():
        start_usage_stream(spark, str(tmp_path), f"{tmp_path}/table", f"{tmp_path}/state").awaitTermination()
        return read_ingested(spark, f"{tmp_path}/table").count()

    drop("kprod 2025-06.csv", 30)
    drop("kedu 2025-06.csv", 0)
    assert lines() == 2
    drop("ktest 2025-06.csv", 20)  # late, and older than the newest by weeks
    drop("kprod 2025-06.csv", 1)  # the same name again
    assert lines() == 3
