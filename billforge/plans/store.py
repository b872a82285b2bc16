"""Where a run keeps its tables: materialised stages, closed months and ledger versions.

All paths live under one root on a shared filesystem. Every close is an
attempt of its own: it writes to folders that no other attempt names, and one
entry in the log of closes makes its ledgers count. So a close that fails or
comes too late leaves every month before it as it was.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from billforge.functions.months import normalize_month
from billforge.sinks import files

LEDGERS = ("credit_ledger", "prepay_debits")


class LateCommitError(RuntimeError):
    """Another close was committed since this one read its ledgers."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; billing jobs keep their tables under it")
    return base.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> "Workspace":
    """A fresh folder under the shared checkpoint folder for one job run."""
    return Workspace(spark, f"{shared_dir(spark)}/billforge/{name}-{uuid.uuid4().hex[:12]}")


def new_attempt(run_id: str) -> str:
    """A folder name for one attempt at a run, unlike that of any other attempt."""
    return f"run_id={run_id}/attempt={uuid.uuid4().hex[:12]}"


@dataclass
class Workspace:
    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def materialize(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write `df` as Parquet and read it back, cutting the lineage there."""
        p = self.path(*parts)
        df.write.mode("overwrite").parquet(p)
        return self.spark.read.parquet(p)

    def ledgers(self) -> "LedgerStore":
        return LedgerStore(self.spark, self.path("ledgers"))


@dataclass(frozen=True)
class Commit:
    """One close that counts: its ledgers are those of `attempt`, and it read those of commit `after` (0: none)."""

    seq: int
    run_id: str
    month: str
    attempt: str
    after: int


@dataclass(frozen=True)
class Start:
    """The ledgers a close begins with: those of commit `after`, when the log had `known` entries up to `last`."""

    known: int
    last: int
    after: int


@dataclass
class LedgerStore:
    """Ledger versions, and the log that says which of them count.

    A month starts from the last close of the latest month before it. Closing
    a month again therefore changes no later month; `outdated` names those
    that still rest on the older close.
    """

    spark: SparkSession
    root: str

    def version_path(self, ledger: str, attempt: str) -> str:
        return f"{self.root}/{ledger}/{attempt}"

    def write_version(self, ledger: str, df: DataFrame, attempt: str) -> DataFrame:
        """Write a new version and read it back; an existing one is never written over."""
        df.write.mode("errorifexists").parquet(self.version_path(ledger, attempt))
        return self.read_version(ledger, attempt)

    def read_version(self, ledger: str, attempt: str) -> DataFrame:
        return self.spark.read.parquet(self.version_path(ledger, attempt))

    def commits(self) -> list[Commit]:
        """The log in order: one small entry for each close that counts."""
        try:
            entries = self.spark.read.text(f"{self.root}/_commits").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((Commit(**json.loads(e.value)) for e in entries), key=lambda c: c.seq)

    def committed(self, run_id: str) -> Commit | None:
        return next((c for c in reversed(self.commits()) if c.run_id == run_id), None)

    def require_new(self, run_id: str) -> None:
        if self.committed(run_id) is not None:
            raise ValueError(f"run {run_id} is committed; close the month again under another run id")

    @staticmethod
    def _before(commits: list[Commit], month: str) -> Commit | None:
        earlier = [c for c in commits if c.month < month]
        return max(earlier, key=lambda c: (c.month, c.seq), default=None)

    def start(self, month: str) -> Start:
        """What a close of `month` begins with."""
        commits = self.commits()
        before = self._before(commits, normalize_month(month))
        numbers = [int(p.rsplit("/", 1)[-1].split(".")[0]) for p in files.list_files(self.spark, f"{self.root}/_commits")]
        return Start(len(commits), max(numbers, default=0), before.seq if before else 0)

    def opening(self, start: Start) -> dict[str, DataFrame] | None:
        """The ledgers of a start by name; None if the first inputs are still to be used."""
        if not start.after:
            return None
        attempt = next(c.attempt for c in self.commits() if c.seq == start.after)
        return {name: self.read_version(name, attempt) for name in LEDGERS}

    def commit(self, run_id: str, month: str, attempt: str, start: Start) -> Commit:
        """Let this attempt's ledgers count, unless another close was committed since `start`.

        The entry's file is created only if it is not there, which a shared
        filesystem such as HDFS does as one step, so of two closes that began
        with the same ledgers only one gets through. An entry whose writer died
        before it had any content leaves its number unused.
        """
        entry = Commit(start.last + 1, run_id, normalize_month(month), attempt, start.after)
        path = f"{self.root}/_commits/{entry.seq:08d}.json"
        if len(self.commits()) != start.known or not files.create_new(self.spark, path, json.dumps(asdict(entry)) + "\n"):
            raise LateCommitError(
                f"another close was committed while run {run_id} closed {entry.month}; nothing was changed, run it again"
            )
        return entry

    def outdated(self) -> list[str]:
        """Closed months that rest on a close which was replaced since; replay from the first of them."""
        commits = self.commits()
        latest = {c.month: c for c in commits}
        out = []
        for month in sorted(latest):
            before = self._before(commits, month)
            if latest[month].after != (before.seq if before else 0) or (before and before.month in out):
                out.append(month)
        return out
