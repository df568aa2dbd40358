"""Test harness for streaming jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.odd_feeds import write_feed
from tidewatch.sources import feeds
from tidewatch.sources.files import Files, LineFiles
from tidewatch.sources.keyed_table import read_output
from tidewatch.streaming.run import Run, Until


class JobHarness:
    """Manage a job's directories, with helpers to land input files and inspect the output."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.output = str(root / "output")
        self.catch_up = Run(str(root / "checkpoint"), Until.CAUGHT_UP)
        self.end = Run(str(root / "checkpoint"), Until.END)
        self._landed = 0

    def land(self, feed: feeds.Feed, *rows: tuple) -> Files:
        self._landed += 1
        write_feed(self.root / feed.name / f"{self._landed}.parquet", feed, rows)
        return Files(str(self.root / feed.name))

    def land_lines(self, *lines: str, name: str = "") -> LineFiles:
        self._landed += 1
        landing_dir = self.root / "lines"
        landing_dir.mkdir(exist_ok=True)
        (landing_dir / ".next").write_text("\n".join(lines))
        os.utime(landing_dir / ".next", (self._landed, self._landed))
        (landing_dir / ".next").rename(landing_dir / f"{name or self._landed}.txt")
        return LineFiles(str(landing_dir))

    def table(self, name: str) -> DataFrame:
        return read_output(self.spark, f"{self.output}/{name}")

    def written(self, table_path: str, batch_number: int) -> DataFrame:
        """Read the rows that a micro-batch (1-based) wrote to a keyed table under ``root``."""
        return self.spark.read.parquet(
            f"{self.root}/{table_path}/*/batches={batch_number}/*.parquet"
        )

    def lose_last_commit(self, query_name: str) -> None:
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        commits_dir = self.root / "checkpoint" / "queries" / query_name / "commits"
        latest_commit = max(commits_dir.glob("[0-9]"))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink()
