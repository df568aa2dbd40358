"""File sources for batch and streaming reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from tidewatch.operators.skew import explode_range
from tidewatch.sources.feeds import Feed
from tidewatch.sources.storage import store


@dataclass(frozen=True)
class Files:
    """A directory of feed files, read recursively. Files must be immutable and written atomically.

    Parquet, JSON, ORC and CSV files use the feed's declared schema. Plain ``text`` files contain
    only lines, so ``arrived_at`` is the file modification time and ``seq`` is the line's position:
    a struct that sorts by file path, then by order within the file. For streaming reads, it sorts
    by modification time first, since that is the order in which Spark processes files.
    """

    folder: str
    format: str = "parquet"

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the existing files as a batch DataFrame."""
        return self.number(self._load(spark.read, feed))

    def stream(
        self, spark: SparkSession, feed: Feed, max_files: int | None = None
    ) -> DataFrame:
        """Stream existing and new files, reading at most ``max_files`` per micro-batch."""
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return self._load(spark.readStream.options(**options), feed)

    def number(self, df: DataFrame) -> DataFrame:
        """Make ``seq`` unique. Spark can only assign row IDs to streamed text in a micro-batch."""
        if self.format != "text":
            return df
        position = col("seq").withField("row", monotonically_increasing_id())
        return df.withColumn("seq", position)

    def identify(self, lines: DataFrame) -> DataFrame:
        """Assign each ``line`` a deterministic ``id`` that is independent of input partitioning.

        For plain text, the ID hashes the file path, the line and its occurrence number in the file.
        """
        if self.format != "text":
            return lines.select(col("seq").cast("string").alias("id"), "line")
        line_counts = lines.groupBy("seq.file", "line").count()
        occurrences = explode_range(line_counts, "repeat", lit(1), col("count"))
        line_id = sha1(concat_ws("\n", "file", "repeat", "line"))
        return occurrences.select(line_id.alias("id"), "line")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed
    ) -> DataFrame:
        reader = reader.format(self.format).option("recursiveFileLookup", True)
        if self.format != "text":
            return reader.schema(feed.schema).load(self.folder)
        metadata = col("_metadata")
        position = [
            metadata.file_path.alias("file"),
            metadata.file_block_start.alias("block"),
        ]
        if isinstance(reader, DataStreamReader):
            position.insert(0, metadata.file_modification_time.alias("landed_at"))
        columns = {
            "seq": struct(*position),
            "line": col("value"),
            "arrived_at": metadata.file_modification_time,
        }
        projection = (
            column.alias(name)
            for name, column in columns.items()
            if name in feed.columns
        )
        return reader.load(self.folder).select(*projection)


@dataclass(frozen=True)
class LineFiles(Files):
    """A file source for line feeds: plain text, unless a collector wraps the lines in records."""

    format: str = "text"


def write_reports(reports: DataFrame, output_dir: str) -> None:
    """Write the ``reports`` table and export it as ``text`` files ordered by window end."""
    reports = store(reports, f"{output_dir}/reports")
    # Strip each report's trailing newline, since the text writer appends one to every row.
    text = left("report", length("report") - 1)
    reports.orderBy("window_end_ms").select(text).write.text(f"{output_dir}/text")
