"""From raw documents to a training set: filter, deduplicate, decontaminate, redact and mix.

Run with ``python corpus_pipeline.py DATA_DIR OUTPUT`` or via ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import stages
from tidewatch.llm.corpus import table
from tidewatch.session import get_session
from tidewatch.sources.storage import Folder, scratch_scope

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.redact_personal_data),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``data_dir``.

    Each stage's output is written to shared storage as Parquet and read back by the next stage, so
    losing an executor never recomputes an earlier stage. Each intermediate output is deleted once
    the next one has been written.
    """
    docs_df = table(spark, data_dir, "documents")
    stage_outputs = Folder.scratch(spark)
    previous_stage = ""
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage_outputs.add(name, stage(spark, docs_df, data_dir).write.parquet)
        stage_outputs.discard(previous_stage)
        docs_df = spark.read.parquet(f"{stage_outputs.path}/{name}")
        previous_stage = name
    return docs_df


def main() -> None:
    """Parse the command-line arguments, run the pipeline and write the training set."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the Parquet table to create")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
