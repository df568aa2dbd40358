"""Test helpers for synthetic text and DataFrames with conflicting column names."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names the operators use internally, plus a dotted name that looks like a struct field.
CONFLICTING_COLUMNS = """a.b bag block cell count doc hash key kept label node number payload place probability
    row tokens window""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_clashes(rows: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, using maps as they cannot be grouped or compared."""
    return rows.select(
        "*",
        *(create_map(lit(1), lit(name)).alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo de pa"
) -> str:
    """Generate ``num_words`` random words of two to four syllables each."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
