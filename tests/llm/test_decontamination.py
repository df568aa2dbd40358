"""Tests that winnowing finds exactly the same matches as a brute-force n-gram comparison."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from tests.llm.support import documents, get_physical_plan, generate_text, with_clashes
from tests.support import assert_rows
from tidewatch.llm import decontamination
from tidewatch.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    winnow,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(docs: list[tuple], items: list[tuple], ngram_size: int):
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
            )
        )
        spans = [[run[0][1], run[-1][1] + 1] for run in runs]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), spans, is_contaminated


@pytest.mark.parametrize("size", [4, 13])
def test_matches_brute_force_with_hash_ties_and_varied_item_lengths(
    spark, any_join, size
):
    rng = random.Random(size)

    def make_text(num_words: int, alphabet: str) -> str:
        return "".join(
            rng.choice(alphabet) + rng.choice([" ", "_", ".\n"])
            for _ in range(num_words)
        )

    items = [(n, make_text(n, "aAb" if n > 5 else "cdÉé")) for n in range(20)]
    items += [
        (None, "x y"),
        (30, None),
        (31, "?!"),
        (19, items[19][1]),
        (100, items[19][1]),
    ]
    docs = [
        (n, make_text(rng.randint(0, 90), rng.choice(["aAb", "cdÉé", "a"])))
        for n in range(60)
    ]
    docs += [(None, "X, y"), (None, "y x"), (1, None), (2, ""), docs[5], *items]
    benchmark_df = with_clashes(spark.createDataFrame(items, BENCHMARK_SCHEMA))
    result_df = measure_contamination(
        with_clashes(documents(spark, docs)), benchmark_df, size
    )
    assert_rows(result_df, brute_force_contamination(docs, items, size))


def test_finds_ngrams_across_chunk_boundaries(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 13)
    filler = generate_text(rng, 60_000).split()
    offsets = [0, *range(1005, 1030), 2048]
    docs = [
        (
            offset,
            " ".join(
                [*filler[:offset], passage, *filler[offset : offset + offset % 3]]
            ),
        )
        for offset in offsets
    ]
    docs += [(-1, " ".join([*filler, passage])), (-2, passage.rpartition(" ")[0])]
    result_df = measure_contamination(
        documents(spark, docs), spark.createDataFrame([(7, passage)], BENCHMARK_SCHEMA)
    )
    assert_rows(result_df, brute_force_contamination(docs, [(7, passage)], 13))


def test_drops_documents_with_at_least_five_percent_overlap(spark, any_join):
    rows = [
        (1, "leak" + " x" * 19),
        (1, "leak" + " x" * 20),
        (None, "leak"),
        (None, None),
    ]
    docs_df = with_clashes(documents(spark, rows * 2))
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, "Leak!")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), [rows[1], rows[3]] * 2)


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert_rows(
        measure_contamination(docs_df, benchmark_df.limit(0)),
        [(1, 2, 0, [], [], False)],
    )
    assert measure_contamination(docs_df.limit(0), benchmark_df).count() == 0


def test_winnowing_keeps_a_quarter_of_hashes_without_python_udfs(spark):
    docs_df = documents(spark, [(1, generate_text(random.Random(2), 1000))])
    [fingerprint_count] = docs_df.select(F.size(winnow(split("text", " "), 13))).first()
    assert 200 < fingerprint_count < 300
    plan = get_physical_plan(
        decontamination._find_benchmark_matches(
            docs_df, spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA), 13
        )
    )
    assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)
    assert plan.count("translate(") == 1
