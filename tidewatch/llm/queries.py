"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a stored corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from tidewatch.llm import pii, search, warc
from tidewatch.llm.corpus import (
    LANGUAGE_HOLDOUT_FOLD,
    QUALITY_HOLDOUT_FOLD,
    build_balanced_mixture,
    in_fold,
    train_quality_model,
    table,
)
from tidewatch.llm.decontamination import measure_contamination
from tidewatch.llm.language import LanguageModel
from tidewatch.llm.licenses import LicenseScanner
from tidewatch.llm.near_duplicates import NearDuplicateDetector
from tidewatch.sources.storage import scratch_path


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicate them, and return each page's record metadata."""
    output_dir = scratch_path(spark)
    archives_df = warc.write_pages(
        table(spark, data_dir, "pages"), f"{output_dir}/crawled", level=1
    )
    records_df = warc.resolve_revisits(
        warc.deduplicate(archives_df, f"{output_dir}/deduplicated")
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha1(coalesce(html, '')) AS payload_digest
  FROM pages),
judged AS (
  SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
         payload_bytes >= 1000 AND row_number() OVER (
           PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST) > 1 AS revisits
  FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to
FROM judged
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds outside the holdout fold."""
    docs = table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~in_fold(*LANGUAGE_HOLDOUT_FOLD)))
    return model.identify(docs).select(
        "doc_id",
        _held_out(*LANGUAGE_HOLDOUT_FOLD),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: overlapping words and matched items."""
    overlap_df = measure_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
  SELECT item_id, n, unnest(
    [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS w
  FROM items WHERE n > 0),
placed AS (SELECT doc, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM docs),
ahead AS (
  SELECT doc, i, list(word) OVER (
    PARTITION BY doc ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
  FROM placed),
grams AS (
  SELECT doc, i, n, array_to_string(words[1:n], ' ') AS w
  FROM ahead, (SELECT DISTINCT n FROM windows)),
hits AS (SELECT doc, item_id, unnest(range(i, i + n)) AS word FROM grams JOIN windows USING (n, w)),
totals AS (
  SELECT doc, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
         array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS ids
  FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels outside the holdout fold."""
    docs = table(spark, data_dir, "documents")
    scored_df = train_quality_model(docs, table(spark, data_dir, "labels")).classify(
        docs
    )
    return scored_df.select(
        "doc_id", _held_out(*QUALITY_HOLDOUT_FOLD), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by quantized inner product, excluding itself."""
    embeddings_df = table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    return search.top_k(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, 5, skip_own_id=True
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's raked sampling probability and whether it is in the balanced sample."""
    sampling_df = build_balanced_mixture().draw(table(spark, data_dir, "documents"))
    columns = "doc_id", "source", "lang", "topic", "tokens", "probability", "kept"
    return sampling_df.select(
        "doc.doc_id", "cell.*", "tokens", "probability", "kept"
    ).toDF(*columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts, a digest of plain spans, and all spans including obfuscated ones."""
    docs = table(spark, data_dir, "documents")
    spans_df = docs.select("doc_id", pii.detect_pii_spans("text").alias("found"))
    spans_df = spans_df.withColumn(
        "plain", F.filter("found", lambda span: ~span["disguised"])
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("plain", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *map(count_spans, pii.PII_KINDS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        (size("found") - size("plain")).cast("bigint").alias("n_disguised"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the matching passages."""
    licenses_df = LicenseScanner().scan(table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "licenses", "findings")


def _held_out(num_folds: int, fold: int) -> Column:
    return in_fold(num_folds, fold).eqNullSafe(True).alias("held_out")
