"""Benchmark contamination detection by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Winnowing keeps the minimum of each run of consecutive k-gram hashes as a fingerprint. The minimum
within a word window does not depend on the surrounding text, so every occurrence of a window shares
a fingerprint with it. Extending the matching fingerprints and comparing the words therefore gives
no false negatives or false positives. Implemented entirely with column expressions and equi-joins.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidewatch.llm.rows import materialize_lookup, row_key, anti_join_keys
from tidewatch.llm.text import bind_once, word_count, words
from tidewatch.sources.storage import store

WINDOW_WORDS = 13
MIN_PERCENT = 5

# Documents are winnowed in overlapping blocks, so that a row stays small and the low bits of a
# fingerprint can hold its position.
_BLOCK_WORDS = 1024
_POSITION_BITS = 11
_BLOOM_INDEX_BITS = 20


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    word is matched if it lies in an occurrence of a window. For each row of ``docs``, returns
    ``doc_id``, ``n_words``, the matched word count ``n_hit``, the sorted matching ``items``, the
    matched ``spans`` of word positions, and ``contaminated``, which is true if at least one word
    and at least ``min_percent`` percent of the words are matched.

    Null and empty texts have no words. Duplicate documents produce duplicate rows, and duplicate
    items count once. Items with a null ID still match but are omitted from ``items``. Other columns
    are ignored.
    """
    matches = _find_benchmark_matches(docs, benchmark, window_words).drop("n_words")
    word_counts = docs.select(row_key(), word_count("text").alias("n_words"))
    return (
        word_counts.join(store(matches), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("items", array()).alias("items"),
            coalesce("spans", array()).alias("spans"),
        )
        .withColumn("contaminated", _is_contaminated(min_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop documents that ``measure_contamination`` would flag, leaving the rest unchanged."""
    matches = _find_benchmark_matches(docs, benchmark, window_words)
    return anti_join_keys(docs, matches.filter(_is_contaminated(min_percent)))


def winnow(block: Column, span: int) -> Column:
    """Fingerprint an array of words, with at least one fingerprint per ``span`` consecutive words.

    Each fingerprint is a k-gram hash, where k is half the span rounded up. The low bits hold the
    k-gram's position, so ties between equal k-grams in a span go to the leftmost one.
    """
    gram_words = (span + 1) // 2
    grams = _sliding_reduce(
        transform(block, lambda word: xxhash64(word)), gram_words, xxhash64
    )
    packed = transform(grams, lambda gram, pos: shiftleft(gram, _POSITION_BITS) + pos)
    minima = _sliding_reduce(packed, span - gram_words + 1, least)
    return array_distinct(F.slice(minima, 1, greatest(size(block) - span + 1, lit(0))))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``n_words``, ``items``, ``n_hit`` and ``spans`` per matching document."""
    if not 1 <= window_words <= _BLOCK_WORDS:
        raise ValueError(f"a window must have 1 to {_BLOCK_WORDS} words")
    windows = store(_windows(benchmark, window_words))
    spans = [row.span for row in windows.select("span").distinct().collect()] or [
        window_words
    ]
    # Few (offset, length) pairs are possible, so the sets stay small even for common fingerprints.
    seeds = windows.groupBy("hash").agg(
        collect_set(struct("offset", "length")).alias("reach")
    )

    start = col("place") - col("offset")
    candidates = (
        _apply_bloom_filter(_compute_fingerprints(docs, spans, window_words), windows)
        .join(materialize_lookup(seeds), "hash")
        .select("*", inline("reach"))
        .filter(start >= 0)
        .select(
            "key",
            "n_words",
            struct((col("context_start") + start).alias("start"), "length").alias(
                "found"
            ),
            array_join(F.slice("context", start + 1, col("length")), " ").alias(
                "window"
            ),
        )
    )
    matches = candidates.join(windows.select("window", "length", "item_id"), "window")
    matches = matches.filter(col("found.length") == col("length"))
    positions = transform(
        collect_set("found"), lambda m: sequence(m.start, _last_word_position(m))
    )
    doc_matches = matches.groupBy("key", "n_words").agg(
        sort_array(collect_set("item_id")).alias("items"),
        sort_array(array_distinct(flatten(positions))).alias("hit"),
    )
    n_hit = size("hit").cast("bigint")
    return doc_matches.withColumns(
        {"n_hit": n_hit, "spans": _positions_to_spans(col("hit"))}
    ).drop("hit")


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's windows with the ``hash`` and ``offset`` of one guaranteed fingerprint.

    For short items, the winnowing span is halved until it fits within the item.
    """
    length = least(col("n_words"), lit(window_words))
    last_start = size("block") - length
    starts = when((length > 0) & (last_start >= 0), sequence(lit(0), last_start))
    windows = (
        _split_into_blocks(benchmark.select("item_id", "text"), window_words)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("block", col("start") + 1, length).alias("block"))
        .distinct()
    )

    def build_seed(span: int) -> Column:
        seed = struct(
            lit(span).alias("span"), winnow(col("block"), span)[0].alias("mark")
        )
        return when(size("block") >= span, seed)

    spans = (window_words >> shift for shift in range(window_words.bit_length()))
    return windows.withColumn("sought", coalesce(*map(build_seed, spans))).select(
        "item_id",
        array_join("block", " ").alias("window"),
        size("block").alias("length"),
        "sought.span",
        _extract_hash(col("sought.mark")).alias("hash"),
        _extract_position(col("sought.mark")).alias("offset"),
    )


def _compute_fingerprints(
    docs: DataFrame, spans: Sequence[int], window_words: int
) -> DataFrame:
    """Return one row per document fingerprint, with its ``hash`` and surrounding ``context``.

    The context covers any candidate window, and ``place`` is the fingerprint's offset within it.
    """
    fingerprints = concat(*(winnow(col("block"), span) for span in spans))
    position = _extract_position(col("mark"))
    offset = least(position, lit(window_words // 2))
    blocks = _split_into_blocks(docs.select(row_key(), "text"), window_words)
    return blocks.withColumn("mark", explode(fingerprints)).select(
        "key",
        "n_words",
        _extract_hash(col("mark")).alias("hash"),
        offset.alias("place"),
        F.slice("block", position - offset + 1, offset + window_words).alias("context"),
        (col("number") * _BLOCK_WORDS + position - offset).alias("context_start"),
    )


def _apply_bloom_filter(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep fingerprints whose ``hash`` appears in ``windows``, plus a few false positives.

    The Bloom filter has at most 2^20 rows of 64 bits, so it can be broadcast even if the benchmark
    cannot. With ten million hashes, the false positive rate is still only about 10%.
    """
    slot = pmod("hash", lit(2**_BLOOM_INDEX_BITS)).alias("slot")
    bits = (
        f"shiftleft(1L, int(shiftright(hash, {_BLOOM_INDEX_BITS + 6 * n}) & 63))"
        for n in range(3)
    )
    mask = expr(" | ".join(bits))
    bloom_filter = windows.groupBy(slot).agg(bit_or(mask).alias("bits"))
    joined_df = fingerprints.select("*", slot).join(broadcast(bloom_filter), "slot")
    return joined_df.filter(col("bits").bitwiseAND(mask) == mask).drop("slot", "bits")


def _split_into_blocks(df: DataFrame, window_words: int) -> DataFrame:
    """Explode ``text`` into overlapping word blocks with ``n_words``, ``number`` and ``block``."""

    def split_words(all_words: Column) -> Column:
        def build_block(start: Column, index: Column) -> Column:
            content = F.slice(all_words, start + 1, _BLOCK_WORDS + window_words - 1)
            return struct(
                n_words.alias("n_words"), index.alias("number"), content.alias("block")
            )

        n_words = size(all_words)
        return transform(sequence(lit(0), n_words, lit(_BLOCK_WORDS)), build_block)

    return df.select("*", inline(bind_once(words("text"), split_words))).drop("text")


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values, doubling the window size on every pass."""
    if width == 1:
        return values
    shift = width // 2

    def merge_partials(partials: Column) -> Column:
        shifted = F.slice(partials, shift + 1, 2**_POSITION_BITS)
        return zip_with(partials, shifted, lambda left, right: combine(left, right))

    return bind_once(_sliding_reduce(values, width - shift, combine), merge_partials)


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted distinct positions into contiguous half-open ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts, ends, lambda s, e: struct(s.alias("start"), (e + 1).alias("end"))
    )


def _last_word_position(match: Column) -> Column:
    return match["start"] + match["length"] - 1


def _extract_hash(fingerprint: Column) -> Column:
    return shiftright(fingerprint, _POSITION_BITS)


def _extract_position(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(2**_POSITION_BITS - 1).cast("int")


def _is_contaminated(min_percent: int) -> Column:
    n_hit = col("n_hit")
    return (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words").cast("bigint"))
