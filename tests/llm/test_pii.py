"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, get_physical_plan, with_clashes
from tests.support import assert_rows
from tidewatch.llm.disguises import NormalisedText, Transducer, default_transducers
from tidewatch.llm.pii import PII_KINDS, find_spans, detect_pii_spans, redact

TRANSDUCERS = default_transducers()
CARD = "4111111111111111"
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def find_spans_naive(text: str) -> list[tuple]:
    """Find PII spans with simple regexes and validators, as a reference implementation."""

    def get_reversed_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits))
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(get_reversed_digits(m)) <= 19
            and is_luhn_valid(get_reversed_digits(m)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_reversed_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_unobfuscated_spans_match_reference_implementation():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"a@@.. -+(1🧊",
        ZERO_WIDTH_SPACE,
        CARD,
        " dot ",
        *"a.b 0255 .256 .7 +1 555 one".split(),
    ]
    for _ in range(8000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 16)))
        spans = find_spans(text, TRANSDUCERS)
        assert [span[:3] for span in spans if not span.disguised] == find_spans_naive(
            text
        ), text
        assert all(0 <= span.start < span.end <= len(text) for span in spans)
        seen_kinds |= {span.kind for span in spans}
    assert seen_kinds == set(PII_KINDS)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane DOT doe AT mail dot example dot org"),
        ("email", "jane(@)example{.}org"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER A}ne＠ex\N{CYRILLIC SMALL LETTER A}mple。org",
        ),
        (
            "email",
            f"ja{ZERO_WIDTH_SPACE}ne{ZERO_WIDTH_SPACE}{ZERO_WIDTH_SPACE}@example.org",
        ),
        ("ip", "one nine two dot 0 dot two dot 𝟏𝟕"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "Four-one-one-one １１１１ ١١١١ 1111"),
        (
            "phone",
            f"plus one (555) five fi{ZERO_WIDTH_SPACE}ve five-zero one two three",
        ),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguised):
    prefix = f"🧊{ZERO_WIDTH_SPACE} seven [at] ｘ, "
    spans = find_spans(f"{prefix}{disguised}{ZERO_WIDTH_SPACE}, nine", TRANSDUCERS)
    assert spans == [(kind, len(prefix), len(prefix + disguised), True)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "someone at home",
        "one two three",
        "4111111111111112",
        "ſix",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text, TRANSDUCERS) == []


def test_splits_adjacent_numbers_into_separate_spans():
    text = f"{CARD} {CARD} and +1 (555) 555-0123 192.100.200.217"
    assert [span.kind for span in find_spans(text, TRANSDUCERS)] == [
        "card",
        "card",
        "phone",
        "ip",
    ]


def test_maps_offsets_through_length_changing_replacements():
    expanding_transducer = Transducer(re.compile("b"), lambda _: "XYZ")
    normalised = NormalisedText(
        "abcdeb", [expanding_transducer, Transducer(re.compile("cd|a"), lambda _: "")]
    )
    assert normalised.text == "XYZeXYZ"
    spans = [normalised.source_span(*span) for span in [(1, 2), (2, 4), (3, 7)]]
    assert spans == [(1, 2), (1, 5), (4, 6)]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "+1 ", "a@", "a at ", " ", "one ", "(", "я"]
)
def test_scans_long_repetitive_text_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        find_spans(f"{piece * 200_000}; x dot y at z dot org", TRANSDUCERS)[-1].kind
        == "email"
    )
    assert time.process_time() - start_time < 10


def test_redaction_changes_only_pii_and_length_column(spark):
    texts = [
        None,
        "",
        "clean",
        f"{CARD}@x.org or a [at] b.org!",
        "192.0.2.1",
        "192.0.2.1",
    ]
    docs_df = documents(spark, ((None, text) for text in texts))
    docs_df = with_clashes(docs_df).withColumn("n", lit(-1))
    redacted_df = redact(docs_df, length_column="n")
    expected = [*((text, -1) for text in texts[:3]), ("[EMAIL] or [EMAIL]!", 19)]
    expected += [("[IP]", 4)] * 2
    assert_rows(redacted_df.select("text", "n"), expected)
    assert (
        redacted_df.columns == docs_df.columns and redact(docs_df.limit(0)).count() == 0
    )
    assert (
        "Exchange" not in get_physical_plan(redacted_df)
        and get_physical_plan(redacted_df).count("changed(") == 1
    )


def test_handles_null_and_invalid_utf8_text(spark):
    texts_df = spark.sql(
        "SELECT string(b) AS text FROM VALUES (NULL), (X'FF614062' || X'2E63') t(b)"
    )
    assert_rows(
        texts_df.select(detect_pii_spans("text")), [([],), ([["email", 1, 6, False]],)]
    )
