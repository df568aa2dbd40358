"""Detection and redaction of emails, IP addresses, card and phone numbers, even when obfuscated.

Detection runs on the raw text, and again after transducers have normalised it. Spans in the
normalised text are mapped back to their original offsets. Runtime is linear in the text length,
and no shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from tidewatch.llm.disguises import NormalisedText, Transducer, default_transducers
from tidewatch.llm.text import valid_text

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = f"{ascii_letters}{digits}._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind after the first digit avoids retrying the match at every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": "string", "start": "int32", "end": "int32", "disguised": "bool"})
)


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in zero-based code points."""

    kind: str
    start: int
    end: int
    disguised: bool = False
    """Whether the match was found only after normalisation."""


def detect_pii_spans(
    text: Column | str, transducers: Sequence[Transducer] | None = None
) -> Column:
    """Return a ``Span`` per PII match in the full text, ordered by start, then by ``PII_KINDS``.

    Null or empty text yields no spans. Spans of different kinds may overlap. Raw text matches are
    always included; an obfuscated match is included unless a raw match of the same kind covers it.
    """
    transducers = default_transducers() if transducers is None else transducers

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(value.as_py(), transducers) for value in texts], _SPANS_TYPE
        )

    return detect_spans(valid_text(text))


def redact(
    docs: DataFrame,
    transducers: Sequence[Transducer] | None = None,
    *,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping matches are merged and take the first match's placeholder. No rows are dropped.
    Text without PII (including null or empty text) and all other columns are left unchanged,
    except that ``length_column`` is updated to the new length when the text is redacted.
    """
    transducers = default_transducers() if transducers is None else transducers

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(value.as_py(), transducers) for value in texts], pa.string()
        )

    redacted = redact_batch(valid_text("text"))
    columns = {"text": coalesce(redacted, "text")}
    if length_column:
        columns[length_column] = coalesce(length(redacted), length_column)
    return docs.withColumns(columns)


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Find the PII spans in one string. This is the executor-side logic of ``detect_pii_spans``."""
    candidates = list(_find_identifiers(text))
    normalised = NormalisedText(text, transducers)
    if normalised.text != text:
        for kind, start, end, _ in _find_identifiers(normalised.text):
            candidates.append(
                Span(kind, *normalised.source_span(start, end), disguised=True)
            )
    spans = []
    raw_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(
        candidates, key=lambda s: (s.start, PII_KINDS.index(s.kind), s.disguised)
    ):
        if not span.disguised:
            raw_end_by_kind[span.kind] = span.end
        if not span.disguised or span.end > raw_end_by_kind[span.kind]:
            spans.append(span)
    return spans


def _redact_text(text: str, transducers: Sequence[Transducer]) -> str | None:
    """Return the redacted text, or None if unchanged to avoid sending clean text back to the JVM."""
    parts, offset = [], 0
    for kind, start, end, _ in find_spans(text, transducers):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]]) if parts else None


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    yield from _find_emails(text)
    if any(digit in text for digit in digits):
        rules = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            yield from (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching the domain, then scanning backwards for the local part.

    Matching the local part first would take quadratic time on long words.
    """
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        min_start = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    values = [int(character) for character in reversed(match) if character in digits]
    doubled_sum = sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    return 12 <= len(values) <= 19 and (sum(values[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(character in digits for character in match) <= 15
