"""License notice detection using conditional compression.

Each block of text around a keyword is compressed once per license template, using the template as
a raw zstandard dictionary. If the block contains the template, this saves nearly as many bytes as
compressing the template against itself. Templates are ranked by bytes saved, and the best
candidates are diffed against the block word by word. No shuffle is required.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import Match, SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from tidewatch.llm.license_texts import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    LICENSE_TEXTS,
    LicenseText,
)
from tidewatch.llm.text import valid_text

# A version number is a single word. List item numbers match outside the capture group and are skipped.
_WORD_PATTERN = re.compile(
    r"(?m)^[^\w\n]{0,12}[0-9]{1,2}[.)](?= )|([0-9]+(?:\.[0-9]+)+|[^\W_]+)"
)
_COMPRESSION_LEVEL = 9
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "license": pa.string(),
            "confirmed": pa.bool_(),
            "saved_bytes": pa.int32(),
            "similarity": pa.float64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)


class Finding(NamedTuple):
    """A license match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    start: int
    end: int
    license: str
    confirmed: bool
    saved_bytes: int
    similarity: float
    """One minus the ratio of changed words to template words."""
    differences: list[tuple[str, str]]
    """Pairs of the words expected by the template and the words found in their place."""


class _Block:
    """A tokenized slice of text and its compressed size without a dictionary.

    Each word is encoded as an eight-byte hash. With raw characters, entropy coding noise can
    outweigh the few bytes that a short notice saves.
    """

    def __init__(self, text: str, start: int, end: int) -> None:
        matches = [
            match for match in _WORD_PATTERN.finditer(text, start, end) if match[1]
        ]
        # Drop words at the slice boundaries, since they may be truncated.
        matches = matches[start > 0 : len(matches) - (end < len(text))]
        self.words = [match[1].lower() for match in matches]
        self.spans = [match.span() for match in matches]
        self.content = b"".join(
            xxhash.xxh3_64_digest(word.encode()) for word in self.words
        )
        self.plain_size = self.size_with(zstandard.ZstdCompressor(_COMPRESSION_LEVEL))

    def size_with(self, compressor: zstandard.ZstdCompressor) -> int:
        """Return the compressed size in bytes.

        Zero padding lets matches extend to the end of the content and makes any block compressible.
        """
        return len(
            compressor.compress(self.content + bytes(64 + len(self.content) // 16))
        )


class _Template:
    """A reference license text used as a compression dictionary."""

    def __init__(self, license_text: LicenseText) -> None:
        block = _Block(license_text.text, 0, len(license_text.text))
        zstd_dict = zstandard.ZstdCompressionDict(
            block.content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict)
        self._matcher = SequenceMatcher(b=block.words, autojunk=False)
        self.license, self.words, self.own_saving = (
            license_text.license,
            block.words,
            self.saving(block),
        )
        # Search radius around a keyword. Templates of similar length share the same blocks.
        self.reach = max(256, 2 ** (2 * len(block.content)).bit_length())

    def saving(self, block: _Block) -> int:
        """Return the bytes saved by compressing the block with this template as the dictionary."""
        return block.plain_size - block.size_with(self._compressor)

    def longest_run(self, words: list[str]) -> Match:
        """Return the longest contiguous match, at ``a`` in ``words`` and ``b`` in the template."""
        self._matcher.set_seq1(words)
        return self._matcher.find_longest_match()

    def differences(
        self, passage: list[str]
    ) -> tuple[int, int, list[tuple[list, list]]]:
        """Return the match's first and last word indices in the passage, and its word-level diff."""
        self._matcher.set_seq1(passage)
        first, end, changes = 0, len(passage), []
        for (
            tag,
            start,
            stop,
            template_start,
            template_stop,
        ) in self._matcher.get_opcodes():
            if tag == "equal":
                continue
            expected = self.words[template_start:template_stop]
            # Exclude text before or after the template from the match.
            if template_start == 0:
                first = start = max(start, stop - len(expected))
            elif template_stop == len(self.words):
                end = stop = min(stop, start + len(expected))
            if expected or start < stop:
                changes.append((expected, passage[start:stop]))
        return first, end - 1, changes


@dataclass(frozen=True)
class LicenseScanner:
    """Finds passages that match a license template with at least ``min_similarity``.

    A finding is confirmed if it reaches ``confirm_similarity`` and no distinguishing word or
    number differs. A "not" just before the match counts as such a difference. Case, punctuation,
    line breaks and comment markers are ignored.
    """

    wordings: Sequence[LicenseText] = LICENSE_TEXTS
    cues: Sequence[str] = LICENSE_KEYWORDS
    min_saving: float = 0.3
    """Minimum bytes saved to diff a template, as a fraction of what it saves on its own text."""
    min_similarity: float = 0.8
    confirm_similarity: float = 0.9

    def __post_init__(self) -> None:
        for license_text in self.wordings:
            if not any(keyword in license_text.text.lower() for keyword in self.cues):
                raise ValueError(
                    f"a wording of {license_text.license} has no cue, and would be missed"
                )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan ``text`` and add ``findings`` and a sorted array of confirmed ``licenses``.

        Each row is scanned independently and in full. Null or empty text yields two empty arrays.
        Existing columns with these names are overwritten.
        """
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        licenses = sort_array(array_distinct(confirmed["license"]))
        return docs.withColumn("findings", self.findings("text")).withColumn(
            "licenses", licenses
        )

    def findings(self, text: Column | str) -> Column:
        """Return an array column of ``Finding`` structs, ordered by position.

        When findings overlap, the one with the highest score (matching words minus differing
        words) is kept. Ties are broken by most bytes saved, then by template order.
        """

        @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
        def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            templates = [_Template(license_text) for license_text in self.wordings]
            for texts in batches:
                yield pa.array(
                    [self._find(value.as_py(), templates) for value in texts],
                    _FINDINGS_TYPE,
                )

        return find_licenses(valid_text(text))

    def _find(self, text: str, templates: Sequence[_Template]) -> list[Finding]:
        # Encode one byte per character so that keyword offsets match the original text.
        lowercase_text = (
            text.encode("ascii", "replace").lower().replace(b"\n", b" ").decode()
        )
        patterns = [
            re.escape(keyword) for keyword in self.cues if keyword in lowercase_text
        ]
        if not patterns:
            return []
        offsets = [
            match.start() for match in re.finditer("|".join(patterns), lowercase_text)
        ]
        scored_findings = []
        for radius in sorted({template.reach for template in templates}):
            for start, end in _get_candidate_spans(offsets, radius):
                block = _Block(text, start, end)
                savings = {t: t.saving(block) for t in templates if t.reach == radius}
                for template in sorted(savings, key=savings.get, reverse=True):
                    if savings[template] >= self.min_saving * template.own_saving:
                        scored_findings += self._compare(
                            block, template, savings[template]
                        )
        return _remove_overlaps(scored_findings)

    def _compare(
        self, block: _Block, template: _Template, saved_bytes: int
    ) -> Iterator[tuple[int, Finding]]:
        """Yield ``(score, finding)`` for each passage in the block that matches the template."""
        template_words = template.words
        remaining_words = list(block.words)
        max_edits = int((1 - self.min_similarity) * len(template_words) + 1e-9)
        # Any match within the edit limit must contain a contiguous run at least this long.
        min_run_length = max(1, (len(template_words) - max_edits) // (max_edits + 1))
        while (run := template.longest_run(remaining_words)).size >= min_run_length:
            offset = max(run.a - run.b - max_edits, 0)
            passage = block.words[
                offset : run.a - run.b + len(template_words) + max_edits
            ]
            first, last, changes = template.differences(passage)
            num_edits = sum(max(map(len, change)) for change in changes)
            remaining_words[run.a : run.a + run.size] = [""] * run.size
            if num_edits <= max_edits:
                similarity = 1 - num_edits / len(template_words)
                if "not" in block.words[: offset + first][-2:]:
                    changes.insert(0, ([], ["not"]))
                alters_meaning = any(
                    _is_distinguishing_word(word)
                    for old, new in changes
                    for word in old + new
                )
                finding = Finding(
                    block.spans[offset + first][0],
                    block.spans[offset + last][1],
                    template.license,
                    similarity >= self.confirm_similarity and not alters_meaning,
                    saved_bytes,
                    similarity,
                    [(" ".join(old), " ".join(new)) for old, new in changes],
                )
                yield len(template_words) - 3 * num_edits, finding


def _get_candidate_spans(offsets: Sequence[int], radius: int) -> list[tuple[int, int]]:
    """Merge windows of ``radius`` around each offset into bounded spans, never splitting a window."""
    spans: list[tuple[int, int]] = []
    for offset in offsets:
        if spans and offset + radius - spans[-1][0] <= 4 * radius:
            spans[-1] = spans[-1][0], offset + radius
        else:
            spans.append((max(offset - radius, 0), offset + radius))
    return spans


def _remove_overlaps(scored_findings: list[tuple[int, Finding]]) -> list[Finding]:
    selected: list[Finding] = []
    for _, finding in sorted(scored_findings, key=lambda entry: -entry[0]):
        index = bisect_right(selected, finding.start, key=lambda other: other.end)
        if index == len(selected) or finding.end <= selected[index].start:
            selected.insert(index, finding)
    return selected


def _is_distinguishing_word(word: str) -> bool:
    return word in DISTINGUISHING_WORDS or word[0].isdigit()
