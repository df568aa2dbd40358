"""Transducers that deobfuscate PII while tracking character offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

# Each entry is an ASCII character followed by its Cyrillic, Greek or punctuation homoglyphs.
_CONFUSABLES = """
    AАΑ BВΒ CС EЕΕ HНΗ IІΙ JЈ KКΚ MМΜ NΝ OОΟ PРΡ SЅ TТΤ XХΧ YУΥ ZΖ
    aаα cс dԁ eе hһ iіι jј oоο pрρ sѕ vν xх yу
    .。｡ -‐‑‒–−
"""
# Regex character ranges for zero-width characters.
_INVISIBLE_CHARACTERS = (
    "\N{SOFT HYPHEN}"
    "\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}"
    "\N{LEFT-TO-RIGHT EMBEDDING}-\N{RIGHT-TO-LEFT OVERRIDE}"
    "\N{WORD JOINER}-\N{INVISIBLE PLUS}"
    "\N{ZERO WIDTH NO-BREAK SPACE}"
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_MAX_HOMOGLYPH_CODE_POINT = 0x1FBFF


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of a pattern."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]
    cue: re.Pattern | None = None
    """A cheap prefilter on the lowercased text. Must match whenever ``pattern`` can match."""


class NormalisedText:
    """The ``text`` produced by applying transducers in order, with a mapping to source offsets."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text, lowered = source, source.lower()
        # One list per transducer, with (new_start, new_end, old_start, old_end) for each edit.
        self._edits: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            if (not transducer.cue or transducer.cue.search(lowered)) and self._apply(
                transducer
            ):
                lowered = self.text.lower()

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of ``text`` back to the corresponding span of the source."""
        for edits in reversed(self._edits):
            start = _get_original_span(edits, start)[0]
            end = _get_original_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> bool:
        edits = []

        def replace(match: re.Match) -> str:
            replacement = transducer.replace(match)
            if len(replacement) != 1 or len(match[0]) != 1:
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        previous_text, self.text = self.text, transducer.pattern.sub(replace, self.text)
        self._edits.append(edits)
        return self.text != previous_text


def default_transducers() -> list[Transducer]:
    """Build the default deobfuscation rules.

    They strip invisible characters, convert homoglyphs and spelled-out digits and symbols ("plus",
    "at", "dot") to ASCII characters, and separate adjacent numbers.
    """
    homoglyphs = _build_homoglyph_map()
    digit_pattern = "|".join(_DIGIT_NAMES)
    digit_by_name = {name: str(value) for value, name in enumerate(_DIGIT_NAMES)}
    dot = rf"(?:{_bracketed_pattern(r'dot|\.')}| dot )"
    dot_prefilter = r"dot|\. ?[\])}>]"
    complete_number = r"[0-9]{12}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
    number_separator = (
        rf" (?:(?<=[0-9]{{12}} )(?=[0-9])|(?<=[0-9] )(?={complete_number}))"
    )

    def build_rule(pattern: str, replacement: str, prefilter: str) -> Transducer:
        return Transducer(
            re.compile(f"(?ai){pattern}"), lambda _: replacement, re.compile(prefilter)
        )

    return [
        Transducer(re.compile(f"[{_INVISIBLE_CHARACTERS}]"), lambda _: ""),
        Transducer(
            re.compile("[^\x00-\x7f\xc0-\xff]"), lambda m: homoglyphs.get(m[0], m[0])
        ),
        Transducer(
            re.compile(
                rf"(?i)\b((?a:{digit_pattern}))\b(?:[ -](?=(?a:{digit_pattern})\b))?"
            ),
            lambda match: digit_by_name[match[1].lower()],
            re.compile(digit_pattern),
        ),
        build_rule(r"\bplus ?(?=[0-9])", "+", "plus"),
        build_rule(_bracketed_pattern("at|@"), "@", r"[\])}>]"),
        # A bare "at" is a common word, so only replace it before an obfuscated dot.
        build_rule(
            rf"(?<=\w) (?:at|@) (?=[a-z0-9.-]{{1,63}}+{dot}[a-z0-9])",
            "@",
            dot_prefilter,
        ),
        build_rule(rf"(?<=\w){dot}(?=\w)", ".", dot_prefilter),
        build_rule(number_separator, "\n", "[0-9] [0-9]"),
    ]


def _bracketed_pattern(word: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"


def _build_homoglyph_map() -> dict[str, str]:
    """Map confusables, Unicode decimal digits and NFKC-equivalent characters to ASCII."""
    homoglyphs = {
        glyph: canonical
        for canonical, *variants in _CONFUSABLES.split()
        for glyph in variants
    }
    for glyph in map(chr, range(0x80, _MAX_HOMOGLYPH_CODE_POINT + 1)):
        canonical = (
            str(int(glyph))
            if glyph.isdecimal()
            else unicodedata.normalize("NFKC", glyph)
        )
        if len(canonical) == 1 and canonical.isascii():
            homoglyphs[glyph] = canonical
    return homoglyphs


def _get_original_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the pre-edit span of the character at ``position`` in the edited text."""
    if not (index := bisect_right(edits, position, key=itemgetter(0))):
        return position, position + 1
    _, end, old_start, old_end = edits[index - 1]
    if position < end:
        return old_start, old_end
    return old_end + position - end, old_end + position - end + 1
