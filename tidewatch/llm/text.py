"""What the operators call a word, and small helpers for expressions over long arrays.

A word is a run of ASCII letters, digits and characters beyond ASCII.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    split,
    transform,
    translate,
)

_SEPARATORS_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


def valid_text(text: Column | str) -> Column:
    """The text as Python can decode it: null is empty, and broken UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column | str) -> Column:
    """The words of a text, with A to Z in lower case. Null has none."""
    return _split(translate(text, ascii_uppercase, ascii_lowercase))


def word_count(text: Column | str) -> Column:
    """The number of ``words``."""
    return size(_split(text)).cast("bigint")


def normalize_words(text: str) -> bytes:
    """Inside a task: the text in lower case as UTF-8, with only spaces between its words."""
    return text.lower().encode().translate(_SEPARATORS_TO_SPACES)


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    A plain column can be inlined into a lambda, which would compute it again for every element.
    """
    return transform(array(value), lambda bound: use(bound))[0]


def _split(text: Column | str) -> Column:
    """Both classes are ASCII only. A split at spaces needs no pattern, and is much the faster."""
    spaced = regexp_replace(coalesce(text, lit("")), r"[\p{Punct}\p{Cntrl}]", " ")
    return array_remove(split(spaced, " "), "")
