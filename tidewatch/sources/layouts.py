"""Record layouts for delimited text feeds. Malformed lines are quarantined, never dropped."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnull, size, split, struct, when

from tidewatch.functions import text
from tidewatch.functions.evaluation import evaluate_once


@dataclass(frozen=True)
class Field:
    """A positional field. ``read`` parses it, returning null if not in the ``expected`` format."""

    name: str
    read: Callable[[Column], Column]
    expected: str


@dataclass(frozen=True, eq=False)
class Layout:
    """A line format with one separator between fields and no header, quoting or trimming.

    Extra fields are ignored. ``columns`` are SQL expressions over the parsed fields, one of which
    produces ``ts_ms``.
    """

    separator: str
    fields: Sequence[Field]
    columns: Sequence[str]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add an ``event`` struct of typed columns and a rejection ``reason``, null if valid."""
        tokens = split("line", self.separator, len(self.fields) + 1)
        values = (
            field.read(get("_pieces", index)).alias(field.name)
            for index, field in enumerate(self.fields)
        )
        reason = when(col("line").isNull(), "the line is null").when(
            size("_pieces") < len(self.fields), f"fewer than {len(self.fields)} fields"
        )
        for field in self.fields:
            reason = reason.when(
                isnull(field.name), f"{field.name} is not {field.expected}"
            )
        return (
            lines.withColumn("_pieces", tokens)
            .withColumn("_values", evaluate_once(struct(*values)))
            .select("*", "_values.*")
            .select(
                *lines.columns,
                struct(*map(expr, self.columns)).alias("event"),
                reason.alias("reason"),
            )
        )

    def events(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines, with ``line`` replaced by the typed columns."""
        valid_df = self.parse(lines).filter(col("reason").isNull())
        return valid_df.select(*lines.drop("line").columns, "event.*")

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines unchanged, with their rejection ``reason``."""
        return self.parse(lines).filter(col("reason").isNotNull()).drop("event")


def _text_field(name: str) -> Field:
    return Field(name, text.non_empty, "filled in")


_EPOCH_SECONDS_FIELD = Field(
    "time", text.epoch_seconds_ms, "1 to 10 digits of epoch seconds"
)

BEHAVIOR = Layout(
    ",",
    [
        Field("user_id", text.integer, "a 64-bit integer"),
        Field("item_id", text.integer, "a 64-bit integer"),
        Field(
            "category_id", partial(text.integer, data_type="int"), "a 32-bit integer"
        ),
        Field("behavior", lambda token: token, "text"),
        _EPOCH_SECONDS_FIELD,
    ],
    ["user_id", "item_id", "category_id", "behavior", "time AS ts_ms"],
)

ACCESS = Layout(
    " ",
    [
        _text_field("ip"),
        _text_field("ident"),
        _text_field("user_id"),
        Field("time", text.local_time_ms, "a real dd/MM/yyyy:HH:mm:ss"),
        Field("zone", text.zone_offset_ms, "+hhmm or -hhmm of at most 18 hours"),
        _text_field("method"),
        _text_field("url"),
    ],
    ["ip", "user_id", "time - zone AS ts_ms", "method", "url"],
)

KEYED = Layout(
    " ",
    [_text_field("event_key"), _EPOCH_SECONDS_FIELD],
    ["event_key", "time AS ts_ms"],
)
