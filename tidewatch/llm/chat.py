"""Convert chat records with different layouts into uniform training text with a loss mask.

The nested field paths of a JSON record are hashed into a schema fingerprint. The fingerprint
selects a declared ``ChatLayout``, which maps fields to turns, and a ``ChatTemplate`` renders the
turns. Implemented entirely with column expressions.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    length,
    lit,
    map_entries,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tidewatch.llm.text import bind_once

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class FieldMapping:
    """Maps fields to one turn with a fixed role, joining non-empty values with a blank line.

    No turn is produced if all fields are optional and absent.
    """

    role: str
    required: Sequence[str] = ()
    optional: Sequence[str] = ()

    def turns(self, record: Column) -> Column:
        """Extract an array of zero or one turns from the record."""
        values = (_get_field(record, path) for path in [*self.required, *self.optional])
        non_null = array_compact(F.array(*values))
        turn = _build_turn(
            lit(self.role), array_join(array_remove(non_null, ""), "\n\n")
        )
        return when(size(non_null) > 0, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class MessageMapping:
    """Maps each array element to a turn. ``roles`` maps role aliases to canonical names."""

    array: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    optional = ()

    @property
    def required(self) -> Sequence[str]:
        """The field paths of a message's role and text."""
        return f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"

    def turns(self, record: Column) -> Column:
        """Extract the record's messages as an array of turns."""

        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role)
            renamed = (when(role == old, new) for old, new in self.roles.items())
            return _build_turn(coalesce(*renamed, role), _get_field(message, self.text))

        return transform(_get_field(record, self.array, "array<variant>"), to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """A chat record schema, defined by an ordered sequence of field-to-turn mappings."""

    name: str
    places: Sequence[FieldMapping | MessageMapping]

    def path_sets(self) -> Iterator[list[str]]:
        """Yield each valid combination of field paths for this layout as a sorted list."""
        required = [path for mapping in self.places for path in mapping.required]
        optional = [path for mapping in self.places for path in mapping.optional]
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield sorted({*required, *subset})

    def turns(self, record: Column) -> Column:
        """Extract the record's canonical turns as an array of (``role``, ``text``) structs."""
        return concat(*(mapping.turns(record) for mapping in self.places))


_SYSTEM_PROMPT = FieldMapping(SYSTEM, optional=["system"])


def _build_prompt_response_layout(
    prompt_field: str, response_field: str, *context_fields: str
) -> ChatLayout:
    mappings = [
        _SYSTEM_PROMPT,
        FieldMapping(USER, [prompt_field], context_fields),
        FieldMapping(ASSISTANT, [response_field]),
    ]
    return ChatLayout(f"{prompt_field}_{response_field}", mappings)


def _build_multi_turn_layout(mapping: MessageMapping) -> ChatLayout:
    return ChatLayout(mapping.array, [_SYSTEM_PROMPT, mapping])


LAYOUTS = (
    _build_multi_turn_layout(MessageMapping("messages", "role", "content")),
    _build_multi_turn_layout(
        MessageMapping(
            "conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}
        )
    ),
    _build_multi_turn_layout(
        MessageMapping("dialog.turns", "author.role", "content.text")
    ),
    _build_prompt_response_layout("prompt", "completion"),
    _build_prompt_response_layout("prompt", "response"),
    _build_prompt_response_layout("instruction", "output", "input"),
    _build_prompt_response_layout("instruction", "response", "context"),
    _build_prompt_response_layout("question", "answer", "context"),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Inside a role or text, the escape character and the markers are replaced by the escape character
    and a digit. This prevents content from injecting turns and guarantees a lossless round trip.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        markers = self.opening, self.closing, self.separator
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("the escape must be one character, and no digit")
        for marker in markers:
            overlaps = any(marker.startswith(marker[i:]) for i in range(1, len(marker)))
            if not marker or marker[0].isdigit() or self.escape in marker or overlaps:
                raise ValueError(
                    f"{marker!r} could not be told from the text around it"
                )
        if "".join([*markers, "\n"]).count(self.closing) > 1:
            raise ValueError("the closing marker must not be part of another")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``text`` and the ``loss_spans`` covering assistant content.

        Each span has a ``start`` and an exclusive ``end``, as zero-based code point offsets.
        """

        def render_turn(turn: Column) -> Column:
            role = self._escaped(turn["role"], self.separator)
            head = concat(lit(self.opening), role, lit(self.separator))
            body = self._escaped(turn["text"])
            is_assistant = turn["role"] == ASSISTANT
            return struct(
                head.alias("head"), body.alias("body"), is_assistant.alias("learned")
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + length(turn["head"])
            end = start + length(turn["body"])
            span = struct(start.alias("start"), end.alias("end"))
            spans = acc["spans"]
            spans = when(turn["learned"], array_append(spans, span)).otherwise(spans)
            return struct((end + len(self._ending)).alias("end"), spans.alias("spans"))

        def concat_turns(parts: Column) -> Column:
            ending = lit(self._ending)
            texts = transform(
                parts, lambda turn: concat(turn["head"], turn["body"], ending)
            )
            empty_spans = F.array().cast("array<struct<start: int, end: int>>")
            initial = struct(lit(0).alias("end"), empty_spans.alias("spans"))
            spans = aggregate(parts, initial, accumulate_spans)["spans"]
            return struct(
                array_join(texts, "").alias("text"), spans.alias("loss_spans")
            )

        return bind_once(transform(turns, render_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse rendered text back into an array of turns."""

        def parse_turn(rendered: Column) -> Column:
            content = substr(rendered, lit(len(self.opening) + 1))
            parts = split(content, _quote_regex(self.separator), 2)
            return bind_once(
                parts,
                lambda pair: _build_turn(self._plain(pair[0]), self._plain(pair[1])),
            )

        return transform(
            array_remove(split(text, _quote_regex(self._ending)), ""), parse_turn
        )

    def loss_text(self, text: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""
        masked = transform(
            spans, lambda s: substr(text, s["start"] + 1, s["end"] - s["start"])
        )
        return self._plain(array_join(masked, ""))

    @property
    def _ending(self) -> str:
        return f"{self.closing}\n"

    def _codes(self, *extra_markers: str) -> list[tuple[str, str]]:
        markers = self.escape, self.opening, self.closing, *extra_markers
        return [
            (marker, f"{self.escape}{index}") for index, marker in enumerate(markers)
        ]

    def _escaped(self, text: Column, *extra_markers: str) -> Column:
        return reduce(_replace, self._codes(*extra_markers), text)

    def _plain(self, text: Column) -> Column:
        replacements = [
            (code, marker) for marker, code in reversed(self._codes(self.separator))
        ]
        return reduce(_replace, replacements, text)


def format_records(
    records: DataFrame,
    record_col: Column | str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``turns``, ``text`` and ``loss_spans`` to JSON records.

    The fingerprint ignores field order and fields that no layout references. If several layouts
    share a fingerprint, the first is used. Null, malformed and unrecognised records are kept, with
    null layout, turns, text and spans. A null role or text in a message becomes an empty string.
    Each row is formatted independently, without truncation. Existing columns with any of the five
    output names are overwritten.
    """
    layout_paths = [
        (paths, layout.name) for layout in layouts for paths in layout.path_sets()
    ]
    known_paths = sorted({path for paths, _ in layout_paths for path in paths})
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)

    def match_layout(parsed: Column, fingerprint: Column) -> Column:
        names = (
            when(fingerprint == _fingerprint(lit(p)), name) for p, name in layout_paths
        )
        return bind_once(
            coalesce(*names), lambda name: apply_layout(parsed, fingerprint, name)
        )

    def apply_layout(parsed: Column, fingerprint: Column, name: Column) -> Column:
        turns = coalesce(
            *(when(name == layout.name, layout.turns(parsed)) for layout in layouts)
        )
        return struct(
            fingerprint.alias("fingerprint"), name.alias("layout"), turns.alias("turns")
        )

    def normalize_record(parsed: Column) -> Column:
        paths = array_intersect(lit(known_paths), field_paths(parsed, depth))
        return bind_once(
            _fingerprint(paths), lambda fingerprint: match_layout(parsed, fingerprint)
        )

    # Compute each struct once in a column named after one of its fields, then unpack it.
    parsed_df = records.withColumn(
        "turns", bind_once(try_parse_json(record_col), normalize_record)
    )
    canonical_df = _unpack_struct(
        parsed_df, "turns", ["fingerprint", "layout", "turns"]
    )
    rendered_df = canonical_df.withColumn("text", template.render(col("turns")))
    return _unpack_struct(rendered_df, "text", ["text", "loss_spans"])


def field_paths(record: Column, depth: int) -> Column:
    """Return a variant's sorted field paths, such as ``messages[].role``, up to ``depth`` levels.

    Null fields are omitted unless they are inside an array.
    """

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        members = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                members,
                lambda m: build_node(concat_ws(".", path, m["key"]), m["value"]),
            ),
            transform(
                elements, lambda e: build_node(concat_ws("", path, lit("[]")), e)
            ),
            F.array(parent),
        )

    nodes = F.array(build_node(lit(None).cast("string"), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    present = F.filter(
        nodes, lambda n: n["path"].contains("[]") | ~is_variant_null(n["value"])
    )
    return sort_array(array_compact(array_distinct(present["path"])))


def aggregate_messages(df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into ``messages`` per ID and ``part``.

    Each part covers ``turns_per_part`` consecutive turn numbers, which spreads very long
    conversations across tasks to avoid skew. Concatenating the formatted parts in order gives the
    formatted conversation. Rows with duplicate turn numbers are all kept, ordered by role and text.
    Null turns go into a null part that sorts first, null IDs form one conversation, and a null role
    or text becomes an empty string.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    message = struct(role.alias("role"), text.alias("content")).alias("message")
    sorted_turns = sort_array(collect_list(struct("turn", message)))
    part = call_function("div", col("turn"), lit(turns_per_part)).alias("part")
    return df.groupBy("conv_id", part).agg(sorted_turns["message"].alias("messages"))


def _fingerprint(sorted_paths: Column) -> Column:
    return xxhash64(array_join(sorted_paths, "\n"))


def _get_field(record: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(record, f"$.{path}", data_type)


def _build_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _unpack_struct(
    df: DataFrame, struct_col: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names})


def _replace(text: Column, change: tuple[str, str]) -> Column:
    return replace(text, *map(lit, change))


def _quote_regex(text: str) -> str:
    return f"\\Q{text}\\E"
