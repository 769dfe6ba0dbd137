"""Format conversations with text, images, audio and documents for training.

A turn is a list of typed parts. A visitor flattens them in order: text is escaped, and every
attachment becomes a placeholder, whose URI and expanded token count are recorded. A turn is
rendered as ``<|turn|>role<|says|>content<|end|>``. Only built-in Spark SQL functions are used.

Escaping inserts a backslash after the first character of a control string, even if backslashes
are already there. This prevents marker injection and keeps escaping reversible.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    left,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tokentrail.functions.columns import evaluate_once
from tokentrail.operators.ordered import with_row_number

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
TRAINED_ROLE = "assistant"

# The schema of a part. Each part type sets the fields that apply and leaves the others null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Control strings: any "<|", as in the markers here, and the <s>, <<SYS>> and [INST] pairs of other
# chat templates. The pattern captures their first character, ignoring any backslashes after it.
_IN_CONTROL_STRING = r"(<(?=\\*+(?:\||/?s>|/?SYS>>))|\[(?=\\*+/?INST\]))"


def make_part(part_type: str, **fields: Column) -> Column:
    """Build a part struct, such as ``make_part("image", uri=..., width=..., height=...)``."""
    values = (
        {name: lit(None) for name in PART_FIELDS} | {"type": lit(part_type)} | fields
    )
    return struct(
        *[value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items()]
    )


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add the ``parts`` column required for formatting, wrapping ``text`` as a single part."""
    return turns_df.withColumn("parts", array(make_part("text", text=col("text"))))


def escape(text: Column) -> Column:
    """Escape the control strings in the text. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), _IN_CONTROL_STRING, r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return regexp_replace(text, _IN_CONTROL_STRING + r"\\", "$1")


class PartVisitor(ABC):
    """A visitor that combines one expression per part type into a single column expression."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. A null or unknown type is treated as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the expression for a text part."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the expression for an image part."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the expression for an audio part."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the expression for a document part."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part to its ``text``, or to an attachment's ``type``, ``uri`` and ``tokens``.

    The fields configure how a model's encoders expand a placeholder. A missing or out-of-range
    size defaults to one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def text(self, part: Column) -> Column:
        return self._flat(coalesce(part["text"], lit("")), None, lit(None), lit(None))

    def image(self, part: Column) -> Column:
        tiles = _size_to_units(part["width"] / self.tile_pixels) * _size_to_units(
            part["height"] / self.tile_pixels
        )
        return self._flat(lit(None), "image", part["uri"], tiles * self.tokens_per_tile)

    def audio(self, part: Column) -> Column:
        token_count = _size_to_units(part["seconds"]) * self.tokens_per_second
        return self._flat(lit(None), "audio", part["uri"], token_count)

    def document(self, part: Column) -> Column:
        token_count = _size_to_units(part["pages"]) * self.tokens_per_page
        return self._flat(lit(None), "document", part["uri"], token_count)

    @staticmethod
    def _flat(
        text: Column, part_type: str | None, uri: Column, token_count: Column
    ) -> Column:
        flat_part = struct(text, lit(part_type), uri, token_count)
        return flat_part.cast(
            "struct<text: string, type: string, uri: string, tokens: long>"
        )


def format_turns(
    turns_df: DataFrame, flattener: PartFlattener = PartFlattener()
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role``, ``content`` and ``attachments`` for each turn.

    Role and content are escaped. Adjacent text parts are concatenated before escaping, so a
    control string cannot be injected across parts. Null roles, lists, parts and texts are
    treated as empty. No shuffle is required.
    """
    flat_parts = coalesce(
        transform("parts", lambda part: flattener.visit(part)), array()
    )
    df = turns_df.select(
        "conv_id", "turn", "role", evaluate_once(flat_parts).alias("flat")
    )
    attachment_positions = transform(
        "flat", lambda part, i: when(part["type"].isNotNull(), i + 1)
    )
    df = df.withColumn(
        "stops", array_append(array_compact(attachment_positions), F.size("flat") + 1)
    )

    def render_segment(stop: Column, index: Column) -> Column:
        """Render the text since the previous attachment, then any placeholder at ``stop``."""
        start = coalesce(get("stops", index - 1), lit(0)) + 1
        text = array_join(F.slice("flat", start, stop - start)["text"], "")
        placeholder = concat(lit("<|"), get("flat", stop - 1)["type"], lit("|>"))
        return concat_ws("", escape(text), placeholder)

    attachments = F.filter("flat", lambda part: part["type"].isNotNull())
    return df.select(
        "conv_id",
        "turn",
        escape(col("role")).alias("role"),
        array_join(transform("stops", render_segment), "").alias("content"),
        transform(attachments, lambda part: part.dropFields("text")).alias(
            "attachments"
        ),
    )


def format_conversations(
    turns_df: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    turns_per_row: int = 256,
) -> DataFrame:
    """Aggregate turns (``conv_id``, ``turn``, ``role``, ``parts``) into training examples.

    Returns ``conv_id``, ``section``, the ``formatted`` text, its ``loss_spans`` (zero-based
    ``start`` and ``length`` in code points of each assistant turn's content), its ``attachments``
    in placeholder order, and ``attachment_tokens``, the sum of their expanded token counts.

    A conversation with more than ``turns_per_row`` turns is split into sections to bound row
    and task size. Turns are ordered by ``turn``, nulls last; ties are broken by role, content
    prefix and a hash. Duplicate rows are kept, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored.
    """
    sort_keys = {
        "unnumbered": col("turn").isNull(),
        "turn": col("turn"),
        "opening": left(concat_ws("\n", "role", "content"), lit(80)),
        "fingerprint": xxhash64("role", "content", "attachments"),
    }
    df = format_turns(turns_df, flattener).withColumns(sort_keys)
    df = with_row_number(df, ["conv_id"], list(sort_keys), "position").withColumns(
        {
            "section": floor((col("position") - 1) / turns_per_row),
            "header": concat(lit(TURN), "role", lit(SAYS)),
            "length": length("content").cast("long"),
        }
    )
    window = Window.partitionBy("conv_id", "section").orderBy("position")
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    content_end = F.sum(length("header") + col("length") + len(END)).over(window) - len(
        END
    )
    turn = struct(
        struct((content_end - col("length")).alias("start"), "length").alias("span"),
        (col("role") == TRAINED_ROLE).alias("trained"),
        concat("header", "content", lit(END)).alias("text"),
        "attachments",
    )
    sections = df.select("conv_id", "section", turn.alias("turn")).groupBy(
        "conv_id", "section"
    )
    attachments = flatten("turns.attachments")
    attachment_tokens = aggregate(
        attachments["tokens"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    return sections.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "conv_id",
        "section",
        array_join("turns.text", "").alias("formatted"),
        F.filter("turns", lambda turn: turn["trained"])["span"].alias("loss_spans"),
        attachments.alias("attachments"),
        attachment_tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, leaving placeholders as is."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, SAYS, 1), lit(len(TURN) + 1))
        text = substring_index(turn, SAYS, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{END}\E"), ""), parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated in order with no separator."""
    span_texts = transform(
        spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return array_join(transform(span_texts, unescape), "")


def _size_to_units(size: Column) -> Column:
    return when(size.between(1, 2**24), ceil(size)).otherwise(1)
