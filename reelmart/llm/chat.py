"""Formatting of multimodal conversations as training text with a loss mask.

A turn has a `conv_id`, a `turn` number, a `role` and `parts` of type `PART_SCHEMA`. A visitor
flattens each part to text or to a numbered placeholder. Everything runs as Spark SQL expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from reelmart.llm.texts import sanitize_text

# `type` is text, image, audio or document; each type uses only the fields relevant to it.
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
TURNS_PER_SEGMENT = 1_024
CHARS_PER_SEGMENT = 1 << 22
_CHAR_REFERENCE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: `start`, the role, `content`, the flattened parts, `end`.

    Markers and placeholders must begin with one of the `reserved` strings. When such a string
    occurs in a role or text, its first character is escaped as a character reference such as
    `&#60;`, as is the `&` of `&#`. All other text is unchanged.
    """

    start: str = "<|turn|>"
    content: str = "<|content|>"
    end: str = "<|end|>\n"
    placeholder: str = "<|%s_%d|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for marker in (self.start, self.content, self.end, self.placeholder):
            if not marker.startswith(self.reserved):
                raise ValueError(f"{marker!r} must begin with a reserved string")
        if any(token[0] in "&#;0123456789" for token in self.reserved):
            raise ValueError(
                "a reserved string must not begin like a character reference"
            )

    def escape(self, text: Column) -> Column:
        """Escape reserved strings in `text`, including prefixes the next part could complete."""
        tokens = (_CHAR_REFERENCE_PREFIX, *self.reserved)
        for first_char in self._initials():
            suffixes = [token[1:] for token in tokens if token[0] == first_char]
            full_patterns = [re.escape(suffix) for suffix in suffixes]
            partial_patterns = {
                re.escape(suffix[:size]) + r"\z"
                for suffix in suffixes
                for size in range(len(suffix))
            }
            pattern = f"{re.escape(first_char)}(?={'|'.join(full_patterns + sorted(partial_patterns))})"
            text = regexp_replace(text, pattern, f"&#{ord(first_char)};")
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the characters replaced by `escape`."""
        for first_char in reversed(self._initials()):
            text = replace(text, lit(f"&#{ord(first_char)};"), lit(first_char))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turn structs with unescaped `role` and `text`."""

        def parse_turn(raw_turn: Column) -> Column:
            role = substring_index(raw_turn, self.content, 1)
            text = substring_index(
                substring_index(raw_turn, self.content, -1), self.end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.start)), ""), parse_turn
        )

    def _initials(self) -> list[str]:
        return list(
            dict.fromkeys(
                token[0] for token in (_CHAR_REFERENCE_PREFIX, *self.reserved)
            )
        )


@dataclass(frozen=True)
class PartVisitor:
    """Converts parts to text or attachments. Subclass it for model-specific token counting.

    Every method returns a struct of `kind`, `text` and `n_tokens`, the number of tokens the model's
    encoder expands the placeholder into. `n_tokens` is null if the part has no valid size.
    """

    patch_pixels: int = 28
    longest_side: int = 1_344
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's `type`, defaulting to text if it is null."""
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.attachment("file", lit(None)))
        )

    def visit_text(self, part: Column) -> Column:
        """Use the part's sanitized text, treating null as empty."""
        return self.attachment("text", lit(None)).withField(
            "text", sanitize_text(part["text"])
        )

    def visit_image(self, part: Column) -> Column:
        """Count one token per patch after downscaling the image to fit `longest_side`."""
        sides = [
            when(part[side] > 0, part[side].cast("long"))
            for side in ("width", "height")
        ]
        longest = greatest(*sides, lit(self.longest_side))
        patch_cols, patch_rows = (
            ceil(side * self.longest_side / (longest * self.patch_pixels))
            for side in sides
        )
        return self.attachment("image", patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Compute the token count from the audio duration."""
        seconds = when(part["seconds"].between(0, 1e9), part["seconds"])
        return self.attachment("audio", ceil(seconds * self.audio_tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Compute the token count from the number of pages."""
        pages = when(part["pages"] >= 0, part["pages"].cast("long"))
        return self.attachment("document", pages * self.tokens_per_page)

    @staticmethod
    def attachment(kind: str, n_tokens: Column) -> Column:
        """Build the result struct for a part that is rendered as a placeholder."""
        return struct(
            lit(kind).alias("kind"),
            lit(None).cast("string").alias("text"),
            n_tokens.cast("long").alias("n_tokens"),
        )


def text_parts(text: str | Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    null_fields = [lit(None)] * 5
    return array(struct(lit("text"), text, *null_fields).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
    chars_per_segment: int = CHARS_PER_SEGMENT,
) -> DataFrame:
    """Format each conversation as training `text` with loss spans and attachment metadata.

    `loss_spans` cover the text parts of the trained roles. `attachments` list the placeholders in
    order, with their `kind`, `uri` and `n_tokens` (summed in `attachment_tokens`). Both have a
    zero-based `start` and a `length` in code points. Placeholders are numbered from 1 in each turn.

    A typical conversation produces one row. Long ones are split at turn boundaries so they need
    not fit in one task: each row covers at most `turns_per_segment` turn numbers and about
    `chars_per_segment` characters. Concatenate the rows' text in `segment` order to rebuild them.

    Turns are sorted by number (nulls last), then by content, and duplicates are kept. A null role,
    text or `parts` is treated as empty, null `conv_id`s form one conversation, and a part of an
    unknown type becomes a `file` attachment. Other columns are ignored.
    """
    rendered = _render_turns(turns, template, visitor).withColumn(
        "turn_range", expr(f"nvl(floor(turn / {turns_per_segment}), {2**63 - 1})")
    )
    running_window = (
        Window.partitionBy("conv_id", "turn_range")
        .orderBy(asc_nulls_last("turn"), "text", "attachments", "loss_spans")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rendered.withColumn(
        "at", F.sum(length("text")).over(running_window) - length("text")
    )
    sorted_turns = sort_array(
        collect_list(struct("at", "text", "loss_spans", "attachments"))
    )

    def to_segment_spans(span_field: str) -> Column:
        def shift_spans(turn: Column) -> Column:
            shift = turn["at"] - col("turns")[0]["at"]
            return transform(
                turn[span_field], lambda x: x.withField("start", x["start"] + shift)
            )

        return flatten(transform("turns", shift_spans)).alias(span_field)

    return (
        with_offsets.groupBy(
            "conv_id", "turn_range", expr(f"at DIV {chars_per_segment} AS char_range")
        )
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            struct("turn_range", "char_range").alias("segment"),
            F.size("turns").cast("long").alias("n_turns"),
            array_join("turns.text", "").alias("text"),
            to_segment_spans("loss_spans"),
            to_segment_spans("attachments"),
        )
        .withColumn(
            "attachment_tokens",
            expr(
                "aggregate(attachments.n_tokens, 0L, (total, n) -> total + nvl(n, 0))"
            ),
        )
    )


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract the unescaped text covered by each of a formatted row's `loss_spans`."""
    return transform(
        "loss_spans",
        lambda span: template.unescape(
            col("text").substr(span["start"] + 1, span["length"])
        ),
    )


def _render_turns(
    turns: DataFrame, template: ChatTemplate, visitor: PartVisitor
) -> DataFrame:
    """Render each turn's `text`, with turn-relative offsets in `loss_spans` and `attachments`."""

    def render_part(part: Column, index: Column) -> Column:
        attachment_number = F.size(
            array_remove(F.slice("visited.kind", 1, index + 1), "text")
        )
        placeholder = format_string(
            template.placeholder, part["kind"], attachment_number
        )
        return when(part["kind"] == "text", template.escape(part["text"])).otherwise(
            placeholder
        )

    def build_span(part: Column, index: Column) -> Column:
        start = aggregate(
            F.slice("pieces", 1, index),
            length("header").cast("long"),
            lambda acc, piece: acc + length(piece),
        )
        return struct(
            start.alias("start"),
            length(col("pieces")[index]).cast("long").alias("length"),
            part["kind"].alias("kind"),
            col("parts")[index]["uri"].alias("uri"),
            part["n_tokens"].alias("n_tokens"),
        )

    role = sanitize_text("role")
    is_trained_role = role.isin(*template.trained_roles)
    loss_spans = F.filter(
        "spans", lambda span: is_trained_role & (span["kind"] == "text")
    )
    header = concat(lit(template.start), template.escape(role), lit(template.content))
    return (
        turns.select(
            "conv_id", "turn", "role", coalesce("parts", array()).alias("parts")
        )
        .withColumns({"header": header, "visited": transform("parts", visitor.visit)})
        .withColumn("pieces", transform("visited", render_part))
        .withColumn("spans", transform("visited", build_span))
        .select(
            "conv_id",
            "turn",
            concat("header", array_join("pieces", ""), lit(template.end)).alias("text"),
            transform(
                loss_spans, lambda span: span.dropFields("kind", "uri", "n_tokens")
            ).alias("loss_spans"),
            F.filter("spans", lambda span: span["kind"] != "text").alias("attachments"),
        )
    )
