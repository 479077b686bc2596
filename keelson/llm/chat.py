"""Format conversations for training, with round-trip validation.

Each turn is rendered, parsed with the template's grammar and compared with its source. Escaping is increased until the
two match, so safe text is left unchanged and no text can inject a turn boundary. The grammar is

    conversation := turn*
    turn         := OPENER label ": " body CLOSER "\\n"

where a body contains neither delimiter. A delimiter in the text is escaped with a backslash before its last character.
Rendering, parsing and escaping are all Spark expressions.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import let, null_to_empty

LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}
TURNS_PER_PART = 1_000

_LABEL_SEPARATOR = ": "
# Roles without a configured label are percent-encoded and given this prefix.
_CUSTOM_ROLE_PREFIX = "@"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, labels for the standard roles, and the roles included in the training loss."""

    opener: str = "### "
    closer: str = "</turn>"
    labels: Mapping[str, str] = field(default_factory=LABELS.copy)
    learnt_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        if any(
            len(delimiter) < 2 or "\\" in delimiter
            for delimiter in (self.opener, self.closer)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if len(set(self.labels.values())) < len(self.labels) or not all(
            map(str.isalnum, self.labels.values())
        ):
            raise ValueError(
                "labels must differ from each other and consist of letters and digits"
            )

    def header(self, role: Column) -> Column:
        label = F.coalesce(
            _look_up(role, self.labels),
            F.concat(F.lit(_CUSTOM_ROLE_PREFIX), F.url_encode(role)),
        )
        return F.concat(F.lit(self.opener), label, F.lit(_LABEL_SEPARATOR))

    def render(self, header: Column, body: Column) -> Column:
        return F.concat(header, body, F.lit(f"{self.closer}\n"))

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Return escape functions, weakest first: no-op, delimiters only, then also those that already look escaped."""
        return [
            lambda text: text,
            lambda text: F.regexp_replace(text, self._inside_controls("", ""), r"\\"),
            lambda text: F.regexp_replace(
                text, self._inside_controls("", r"\\*+"), r"\\"
            ),
        ]

    def unescape(self, body: Column) -> Column:
        unescaped = F.regexp_replace(body, self._inside_controls(r"\\", r"\\*+"), "")
        return F.when(body.contains("\\"), unescaped).otherwise(body)

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into the `role` and `text` of each turn. Malformed segments become null elements."""
        terminator = f"{self.closer}\n"

        def parse_turn(segment: Column) -> Column:
            inner_length = F.length(segment) - len(terminator)
            is_closed_once = segment.endswith(terminator) & (
                F.instr(segment, self.closer) == inner_length + 1
            )
            parts = F.split(
                F.left(segment, inner_length), re.escape(_LABEL_SEPARATOR), 2
            )
            return F.when(is_closed_once, let(parts, parse_label_and_body))

        def parse_label_and_body(parts: Column) -> Column:
            label, roles = parts[0], {
                label: role for role, label in self.labels.items()
            }
            custom_role = F.when(
                label.startswith(_CUSTOM_ROLE_PREFIX),
                F.try_url_decode(F.substr(label, F.lit(2))),
            )
            role = F.coalesce(_look_up(label, roles), custom_role)
            return F.when(
                (F.size(parts) == 2) & role.isNotNull(),
                _turn(role, self.unescape(F.get(parts, 1))),
            )

        def parse_segments(segments: Column) -> Column:
            turns = F.transform(F.slice(segments, 2, F.size(segments)), parse_turn)
            return F.when(segments[0] == "", turns).otherwise(F.array(F.lit(None)))

        return let(F.split(formatted, re.escape(self.opener)), parse_segments)

    def _inside_controls(self, target: str, gap: str) -> str:
        """Build a regex matching `target` before a delimiter's last character, allowing `gap` between the two."""
        delimiters = (self.opener, self.closer)
        return "|".join(
            f"(?<={re.escape(delim[:-1])}){target}(?={gap}{re.escape(delim[-1])})"
            for delim in delimiters
        )


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return `conv_id`, `turn`, `role`, `text`, `header` and the minimally escaped `body` that round-trips."""
    source = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def keep_if_round_trips(body: Column) -> Column:
        parsed = template.parse(template.render(F.col("header"), body))
        return F.when(parsed == F.array(_turn(F.col("role"), F.col("text"))), body)

    candidates = [
        let(escape(F.col("text")), keep_if_round_trips) for escape in template.escapes()
    ]
    overlap_error = F.raise_error(
        F.lit(
            "the template's control strings overlap, so that a turn cannot be read back"
        )
    )
    with_header = source.withColumn("header", template.header(F.col("role")))
    return with_header.withColumn("body", F.coalesce(*candidates, overlap_error))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the `formatted` text, `loss_spans`, `n_escaped` turn count and `round_trip` flag for each `conv_id`.

    A span covers the text of one turn included in the loss, with a zero-based `start` and `length` in code points, and
    `byte_start` and `byte_length` in UTF-8 bytes. Use `format_in_parts` for conversations too long for a single row.

    Turns are ordered by `turn`, nulls last, then by role and text. A null text or role is treated as empty, duplicate
    rows are kept as separate turns, and rows with a null `conv_id` form one conversation. Empty input produces an empty
    result, and other columns are ignored.
    """
    return _join_turns(render_turns(turns, template), ["conv_id"], template)


def format_in_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like `format_conversations`, but with one row per `conv_id` and `part` to spread long conversations over tasks.

    Each part covers `turns_per_part` consecutive turn numbers, and rows with a null `turn` get a null `part`. Parts
    round-trip independently, with spans relative to the start of the part. Concatenating them in `part` order, nulls
    last, gives the full conversation.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    part = F.expr(f"turn DIV {turns_per_part} - if(turn % {turns_per_part} < 0, 1, 0)")
    return _join_turns(
        render_turns(turns, template).withColumn("part", part),
        ["conv_id", "part"],
        template,
    )


def _join_turns(
    turns: DataFrame, keys: Sequence[str], template: ChatTemplate
) -> DataFrame:
    rendered = turns.withColumn(
        "rendered", template.render(F.col("header"), F.col("body"))
    )
    turn_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)

    def build_span_fields(size: Callable[[str], Column], prefix: str) -> list[Column]:
        start = (
            F.sum(size("rendered")).over(cumulative_window)
            - size("rendered")
            + size("header")
        )
        return [
            start.alias(f"{prefix}start"),
            size("body").cast("long").alias(f"{prefix}length"),
        ]

    with_spans = rendered.withColumn(
        "span",
        F.struct(
            *build_span_fields(F.length, ""),
            *build_span_fields(F.octet_length, "byte_"),
        ),
    )
    turn_struct = F.struct(
        "span", "rendered", _turn(F.col("role"), F.col("text")).alias("source")
    )
    aggregated = with_spans.groupBy(*keys).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("parts"),
        F.count_if(F.col("body") != F.col("text")).alias("n_escaped"),
    )
    loss_turns = F.filter(
        "parts", lambda turn: turn["source"]["role"].isin(*template.learnt_roles)
    )
    conversations = aggregated.withColumn(
        "formatted", F.array_join("parts.rendered", "")
    )
    round_trip = template.parse(F.col("formatted")) == F.col("parts.source")
    spans = loss_turns["span"].alias("loss_spans")
    return conversations.select(
        *keys, "formatted", spans, "n_escaped", round_trip.alias("round_trip")
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return let(
                F.substring(data, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                ),
                template.unescape,
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    return let(formatted.cast("binary"), concat_spans)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _look_up(key: Column, table: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[F.when(key == name, value) for name, value in table.items()],
        F.lit(None).cast("string"),
    )
