"""Chat formatting with round-trip validation, using only built-in Spark functions.

Each turn is rendered, parsed back and compared with its input. On a mismatch it is rendered again
at the next escape level, so content that does not conflict with the template is left unchanged.
The assembled conversation is then validated with one more round trip.

There are two escape sequences. `\\&` decodes to the empty string and is inserted into a delimiter
to stop it from matching. A doubled backslash decodes to a single one. Any other backslash is
literal text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.llm.corpus import let, empty_if_null

_EMPTY_ESCAPE = "\\&"
VERBATIM, BROKEN_CONTROLS, DOUBLED_BACKSLASHES, GUARDED_EDGES = ESCAPE_LEVELS = range(4)


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: `opening`, role label, `separator`, text, `closing`, newline.

    A role with no entry in `labels` uses its name as the label.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    labels: tuple[tuple[str, str], ...] = (
        ("system", "System"),
        ("user", "User"),
        ("assistant", "Assistant"),
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for delimiter in (self.opening, self.separator, self.closing):
            if len(delimiter) < 2 or set(delimiter) & set(_EMPTY_ESCAPE):
                raise ValueError(
                    f"{delimiter!r} needs two characters or more, none of them {_EMPTY_ESCAPE}"
                )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of `role` and `text`."""

        def parse_turn(segment: Column) -> Column:
            content = F.substring_index(segment, self.closing, 1)
            return let(F.split(content, re.escape(self.separator), 2), parse_fields)

        def parse_fields(parts: Column) -> Column:
            role = _unescape(parts[0])
            for name, label in self.labels:
                role = F.when(parts[0] == label, name).otherwise(role)
            return F.struct(
                role.alias("role"), _unescape(F.get(parts, 1)).alias("text")
            )

        segments = F.split(formatted, re.escape(self.opening))
        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn's `head` and `body` at the lowest escape `level` that round-trips."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))
        candidates = []
        for level in ESCAPE_LEVELS:
            head = self._head(role, level)
            body = _escape(text, level, self.opening, self.closing)
            round_trips = self.parse(F.concat(head, body, self.tail())) == expected
            candidate = F.struct(
                head.alias("head"), body.alias("body"), F.lit(level).alias("level")
            )
            candidates.append(F.when(round_trips, candidate))
        return F.coalesce(*candidates, _raise_ambiguous_template())

    def tail(self) -> Column:
        return F.lit(f"{self.closing}\n")

    def _head(self, role: Column, level: int) -> Column:
        role_label = _escape(role, level, self.opening, self.separator, self.closing)
        for name, label in self.labels:
            role_label = F.when(role == name, label).otherwise(role_label)
        return F.concat(F.lit(self.opening), role_label, F.lit(self.separator))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training texts with a loss mask.

    Returns `conv_id`, `part`, the `formatted` text, the highest `escape_level` used, and
    `loss_spans`: the offsets of the trained roles' texts, in code points (`start`, `end`) and in
    UTF-8 bytes (`start_byte`, `end_byte`). End offsets are exclusive.

    Conversations are split into parts of `turns_per_part` turn numbers, so a very long one is
    distributed across tasks. Concatenating the parts in order gives the full conversation. Pass
    None to get a single part, numbered 0.

    A null role or text is treated as empty. Turns with a null number sort last, in a null part if
    splitting is enabled. Ties are broken by role and then text, and duplicate rows are kept as
    separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("bigint")
    )
    group_keys = ["conv_id", "part"]
    content_cols = [empty_if_null(name).alias(name) for name in ("role", "text")]
    rendered_df = (
        turns_df.select("conv_id", part.alias("part"), "turn", *content_cols)
        .repartition(*group_keys)
        .withColumn("rendered", template.render(F.col("role"), F.col("text")))
        .select(*group_keys, "turn", "role", "text", "rendered.*")
        .withColumn("piece", F.concat("head", "body", template.tail()))
    )
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_cols = []
    for suffix, length_fn in (("", F.length), ("_byte", F.octet_length)):
        end = F.sum(length_fn("piece")).over(cumulative_window) - length_fn(
            template.tail()
        )
        offset_cols += [
            (end - length_fn("body")).alias(f"start{suffix}"),
            end.alias(f"end{suffix}"),
        ]
    conversations_df = (
        rendered_df.withColumn("span", F.struct(*offset_cols))
        .groupBy(*group_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("span", "piece", "role", "text"))
            ).alias("turns"),
            F.max("level").alias("escape_level"),
        )
        .withColumn("formatted", F.array_join("turns.piece", ""))
    )
    expected = F.transform("turns", lambda turn: turn.dropFields("span", "piece"))
    round_trips = template.parse(F.col("formatted")) == expected
    trained_turns = F.filter(
        "turns", lambda turn: turn["role"].isin(*template.trained_roles)
    )
    return conversations_df.select(
        *group_keys,
        F.when(round_trips, F.col("formatted"))
        .otherwise(_raise_ambiguous_template())
        .alias("formatted"),
        trained_turns["span"].alias("loss_spans"),
        "escape_level",
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(encoded: Column, span: Column) -> Column:
        num_bytes = span["end_byte"] - span["start_byte"]
        return _unescape(
            F.substring(encoded, span["start_byte"] + 1, num_bytes).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda encoded: F.array_join(
            F.transform(loss_spans, lambda span: extract_span(encoded, span)), ""
        ),
    )


def _escape(text: Column, level: int, *delimiters: str) -> Column:
    if level >= DOUBLED_BACKSLASHES:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    if level >= BROKEN_CONTROLS:
        delimiter_pattern = "|".join(map(re.escape, delimiters))
        text = F.regexp_replace(text, f"(?s)(?={delimiter_pattern}).", r"$0\\&")
    if level >= GUARDED_EDGES:
        text = F.concat(F.lit(_EMPTY_ESCAPE), text, F.lit(_EMPTY_ESCAPE))
    return text


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|&)", "$1")


def _raise_ambiguous_template() -> Column:
    return F.raise_error(
        "The template's own control strings and labels conflict with each other"
    )
