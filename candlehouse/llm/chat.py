"""Render conversations as training text with round-trip validation, using only Spark SQL functions.

    conversation = { start, role, separator, content, end, line feed }

The parser splits on every start marker, ends the role at the first separator and the content at the first end
marker, and then removes the escape backslashes. Each turn is rendered, parsed and compared with its source, and its
escape level is raised until the two are identical. Text that already round-trips, backslashes included, is unchanged.
"""

from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_RECORD = 512


class EscapeLevel(IntEnum):
    """How much of a turn is escaped: nothing, the control strings in it, or those and all its backslashes."""

    NONE = 0
    CONTROLS = 1
    FULL = 2


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings. One inside a text is broken up by a backslash after its first character."""

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._role_controls):
            raise ValueError(
                "A control string needs two characters or more, and none may be a backslash."
            )

    def header(self, role: Column, level: Column) -> Column:
        """Render a turn's header: the start marker, escaped role and separator."""
        return F.concat(
            F.lit(self.start),
            _escape(role, self._role_controls, level),
            F.lit(self.separator),
        )

    def content(self, text: Column, level: Column) -> Column:
        """Escape a turn's text at the given level."""
        return _escape(text, self._text_controls, level)

    def turn(self, header: Column, content: Column) -> Column:
        """Render a complete turn from its header and content."""
        return F.concat(header, content, F.lit(f"{self.end}\n"))

    def unescape(self, content: Column) -> Column:
        """Recover the original text from a turn's content, regardless of its escape level."""
        return _unescape(content, self._text_controls)

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of (`role`, `text`) turns."""

        def parse_turn(segment: Column) -> Column:
            fields = F.split(
                F.substring_index(segment, self.end, 1), _quote_regex(self.separator), 2
            )
            role = _unescape(F.get(fields, 0), self._role_controls)
            return F.struct(
                role.alias("role"), self.unescape(F.get(fields, 1)).alias("text")
            )

        return F.transform(
            F.filter(F.split(rendered, _quote_regex(self.start)), lambda _, i: i > 0),
            parse_turn,
        )

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return self.start, self.end

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return self.start, self.end, self.separator


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Render rows (`conv_id`, `turn`, `role`, `text`) as records with the columns:

    - `conv_id`, the zero-based `part` index, and the conversation's number of `parts`. Each range of `turns_per_record`
      turn numbers forms one part, which is split further if duplicate numbers push it over the limit. This bounds
      record size and distributes long conversations across tasks.
    - `text`, the rendered turns. Concatenating a conversation's parts in `part` order gives its full text.
    - `loss_spans`: the zero-based `start` and `length`, in code points, of the content of each `trained_role` turn.
    - `escaped_turns`, the number of turns that needed escaping.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored, and empty input
    gives empty output. The job fails if a record does not round-trip, which only overlapping control strings can cause.
    """
    records = (
        _render_turns(_assign_parts(turns, turns_per_record), template)
        .groupBy("run", "part", "parts")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "source", "header", "content"))
            ).alias("turns"),
            F.count_if(F.col("level") > EscapeLevel.NONE.value).alias("escaped_turns"),
        )
    )
    rendered_turns = F.transform(
        "turns", lambda turn: template.turn(turn.header, turn.content)
    )
    error_message = F.format_string(
        "Conversation %s does not parse back to its turns.", "conv_id"
    )
    round_trips = template.parse(F.col("text")) == F.col("turns.source")
    return records.withColumn("text", F.array_join(rendered_turns, "")).select(
        "run.conv_id",
        "part",
        "parts",
        F.when(round_trips, F.col("text"))
        .otherwise(F.raise_error(error_message))
        .alias("text"),
        _loss_spans(template, trained_role).alias("loss_spans"),
        "escaped_turns",
    )


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Add each turn's `part` and `place`. Parts are counted on a narrow projection, so text is shuffled only once."""
    run_number = F.coalesce(F.expr(f"turn div {part_size}"), F.lit(2**63 - 1)).alias(
        "number"
    )
    fields = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    sanitized_turns = turns.select(
        F.struct("conv_id", run_number).alias("run"), "turn", *fields
    )
    conv_window = Window.partitionBy("run.conv_id")
    run_parts = F.ceil(F.col("count") / part_size)
    runs = (
        sanitized_turns.groupBy("run")
        .count()
        .withColumn("parts", F.sum(run_parts).over(conv_window))
    )
    runs = runs.withColumn(
        "first_part",
        F.sum(run_parts).over(conv_window.orderBy("run.number")) - run_parts,
    )
    position = (
        F.row_number().over(Window.partitionBy("run").orderBy("turn", "role", "text"))
        - 1
    )
    indexed_turns = sanitized_turns.join(runs, "run").withColumn("place", position)
    return indexed_turns.withColumn(
        "part", F.expr(f"first_part + place div {part_size}")
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn at the lowest escape level that round-trips."""
    role = F.col("role")
    text = F.col("text")
    source = F.struct("role", "text")

    def try_level(level: EscapeLevel) -> Column:
        candidate_level = F.lit(level.value)
        rendered = template.turn(
            template.header(role, candidate_level),
            template.content(text, candidate_level),
        )
        return F.when(template.parse(rendered) == F.array(source), candidate_level)

    min_level = F.coalesce(
        try_level(EscapeLevel.NONE),
        try_level(EscapeLevel.CONTROLS),
        F.lit(EscapeLevel.FULL.value),
    )
    level = F.col("level")
    fields = {
        "source": source,
        "header": template.header(role, level),
        "content": template.content(text, level),
    }
    return turns.withColumn("level", min_level).withColumns(fields)


def _loss_spans(template: ChatTemplate, trained_role: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        span = F.struct(
            (acc.chars + F.length(turn.header)).alias("start"),
            F.length(turn.content).alias("length"),
        )
        spans = F.when(
            turn.source.role == trained_role, F.array_append(acc.spans, span)
        ).otherwise(acc.spans)
        chars = acc.chars + F.length(template.turn(turn.header, turn.content))
        return F.struct(chars.alias("chars"), spans.alias("spans"))

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<chars: int, spans: array<struct<start: int, length: int>>>"
    )
    return F.aggregate("turns", initial, accumulate_spans, lambda acc: acc.spans)


def _escape(field: Column, controls: tuple[str, ...], level: Column) -> Column:
    pattern = "|".join(
        f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
        for control in controls
    )
    escaped = F.when(
        level == EscapeLevel.FULL.value, F.replace(field, F.lit("\\"), F.lit("\\\\"))
    ).otherwise(field)
    return F.when(level == EscapeLevel.NONE.value, field).otherwise(
        F.regexp_replace(escaped, pattern, r"$0\\")
    )


def _unescape(field: Column, controls: tuple[str, ...]) -> Column:
    escapable = "|".join([r"\\", *(_quote_regex(control[1]) for control in controls)])
    return F.regexp_replace(field, rf"\\({escapable})", "$1")


def _quote_regex(text: str) -> str:
    """Return a Java regex that matches `text` literally. `text` must not contain a backslash."""
    return rf"\Q{text}\E"
