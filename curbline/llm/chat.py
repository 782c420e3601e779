"""Chat formatting by prefix-target expansion, using only DataFrame operations.

Each assistant turn becomes a separate example: all earlier turns are its context, and the loss
mask covers only that reply. A conversation is rendered once and its examples are prefixes of that
text, which avoids shuffling a copy of the context for every example.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    equal_null,
    explode,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split_part,
    struct,
    substring,
    transform,
    when,
)

from curbline.llm.columns import null_to_empty
from curbline.operators.joins import broadcast_if_small
from curbline.storage import materialize

# Output size is quadratic in conversation length. Above this many turns, it is worth a second
# shuffle to distribute a conversation's blocks of examples across tasks.
_MAX_SINGLE_TASK_TURNS = 512
_EXAMPLES_PER_BLOCK = 32


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` markers of other templates are
    escaped with a backslash after their first character. Strings that already look escaped get an
    extra backslash, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} needs two characters or more, no backslash, and after its first "
                    "character none that a control string begins with."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which must not appear unescaped in a role or text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    @property
    def _opener(self) -> str:
        """A regex that captures the first character of a control string at any escape depth."""
        patterns = (
            rf"{_escape_regex(control[0])}(?=\\*+{_escape_regex(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, self._opener, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove one level of escaping. Inverse of ``escape``."""
        return regexp_replace(text, self._opener + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""
        turn_pattern = (
            f"(?s){_escape_regex(self.turn_start)}(.*?){_escape_regex(self.turn_end)}"
        )

        def parse_turn(body: Column) -> Column:
            role, text = (split_part(body, lit(self.role_end), lit(n)) for n in (1, 2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 1), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Render each conversation's full ``text`` and collect its example boundaries in ``cuts``."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    rendered = concat(header, template.escape(text), lit(template.turn_end))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = role == "assistant"
    turn_end_len = len(template.turn_end)
    turns_with_offsets = (
        turns.withColumn("rendered", rendered)
        .withColumn(
            "end", F.sum(length("rendered")).over(cumulative_window).cast("int")
        )
        .withColumn("is_last", lead(lit(False), 1, True).over(turn_window))
    )
    trainable_len = when(
        is_reply, length("rendered") - length(header) - turn_end_len
    ).otherwise(0)
    boundary = struct(
        "end", trainable_len.alias("trainable"), is_reply.alias("has_reply")
    )
    ends_example = is_reply | (col("is_last") & lit(keep_unanswered))
    sorted_turns = sort_array(collect_list(struct("end", "rendered")))["rendered"]
    return turns_with_offsets.groupBy("conv_id").agg(
        concat_ws("", sorted_turns).alias("text"),
        sort_array(collect_list(when(ends_example, boundary))).alias("cuts"),
    )


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Split examples into blocks, each with its start index ``first`` and the prefix it needs."""
    block_starts = sequence(lit(0), size("cuts") - 1, lit(_EXAMPLES_PER_BLOCK))
    return (
        conversations.withColumn("first", explode(when(size("cuts") > 0, block_starts)))
        .withColumn("cuts", F.slice("cuts", col("first") + 1, _EXAMPLES_PER_BLOCK))
        .withColumn("text", left("text", element_at("cuts", -1)["end"]))
    )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id, turn, role, text``.

    Each example has ``conv_id``, a zero-based ``example_no``, the formatted ``text``,
    ``has_reply``, and the loss mask as the code point range ``[loss_start, loss_end)``. The mask
    covers the reply text, plus its end marker if ``train_turn_end`` is set. With
    ``keep_unanswered``, a conversation that does not end in a reply produces a final example with
    all turns and an empty mask.

    Null roles and texts are treated as empty, and a null ``turn`` sorts last. Rows with the same
    ``turn`` are all kept, ordered by role and text. Rows with a null ``conv_id`` form one
    conversation. Nothing is truncated, so a conversation must fit in one row, as its last example
    does. Other columns are ignored, and empty input produces empty output.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = materialize(
        turn_counts.filter(col("count") > _MAX_SINGLE_TASK_TURNS).drop("count")
    )
    if long_ids.isEmpty():
        blocks = _split_into_blocks(
            _render_conversations(turns, template, keep_unanswered)
        )
    else:
        join_condition, long_ids = equal_null("conv_id", "long_id"), broadcast_if_small(
            long_ids
        )
        short_conv_blocks, long_conv_blocks = (
            _split_into_blocks(
                _render_conversations(
                    turns.join(long_ids, join_condition, how), template, keep_unanswered
                )
            )
            for how in ("anti", "semi")
        )
        blocks = short_conv_blocks.union(
            long_conv_blocks.repartition("conv_id", "first")
        )
    boundary = col("cut")
    turn_end_len = len(template.turn_end)
    reply_end = boundary["end"] - turn_end_len
    loss_end = when(
        boundary["has_reply"] & lit(train_turn_end), boundary["end"]
    ).otherwise(reply_end)
    return blocks.select("*", posexplode("cuts").alias("place", "cut")).select(
        "conv_id",
        (col("first") + col("place")).alias("example_no"),
        left("text", boundary["end"]).alias("text"),
        boundary["has_reply"].alias("has_reply"),
        (reply_end - boundary["trainable"]).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def masked_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    return template.unescape(substring("text", start + 1, col("loss_end") - start))
