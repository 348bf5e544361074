"""Chat formatting: rebuild conversations from their event logs, then render them for training.

An event log has the columns ``conv_id, turn, seq, kind, role, text``. ``seq`` can be any sortable
type and orders the events within a turn. The event kinds are:

* ``message`` starts a message with a role and its initial text;
* ``delta`` appends streamed text to the turn's latest message;
* ``edit`` replaces that message's text;
* ``regenerate`` discards its text and restarts the response, with deltas to follow;
* ``delete`` soft-deletes it until an edit or regeneration restores it.

This module uses only built-in Spark functions (no UDFs).
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split_part,
    struct,
    transform,
    when,
    xxhash64,
)

from drawhouse.llm.arrays import collect_in_order, with_slicer
from drawhouse.llm.columns import text_or_empty
from drawhouse.operators.joins import Lookup
from drawhouse.operators.numbering import number_rows
from drawhouse.sources.scratch import materialize

EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")

_LAST_PART = 2**63 - 1
# Including ``n_parts`` in the keys lets Spark push filters on it below the text aggregation.
_PART = ("part", "n_parts")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start role role_end text turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker and ``reserved`` string. This prevents control string injection, and
    removing the added backslashes restores the original content.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Strings that common tokenizers and chat formats treat as control tokens.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len({self.turn_start, self.role_end, self.turn_end}) < 3:
            raise ValueError("the three markers must differ")
        for token, other in product(self.control_strings, repeat=2):
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} can't be escaped: it is too short or has a backslash"
                )
            overlaps = any(
                other.startswith(token[offset:]) for offset in range(1, len(token))
            )
            if overlaps or (token != other and token in other):
                raise ValueError(
                    f"the control strings {token!r} and {other!r} can overlap"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        patterns = (
            f"{re.escape(tok[0])}(?={re.escape(tok[1:])})"
            for tok in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)`` turns."""

        def parse_turn(turn: Column) -> Column:
            role, text = (split_part(turn, lit(self.role_end), lit(n)) for n in (1, 2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pattern = f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        return transform(regexp_extract_all(rendered, lit(pattern), 1), parse_turn)

    def trained_texts(self, rendered: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""
        return with_slicer(
            rendered,
            lambda slicer: transform(
                loss_spans, lambda s: self.unescape(slicer(s.start, s.end))
            ),
        )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert final ``(conv_id, turn, role, text)`` rows to a log of ``message`` events."""
    seq = lit(None).cast("bigint").alias("seq")
    kind = lit("message").alias("kind")
    return turns.select("conv_id", "turn", seq, kind, "role", "text")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
    events_per_part: int = 2**14,
) -> DataFrame:
    """Replay an event log and render the final messages.

    Returns ``conv_id, part, n_parts, n_turns, text, loss_spans``. Each conversation is split into
    parts of ``turns_per_part`` turn numbers so that no task has to hold all of it; concatenate its
    ``n_parts`` rows in ``part`` order to get the full text. ``loss_spans`` holds the half-open
    ``(start, end)`` code point offsets of each trained message's text within the part.

    Duplicate or null turn numbers can make a part arbitrarily large. If any part exceeds
    ``events_per_part`` events, its conversation is instead split at message boundaries into parts
    of roughly that size.

    * A null role or text is treated as empty. Null is a valid conversation id, and a null turn or
      ``seq`` sorts last. A null or unknown kind defaults to ``message``.
    * Each ``message`` event produces its own turn, even if the turn number repeats. Ties on ``seq``
      are broken by ``EVENT_KINDS`` order, then by role and text.
    * Events are deduplicated, except those with a null ``seq``, which can't be identified.
    * Events with no initial ``message`` event still produce a message. Edits and regenerations
      don't affect later turns.
    * A part whose messages are all deleted has empty text. Long texts are not truncated, an empty
      log returns no rows, and extra columns are ignored.
    """
    if min(turns_per_part, events_per_part) < 1:
        raise ValueError("turns_per_part and events_per_part must be positive")
    turn = col("turn").cast("bigint")
    log_df = events.select(
        _part_key(col("conv_id"), call_function("div", turn, lit(turns_per_part))),
        turn.alias("turn"),
        "seq",
        when(col("kind").isin(*EVENT_KINDS), col("kind"))
        .otherwise("message")
        .alias("kind"),
        "role",
        text_or_empty("text").alias("text"),
    )
    parts = materialize(log_df.groupBy("part.conv_id", "part.number").count())
    oversized = parts.where(col("count") > events_per_part)
    if not oversized.isEmpty():
        log_df = _split_oversized_parts(log_df, oversized, events_per_part)
        parts = log_df.select("part.*").distinct()
    rendered = _render(
        _replay_events(log_df.join(_part_counts(parts), "part")), template
    )
    return rendered.selectExpr(
        "part.conv_id",
        "part.number AS part",
        "n_parts",
        "n_turns",
        "text",
        "loss_spans",
    )


def _part_key(conv_id: Column, part_number: Column) -> Column:
    part_number = coalesce(part_number, lit(_LAST_PART))
    return struct(conv_id.alias("conv_id"), part_number.alias("number")).alias("part")


def _event_order() -> list[Column]:
    return [
        col("turn").asc_nulls_last(),
        col("seq").asc_nulls_last(),
        array_position(lit(list(EVENT_KINDS)), col("kind")),
        col("role").asc_nulls_last(),
        col("text"),
    ]


def _split_oversized_parts(
    log_df: DataFrame, oversized: DataFrame, events_per_part: int
) -> DataFrame:
    """Reassign the part keys of every conversation that has an ``oversized`` part."""
    skewed_keys = Lookup(
        oversized.select(xxhash64("conv_id").alias("digest")).distinct()
    )
    hashed = log_df.withColumn("digest", xxhash64("part.conv_id"))
    skewed, unskewed = (
        skewed_keys.join(hashed, ["digest"], "text", how).select(*log_df.columns)
        for how in ("semi", "anti")
    )
    # Deduplicate first, or duplicates could end up on opposite sides of a part boundary.
    deduped = (
        skewed.where("seq IS NOT NULL").distinct().union(skewed.where("seq IS NULL"))
    )
    return unskewed.union(
        _split_by_rank(deduped, events_per_part).select(*log_df.columns)
    )


def _split_by_rank(log_df: DataFrame, events_per_part: int) -> DataFrame:
    """Rank the events and start a new part at the first message boundary in each block of ranks."""
    log_df = log_df.withColumn("conversation", struct("part.conv_id"))
    ranked = number_rows(log_df, ["part.conv_id", *_event_order()], "rank")
    ranked = ranked.withColumn("block", expr(f"rank div {events_per_part}"))
    block_keys = ["conversation", "block"]

    turn_starts = ranked.groupBy("conversation", "turn").agg(
        F.min("block"), F.min("rank")
    )
    message_start = when(col("kind") == "message", col("rank")).alias("opening")
    message_starts = ranked.select(*block_keys, message_start).union(
        turn_starts.drop("turn")
    )
    boundaries = message_starts.groupBy(*block_keys).agg(F.min("opening").alias("cut"))
    block_window = Window.partitionBy("conversation").orderBy("block")
    prev_boundary = F.max("cut").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    part_start = when(col("rank") >= col("cut"), col("cut")).otherwise(col("earlier"))
    ranked = ranked.join(boundaries.withColumn("earlier", prev_boundary), block_keys)
    return ranked.withColumn("part", _part_key(col("part.conv_id"), part_start))


def _replay_events(log_df: DataFrame) -> DataFrame:
    """Return one row per message, built from its last non-delta event and any later deltas."""
    kind, turn = col("kind"), col("turn")
    window = Window.partitionBy(*_PART).orderBy(*_event_order())
    event = struct("turn", "seq", "kind", "role", "text")
    is_duplicate = col("seq").isNotNull() & lag(event).over(window).eqNullSafe(event)
    is_start = (kind == "message") | ~lag(struct(turn)).over(window).eqNullSafe(
        struct(turn)
    )
    deduped = log_df.withColumns(
        {"step": row_number().over(window), "repeated": is_duplicate, "opens": is_start}
    ).where("NOT repeated")

    running_window = Window.partitionBy(*_PART).orderBy("step")
    deduped = deduped.withColumn("message", count_if("opens").over(running_window))
    message_window = Window.partitionBy(*_PART, "message")
    last_restart = F.max(when(kind != "delta", col("step")).otherwise(0)).over(
        message_window
    )
    role = min_by("role", when(col("role").isNotNull(), col("step"))).over(
        message_window
    )
    current = deduped.withColumns({"restart": last_restart, "role": role}).where(
        "step >= restart"
    )
    return current.groupBy(*_PART, "message", "role").agg(
        array_join(collect_in_order(col("text"), "step"), "").alias("text"),
        bool_or(kind == "delete").alias("deleted"),
    )


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render messages into one row per part, with its text and loss spans."""
    is_visible = ~col("deleted")
    rendered_turn = concat(
        lit(template.turn_start),
        template.escape(text_or_empty("role")),
        lit(template.role_end),
        "body",
        lit(template.turn_end),
    )
    turns = messages.withColumn("body", template.escape(col("text"))).select(
        *_PART,
        "message",
        when(is_visible, rendered_turn).alias("turn"),
        (is_visible & col("role").isin(*template.trained_roles)).alias("is_trained"),
        length("body").alias("body_chars"),
    )
    window = Window.partitionBy(*_PART).orderBy("message")
    with_offsets = turns.withColumn(
        "end", F.sum(length("turn")).over(window) - len(template.turn_end)
    )
    span = struct((col("end") - col("body_chars")).alias("start"), "end")
    return with_offsets.groupBy(*_PART).agg(
        count("turn").alias("n_turns"),
        array_join(collect_in_order(col("turn"), "message"), "").alias("text"),
        sort_array(collect_list(when(col("is_trained"), span))).alias("loss_spans"),
    )


def _part_counts(parts: DataFrame) -> DataFrame:
    """Return the conversation's total part count for each distinct ``conv_id, number``."""
    conversation = struct("conv_id").alias("conversation")
    parts = parts.select(_part_key(col("conv_id"), col("number")), conversation)
    counts = parts.groupBy("conversation").agg(count("*").alias("n_parts"))
    return parts.join(counts, "conversation").select("part", "n_parts")
