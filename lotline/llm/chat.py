"""Rebuild chat transcripts for training from an event log. All transformations run in the JVM.

The log has the columns ``conv_id, turn, message_id, seq, kind, role, text``. The first three form the message key,
``turn`` also orders messages within a conversation, and ``seq`` orders the events. The event kinds are:

- ``message``: creates the message with this text;
- ``delta``: appends the text, as in a streamed response;
- ``edit``: replaces the existing text;
- ``regenerate``: discards the existing text and restarts the response with this text;
- ``delete``: removes the message, unless it is later created, edited or regenerated.

Compaction and rendering are both associative, so each runs as a two-stage aggregation: first within bounded
buckets, then over the partial results. This mitigates skew by spreading a very long conversation across tasks.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import let
from lotline.llm.frames import text_or_empty
from lotline.operators.joins import lookup_join
from lotline.workspace import materialize_as_parquet

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
MESSAGE_KEY_COLUMNS = ("conv_id", "turn", "message_id")

# Bucket sizes: a ``stretch`` covers 2 ** EVENT_BITS sequence numbers of one message, a ``page`` 2 ** TURN_BITS turns.
EVENT_BITS = 10
TURN_BITS = 5

# Skew threshold: conversations with more events are spread across tasks. All others are shuffled once, as a whole.
EVENTS_PER_TASK = 2000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    Within roles and texts, the first character of either marker or of any ``reserved`` token is escaped as
    ``&#<code>;``, as is any ``&`` that looks like the start of an escape. This prevents text from injecting a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "[INST]",
        "[/INST]",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for token in (self.start, self.end, *self.reserved):
            if not re.fullmatch(r"[^&#;\d\n][^&#;\n]*", token):
                raise ValueError(
                    f"{token!r} could be mistaken for part of an escape or of a line break"
                )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        text = F.regexp_replace(text, r"&(?=#\d+;)", "&#38;")
        for first_char, suffixes in self._controls().items():
            text = F.regexp_replace(
                text,
                f"{_escape_regex(first_char)}(?={'|'.join(map(_escape_regex, suffixes))})",
                f"&#{ord(first_char)};",
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for character in (*self._controls(), "\n", "&"):
            text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
        return text

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted transcript into an array of ``role, text`` structs."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(F.substr(turn, F.lit(len(self.start) + 1)), "\n", 2)
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(f"{self.end}\n")), ""),
            parse_turn,
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by a transcript's loss spans."""

        def extract_spans(transcript_bytes: Column) -> Column:
            parts = F.transform(
                loss_spans,
                lambda span: F.substring(
                    transcript_bytes, span.start + 1, span.end - span.start
                ),
            )
            return F.transform(parts, lambda part: self.unescape(part.cast("string")))

        return let(formatted.cast("binary"), extract_spans)

    def _controls(self) -> dict[str, list[str]]:
        tokens = (self.start, self.end, *self.reserved)
        return {
            first_char: [token[1:] for token in tokens if token[0] == first_char]
            for first_char, *_ in tokens
        }


def format_log(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    events_per_task: int = EVENTS_PER_TASK,
) -> DataFrame:
    """Compute ``render(compact_events(events_df))``, shuffling the text of non-skewed conversations only once."""
    log_df = events_df.select(*MESSAGE_KEY_COLUMNS, "seq", "kind", "role", "text")
    skewed_keys_df = materialize_as_parquet(
        log_df.groupBy("conv_id").count().filter(F.col("count") > events_per_task),
        "long-conversations",
    )
    non_skewed_df = lookup_join(
        log_df, skewed_keys_df, ["conv_id"], "left_anti", match_nulls=True
    ).repartition("conv_id")
    skewed_df = lookup_join(
        log_df, skewed_keys_df, ["conv_id"], "left_semi", match_nulls=True
    )
    return render(compact_events(non_skewed_df), template).union(
        render(compact_events(skewed_df), template)
    )


def compact_events(events_df: DataFrame) -> DataFrame:
    """Return the final state of each message as ``conv_id, turn, message_id, opened, role, text``.

    ``opened`` is the message's first sequence number and ``role`` is its first non-null role. Null text is treated
    as empty, a null ``seq`` sorts first, and message keys are null-safe. Events with a null or unknown kind are
    ignored, and redelivered events are deduplicated. Ties on ``seq`` are ordered by kind and text, with deltas
    last. An empty log returns no rows, and extra columns are ignored.
    """
    seq = F.col("seq").cast("long")
    log_df = events_df.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        *MESSAGE_KEY_COLUMNS,
        F.shiftright(seq, EVENT_BITS).alias("stretch"),
        seq.alias("seq"),
        seq.alias("opened"),
        "kind",
        "role",
        text_or_empty("text").alias("text"),
    )
    compacted_df = _compact_events_by_key(
        _compact_events_by_key(log_df, [*MESSAGE_KEY_COLUMNS, "stretch"]),
        MESSAGE_KEY_COLUMNS,
    )
    return compacted_df.filter("kind != 'delete'").select(
        *MESSAGE_KEY_COLUMNS, "opened", "role", "text"
    )


def render(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render one transcript per non-empty conversation as ``conv_id, n_turns, formatted, loss_spans``.

    ``loss_spans`` are the UTF-8 byte ranges of the trained roles' texts, excluding markers. Messages are ordered by
    turn (nulls last), then ``opened``, role and text, so their IDs need not be ordered. A null role or text is treated
    as empty. Each transcript is a single string, which Spark limits to 2 GB; ``render_pages`` avoids this limit.
    """
    return _concatenate(render_pages(messages_df, template), ["conv_id"], ["page"])


def render_pages(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render transcripts like ``render``, but return one row per ``page`` of a few dozen turns."""
    escaped_role = F.replace(
        template.escape(text_or_empty("role")), F.lit("\n"), F.lit("&#10;")
    )
    order_by = ["turn", "opened", "role", "text"]
    parts_df = messages_df.select(
        "conv_id",
        *order_by,
        F.shiftright(F.col("turn").cast("long"), TURN_BITS).alias("page"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
        F.concat(F.lit(template.start), escaped_role, F.lit("\n")).alias("head"),
        template.escape(text_or_empty("text")).alias("body"),
    )
    body_span = _span(
        F.octet_length("head"), F.octet_length("head") + F.octet_length("body")
    )
    turns_df = parts_df.withColumns(
        {
            "n_turns": F.lit(1),
            "formatted": F.concat("head", "body", F.lit(f"{template.end}\n")),
            "loss_spans": F.when(F.col("trained"), F.array(body_span)).otherwise(
                F.array()
            ),
        }
    )
    return _concatenate(turns_df, ["conv_id", "page"], order_by)


def _compact_events_by_key(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact each key's events into one equivalent event. Superseded events are filtered out before aggregation."""
    window = Window.partitionBy(*keys)
    is_delta = F.col("kind") == "delta"
    event = F.struct("seq", is_delta.alias("appends"), "kind", "text")
    annotated_df = events_df.select(
        *keys,
        event.alias("event"),
        F.max(F.when(~is_delta, event)).over(window).alias("restart"),
        F.min("opened").over(window).alias("opened"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))
        .over(window)["role"]
        .alias("role"),
    )
    active_df = annotated_df.filter("restart IS NULL OR event >= restart")
    grouped_df = active_df.groupBy(*keys, "opened", "role").agg(
        F.sort_array(F.collect_set("event")).alias("run")
    )
    return grouped_df.selectExpr(
        *keys,
        "opened",
        "role",
        "run[0].seq AS seq",
        "run[0].kind AS kind",
        "array_join(run.text, '') AS text",
    )


def _concatenate(
    parts_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Concatenate each key's rendered parts in order, shifting loss spans by each part's byte offset."""
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    num_bytes = F.octet_length("formatted")
    with_offsets_df = parts_df.withColumn(
        "offset",
        F.sum(num_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - num_bytes,
    )
    shifted_spans = F.transform(
        "loss_spans",
        lambda span: _span(span.start + F.col("offset"), span.end + F.col("offset")),
    )
    grouped_df = with_offsets_df.groupBy(*keys).agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(
            F.collect_list(
                F.struct("offset", "formatted", shifted_spans.alias("spans"))
            )
        ).alias("parts"),
    )
    return grouped_df.selectExpr(
        *keys,
        "n_turns",
        "array_join(parts.formatted, '') AS formatted",
        "flatten(parts.spans) AS loss_spans",
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
