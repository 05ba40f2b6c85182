"""Format conversations as training windows within a token budget.

A prefix sum of token counts assigns each turn to a bucket by its end offset. Buckets are sized to
leave room for the system turn and some history, and each supplies the new turns of one window.
Windows have no sequential dependency, so even a very long conversation is formatted in parallel.

Only built-in Spark functions are used. Turns are shuffled once unless a conversation is a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martworks.llm.chat_template import ROLE_END, ROLE_START, TURN_END, render_turn
from martworks.operators.running import (
    first_row,
    build_ordering,
    previous_row,
    row_number,
    running_sum,
)

SYSTEM, ASSISTANT = "system", "assistant"
# Tokens the chat template adds to each turn.
TURN_OVERHEAD_TOKENS = 4
# Fallback when no counts are given: a token is up to six alphanumerics or one other non-space char.
ESTIMATED_TOKEN = r"[\p{L}\p{N}]{1,6}|\S"
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens_column: str | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into one row per training window.

    A window contains the conversation's opening system turn, if any, then as many trailing turns
    assigned to the previous window as fit in ``history`` tokens and in the budget, then its new
    turns. Every turn is assigned to exactly one window as a new turn. The output columns are:

    * ``conv_id``, ``window_no`` (one-based), ``text`` and ``n_tokens``.
    * ``n_repeated``: the number of leading turns repeated from an earlier window.
    * ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of the text of each
      new assistant turn. Repeated turns are masked, so each is trained on once.
    * ``over_budget``: turns are never truncated, so one that does not fit alongside the system
      turn gets its own window with this flag set.

    Token counts are estimated unless ``tokens_column`` provides them. A null role or text is
    treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget must be positive and the history not negative")
    turns = turns.select(
        "conv_id",
        "turn",
        col("turn").isNull().alias("unnumbered"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        (col(tokens_column) if tokens_column else lit(None))
        .cast("long")
        .alias("tokens"),
    )
    turns, ordering = build_ordering(turns, ["conv_id"], _TURN_SORT_COLUMNS)

    estimated_tokens = regexp_count("text", lit(ESTIMATED_TOKEN))
    rendered = render_turn(col("role"), col("text"))
    tokens = (
        greatest(coalesce("tokens", estimated_tokens), lit(0)) + TURN_OVERHEAD_TOKENS
    )
    with_offsets = ordering.annotate(
        turns.withColumns({"tokens": tokens, "chars": F.length(rendered)}),
        token_end=running_sum(col("tokens")),
        char_end=running_sum(col("chars")),
        opening=first_row("role", "text", "tokens"),
    ).withColumn("system", when(col("opening.role") == SYSTEM, col("opening")))

    turn = struct(
        (col("token_end") - col("tokens")).alias("token_start"),
        (col("char_end") - col("chars")).alias("char_start"),
        (col("role") == ASSISTANT).alias("is_target"),
        rendered.alias("rendered"),
    )
    spans = with_offsets.groupBy(
        "conv_id", _span_id(budget, history).alias("span")
    ).agg(
        sort_array(collect_list(turn)).alias("own"),
        F.sum("tokens").alias("own_tokens"),
        first("system").alias("system"),
        F.min(struct(*ordering.order)).alias("position"),
    )
    spans = spans.select("conv_id", "position.*", "span", "own", "own_tokens", "system")
    with_previous = ordering.then_by("span").annotate(
        ordering.prepared(spans), window_no=row_number(), previous=previous_row("own")
    )
    return _build_windows(with_previous, budget, history)


def _system_tokens() -> Column:
    return coalesce("system.tokens", lit(0))


def _span_id(budget: int, history: int) -> Column:
    """Return the grouping key that assigns each turn to a window.

    With offsets measured after the system turn, bucket ``b`` covers ``capacity`` tokens from
    ``b * stride``. A turn belongs to the first bucket that covers its end offset, and gets its
    own window if it starts before that bucket.
    """
    capacity = greatest(budget - _system_tokens(), lit(1))
    stride = capacity - least(lit(history), floor(capacity / 2))
    end_offset = col("token_end") - _system_tokens()
    bucket = greatest(ceil((end_offset - capacity) / stride), lit(0))
    needs_own_window = (bucket > 0) & (end_offset - col("tokens") < bucket * stride)
    return 2 * bucket - needs_own_window.cast("long")


def _build_windows(spans: DataFrame, budget: int, history: int) -> DataFrame:
    """Prepend the system turn and the history to each span's turns."""
    first_turn = col("own")[0]
    history_budget = least(lit(history), budget - _system_tokens() - col("own_tokens"))
    min_start = greatest(first_turn["token_start"] - history_budget, _system_tokens())
    previous_turns = coalesce("previous.own", array())
    spans = spans.withColumns(
        {
            "recalled": F.filter(
                previous_turns, lambda turn: turn["token_start"] >= min_start
            ),
            "system": when(col("window_no") > 1, col("system")),
        }
    )
    system_turn = render_turn(col("system.role"), col("system.text"))
    spans = spans.withColumn("context", concat_ws("", system_turn, "recalled.rendered"))

    history_start = coalesce(
        get("recalled", 0)["token_start"], first_turn["token_start"]
    )
    n_tokens = (
        _system_tokens() + first_turn["token_start"] - history_start + col("own_tokens")
    )
    header_length = len(ROLE_START + ASSISTANT + ROLE_END)

    def loss_span(turn: Column) -> Column:
        start = (
            F.length("context")
            + turn["char_start"]
            - first_turn["char_start"]
            + header_length
        )
        length = F.length(turn["rendered"]) - header_length - len(TURN_END)
        return struct(start.cast("int").alias("start"), length.alias("length"))

    return spans.select(
        "conv_id",
        "window_no",
        concat_ws("", "context", "own.rendered").alias("text"),
        n_tokens.alias("n_tokens"),
        (size("recalled") + col("system").isNotNull().cast("int")).alias("n_repeated"),
        transform(F.filter("own", lambda turn: turn["is_target"]), loss_span).alias(
            "loss_spans"
        ),
        (n_tokens > budget).alias("over_budget"),
    )
