r"""Format conversations as training windows with a token budget and a loss mask. Runs entirely in the JVM.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. In the text, every ``<|`` is escaped with a backslash
between its two characters (one more if it already has some), and the role is percent-encoded. This prevents content
from being mistaken for a marker and leaves ordinary text unchanged. Both encodings are fully reversible.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5
SECTION_TURNS = 1024


def estimate_tokens(text: Column) -> Column:
    """Estimate the BPE token count as one token per three UTF-8 bytes."""
    return F.ceil(F.octet_length(text) / 3)


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of at most ``budget`` tokens.

    Windows are filled greedily, and each turn is new in exactly one window. Later windows first repeat the
    conversation's initial system turn and as many of the last ``history_turns`` as fit in both ``history_tokens``
    and the budget. The loss mask selects only the text of new assistant turns.

    Each row has ``conv_id``; ``section`` and ``window``, which order the windows; the formatted ``text``;
    ``n_tokens``; ``n_repeated``, the number of repeated turns; and ``loss_spans``, each a zero-based ``start`` and
    a ``length`` in characters. Every section of ``section_turns`` turn numbers starts a new window, so a conversation
    need not fit in one task. For exact sizes, have ``count_tokens`` return a column of precomputed counts.

    Turns are never truncated: an oversized turn gets a window flagged ``over_budget``. A null text or role is treated
    as empty, null turn numbers sort first, and rows with a null id form one conversation. Rows sharing a turn number,
    including duplicates, are all kept, ordered by role and text. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 <= history_turns <= section_turns:
        raise ValueError("history_turns must be from 0 to section_turns")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    n_tokens = F.greatest(count_tokens(text), F.lit(0)).cast("long") + TEMPLATE_TOKENS
    df = turns.select("conv_id", "turn", role, text, n_tokens.alias("tokens"))
    sections = _aggregate_sections(_assign_sections(df, section_turns, history_turns))

    spans = _compute_window_spans(budget, history_turns, history_tokens)
    # Spans are never empty. The outer explode only stops Spark from recomputing them in an inferred filter.
    windows = sections.withColumn("spans", spans).select(
        "*", F.posexplode_outer("spans").alias("window", "span")
    )
    end = F.coalesce(F.get("spans", F.col("window") + 1)["first_new"], F.size("turns"))
    return _render_windows(windows.withColumn("end", end), budget)


def extract_new_turns(text: Column, n_repeated: Column) -> Column:
    """Parse the new turns from a window's text into an array of structs with the original ``role`` and ``text``."""

    def parse_turn(block: Column) -> Column:
        role_and_text = F.split(F.substr(block, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    blocks = F.split(text, re.escape(TURN_END))
    return F.transform(
        F.filter(blocks, lambda block, index: (index >= n_repeated) & (block != "")),
        parse_turn,
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array of the original texts selected by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _assign_sections(
    df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a ``section`` and copy context turns into later sections, flagged as ``borrowed``."""
    df = df.withColumn(
        "home", F.greatest(F.expr(f"turn DIV {section_turns}"), F.lit(0))
    )
    is_history = F.col("turn") % section_turns >= section_turns - history_turns
    target_sections = F.when(is_history, F.array("home", F.col("home") + 1)).otherwise(
        F.array("home")
    )
    assigned_turns = df.withColumn("section", F.explode(target_sections))

    # Only system turns need their text here; omitting the rest keeps this shuffle small.
    system_text = F.when(F.col("role") == "system", F.col("text")).alias("text")
    first_turn = F.min(F.struct("turn", "role", system_text, "tokens", "home")).alias(
        "first"
    )
    system_turns = (
        df.groupBy("conv_id")
        .agg(first_turn)
        .select("conv_id", "first.*")
        .filter("role = 'system'")
    )
    sections = (
        df.filter(F.col("turn") >= section_turns)
        .selectExpr("conv_id AS later_id", "home AS section")
        .distinct()
    )
    system_copies = system_turns.join(
        sections, F.expr("conv_id <=> later_id AND home < section")
    ).drop("later_id")
    return assigned_turns.unionByName(system_copies).withColumn(
        "borrowed", F.col("section") != F.col("home")
    )


def _aggregate_sections(df: DataFrame) -> DataFrame:
    """Return one row per section with its formatted ``turns`` and the prefix sums ``token_sums`` and ``char_sums``."""
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    window_spec = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        df.repartition("conv_id", "section")
        .withColumn("block", F.concat(header, escape(F.col("text")), F.lit(TURN_END)))
        .withColumn("token_sum", F.sum("tokens").over(cumulative_spec))
        .withColumn("char_sum", F.sum(F.length("block")).over(cumulative_spec))
        .withColumn("body_chars", F.length("block") - F.length(header) - len(TURN_END))
    )
    turns = F.sort_array(
        F.collect_list(
            F.struct("token_sum", "char_sum", "body_chars", "role", "borrowed", "block")
        )
    )
    return (
        running_totals.groupBy("conv_id", "section")
        .agg(
            turns.alias("turns"), F.count_if("borrowed").cast("int").alias("n_borrowed")
        )
        .filter("n_borrowed < size(turns)")
        .withColumn(
            "token_sums", F.array_prepend("turns.token_sum", F.lit(0).cast("long"))
        )
        .withColumn(
            "char_sums", F.array_prepend("turns.char_sum", F.lit(0).cast("long"))
        )
        .withColumn("n_system", F.expr("int(turns[0].role = 'system')"))
    )


def _compute_window_spans(
    budget: int, history_turns: int, history_tokens: int
) -> Column:
    """Scan a section's new turns to compute each window's ``first_new`` and ``first_shown`` turn indices."""
    sums = F.col("token_sums")
    n_system = F.col("n_system")

    def fits_budget(first_shown: Column, last: Column) -> Column:
        return sums[n_system] + sums[last + 1] - sums[first_shown] <= budget

    def start_window(turn: Column) -> Column:
        default_start = F.greatest(turn, n_system)
        candidates = F.sequence(
            F.greatest(turn - history_turns, n_system), default_start
        )
        starts = F.filter(
            candidates,
            lambda i: (sums[turn] - sums[i] <= history_tokens) & fits_budget(i, turn),
        )
        return F.struct(
            F.coalesce(F.array_min(starts), default_start).alias("first_shown"),
            turn.alias("first_new"),
        )

    def add_turn(spans: Column, turn: Column) -> Column:
        # Always keep the system turn with the next turn, since a system-only window has no training signal.
        fits = fits_budget(F.element_at(spans, -1)["first_shown"], turn) | (
            turn <= F.greatest("n_borrowed", n_system)
        )
        return F.when(fits, spans).otherwise(F.array_append(spans, start_window(turn)))

    new_turns = F.sequence(F.col("n_borrowed"), F.size("turns") - 1)
    initial_spans = F.array(start_window(F.col("n_borrowed"))).cast(
        "array<struct<first_shown: int, first_new: int>>"
    )
    return F.aggregate(new_turns, initial_spans, add_turn)


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    n_system, first_shown, first_new, end = map(
        F.col, ("n_system", "span.first_shown", "span.first_new", "end")
    )
    token_sums = F.col("token_sums")
    char_sums = F.col("char_sums")
    turns = F.concat(
        F.slice("turns", 1, n_system),
        F.slice("turns", first_shown + 1, end - first_shown),
    )
    n_tokens = token_sums[n_system] + token_sums[end] - token_sums[first_shown]

    def build_loss_span(turn: Column) -> Column:
        start = (
            char_sums[n_system]
            + turn["char_sum"]
            - char_sums[first_shown]
            - len(TURN_END)
            - turn["body_chars"]
        )
        return F.struct(
            start.cast("int").alias("start"), turn["body_chars"].alias("length")
        )

    targets = F.filter(
        F.slice("turns", first_new + 1, end - first_new),
        lambda turn: turn["role"] == "assistant",
    )
    return windows.select(
        "conv_id",
        "section",
        "window",
        F.array_join(turns["block"], "").alias("text"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        (n_system + first_new - first_shown).alias("n_repeated"),
        F.transform(targets, build_loss_span).alias("loss_spans"),
    )
