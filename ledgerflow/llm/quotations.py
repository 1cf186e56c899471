"""Convert threads with quoted replies into chats in reply order, with the quotes removed.

Quoted and unquoted passages are normalised and hashed the same way, and a join on the hash finds
the message each quotation came from. That identifies the parent of every reply. The reply trees
are then ordered depth-first by list ranking their Euler tours (Tarjan and Vishkin, 1985). The number
of joins is logarithmic in the length of the longest thread, which is never collected into one task.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup, join_on
from ledgerflow.operators.ordered import PreviousNonNull, add_window_measures
from ledgerflow.storage.scratch import stage

# Matches the end of a quote attribution line in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = r"(?:wrote|writes|schrieb|a écrit|escribió) ?:\z"
_BLANKS = " \t"


def link_quotations(messages: DataFrame, min_chars: int = 4) -> DataFrame:
    """Return one row per message: conv_id, position, turn, role, text, reply_to and depth.

    `messages` has conv_id, turn (send order), role and text; other columns are ignored.
    Quoted lines start with one `>` per level. A passage is a paragraph or any one of its lines, so
    both re-wrapped and trimmed quotes are matched. Matching is case-insensitive and uses only
    alphanumeric characters, of which a passage needs at least `min_chars`.

    A quotation's source is the first message in its conversation that contains it unquoted. The parent
    is the latest earlier source among the outermost matched quotations; `reply_to` is its turn.
    `position` is contiguous from 0: each message is followed by its replies, oldest first, and
    root messages are ordered by turn. Quotes and their "... wrote:" attribution lines are removed
    from `text`; a null text becomes an empty string.

    Rows are deduplicated. Null ids form one conversation. Null turns sort last, and ties are broken
    by a hash of role and text. Long texts are not truncated, and empty input returns no rows.
    """
    parsed = stage(_parse_messages(messages, min_chars))
    deduplicated = parsed.groupBy("conv_id", "sent").agg(
        F.min("message").alias("message")
    )
    tree = stage(deduplicated.join(_find_parents(parsed), "message", "left"))
    return (
        Lookup.of(_order_depth_first(tree), "message")
        .join(parsed.drop("passages"))
        .select("conv_id", "position", "sent.turn", "role", "text", "reply_to", "depth")
    )


def format_chats(linked_messages: DataFrame, part_messages: int = 1_000) -> DataFrame:
    """Aggregate the output of `link_quotations` into one row per conversation, or per `part` of a long one.

    Columns: conv_id, part, the ordered `messages` (position, turn, role, reply_to, depth) and `chat`,
    which renders each message as `<|role|>`, a newline and its text. A null role renders as `unknown`.
    """
    fields = struct("position", "turn", "role", "reply_to", "depth", "text")
    parts = linked_messages.groupBy(
        "conv_id", floor(col("position") / part_messages).alias("part")
    )

    def render(message: Column) -> Column:
        return concat(
            lit("<|"), coalesce(message.role, lit("unknown")), lit("|>\n"), message.text
        )

    return parts.agg(sort_array(collect_list(fields)).alias("in_order")).select(
        "conv_id",
        "part",
        transform("in_order", lambda message: message.dropFields("text")).alias(
            "messages"
        ),
        array_join(transform("in_order", render), "\n").alias("chat"),
    )


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Parse each row into a `message` id, a sort key `sent`, its unquoted `text` and its `passages`."""
    digest = xxhash64(isnull("role"), "role", "text").alias("digest")
    sort_key = struct(isnull("turn").alias("is_undated"), "turn", digest).alias("sent")
    df = messages.select("conv_id", sort_key, "role", _lines("text").alias("lines"))
    df = df.withColumn(
        "lines", F.filter("lines", lambda line, index: ~_is_attribution(line, index))
    )
    return df.select(
        monotonically_increasing_id().alias("message"),
        "conv_id",
        "sent",
        "role",
        _extract_unquoted_text().alias("text"),
        _extract_passages(min_chars).alias("passages"),
    )


def _lines(column: str) -> Column:
    """Split text into lines, each with its raw `text`, quote `level` and `body` without markers or padding."""

    def parse_line(line: Column) -> Column:
        markers = translate(regexp_extract(line, rf"\A[>{_BLANKS}]*+", 0), _BLANKS, "")
        body = btrim(line, lit(f">{_BLANKS}"))
        return struct(
            line.alias("text"), length(markers).alias("level"), body.alias("body")
        )

    text = coalesce(column, lit(""))
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return transform(split(text, "\n"), parse_line)


def _is_attribution(line: Column, index: Column) -> Column:
    next_line = get("lines", index + 1)
    next_level = when(next_line.body == "", get("lines", index + 2).level).otherwise(
        next_line.level
    )
    matches_pattern = line.body.endswith(":") & line.body.rlike(_ATTRIBUTION_PATTERN)
    return matches_pattern & (next_level > line.level).eqNullSafe(True)


def _extract_unquoted_text() -> Column:
    """Concatenate the unquoted lines, dropping the blank line that follows a quote."""

    def should_keep(line: Column, index: Column) -> Column:
        follows_quote = (get("lines", index - 1).level > 0).eqNullSafe(True)
        return (line.level == 0) & ~(follows_quote & (line.body == ""))

    return btrim(
        array_join(F.filter("lines", should_keep).text, "\n"), lit(f"\n{_BLANKS}")
    )


def _extract_passages(min_chars: int) -> Column:
    """Return the quote `level` and `passage` hash of every paragraph and line; level 0 is unquoted."""

    # Normalised lines contain only letters and digits, so ";" and "," are safe delimiters.
    def encode_line(line: Column, index: Column) -> Column:
        previous = get("lines", index - 1)
        is_continuation = (previous.level == line.level) & (previous.body != "")
        prefix = when(is_continuation, "").otherwise(
            concat(lit(";"), line.level.cast("string"))
        )
        return concat(
            prefix, lit(","), regexp_replace(lower(line.body), r"[^\p{L}\p{N}]++", "")
        )

    def hash_passages(paragraph: Column) -> Column:
        level = paragraph[0].cast("int").alias("level")
        lines = F.slice(paragraph, 2, size(paragraph))
        texts = array_union(lines, array(array_join(lines, "")))
        texts = F.filter(texts, lambda text: length(text) >= max(min_chars, 1))
        return transform(
            texts, lambda text: struct(level, xxhash64(text).alias("passage"))
        )

    paragraphs = split(array_join(transform("lines", encode_line), ""), ";")
    return flatten(
        transform(transform(paragraphs, lambda text: split(text, ",")), hash_passages)
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the `parent` of each `message` that has one, with the parent's turn as `reply_to`."""
    keys = ["conv_id", "passage"]
    message_ref = struct("sent", "message")
    passages = parsed.select("conv_id", "message", "sent", inline("passages"))
    # Keep one original per passage to avoid join fan-out on frequently quoted or repeated lines.
    originals = (
        passages.where(col("level") == 0)
        .groupBy(*keys)
        .agg(F.min(message_ref).alias("original"))
    )
    matches = join_on(
        passages.where(col("level") > 0),
        stage(originals),
        keys,
        "inner",
        null_safe=True,
    )
    best_match = F.max(struct(-col("level"), "original")).original
    candidates = matches.where(col("original.sent") < col("sent")).groupBy("message")
    return candidates.agg(
        best_match.message.alias("parent"), best_match.sent.turn.alias("reply_to")
    )


def _order_depth_first(tree: DataFrame) -> DataFrame:
    """Return the `reply_to`, depth-first `position` and `depth` of each `message`, given its `parent`.

    A conversation's Euler tour enters a message, visits its replies and exits it. Position and depth
    follow from the number of entries and exits that precede the message's own entry.
    """

    def entry_step(id_col: str) -> Column:
        return 2 * col(id_col)

    def exit_step(id_col: str) -> Column:
        return 2 * col(id_col) + 1

    siblings = add_window_measures(
        tree, ["conv_id", "parent"], ["sent"], elder=PreviousNonNull("message")
    )
    before_entry = coalesce(exit_step("elder"), entry_step("parent"))
    entries = siblings.select(entry_step("message"), before_entry, lit(1), lit(0))

    last_child = (
        tree.groupBy("parent")
        .agg(max_by("message", "sent"))
        .toDF("message", "youngest")
    )
    before_exit = coalesce(exit_step("youngest"), entry_step("message"))
    exits = tree.join(last_child, "message", "left").select(
        exit_step("message"), before_exit, lit(0), lit(1)
    )

    ranked = _compute_prefix_sums(
        entries.union(exits).toDF("step", "before", "entries", "exits")
    )
    position = col("entries") - 1
    return tree.join(ranked, col("step") == entry_step("message")).select(
        "message",
        "reply_to",
        position.alias("position"),
        (position - col("exits")).alias("depth"),
    )


def _compute_prefix_sums(steps: DataFrame) -> DataFrame:
    """Compute prefix sums of `entries` and `exits` by pointer doubling on `before`, one join per round."""
    count_cols = ("entries", "exits")
    steps = stage(
        steps.withColumns({name: col(name).cast("long") for name in count_cols})
    )
    resolved = []
    while not (pending := steps.where(isnotnull("before"))).isEmpty():
        targets = union_all([steps, *resolved]).toDF(
            "before", "further", *(f"more_{name}" for name in count_cols)
        )
        resolved.append(steps.where(isnull("before")))
        sums = ((col(name) + col(f"more_{name}")).alias(name) for name in count_cols)
        steps = stage(
            pending.join(targets, "before").select(
                "step", col("further").alias("before"), *sums
            )
        )
    return union_all([steps, *resolved])
