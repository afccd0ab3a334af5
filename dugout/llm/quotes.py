"""Conversations from messages that quote each other.

Messages mark quoted lines with leading ``>`` signs, one for each level.
Neighbouring lines of one level are a passage, however its lines are wrapped.
Every quoted passage is linked to the earlier message of its conversation that
wrote most of it, which tells what each message replies to; then the quotes go.

Everything runs in Spark's own expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from dugout.llm.text import let, shingle_hashes, stored, words

# The quote marks before a line's own text, such as "> > " or ">>".
QUOTE_MARKS = r"^(?:\s*>)+ ?"

# Lengths, in words, of the pieces by which a passage is compared with longer or edited texts.
PIECE_WORDS = (4, 16, 64)

# Share of a passage's pieces that a message must hold to count as its source.
MIN_SHARE = 0.2


def quote_level(line: Column) -> Column:
    """How many times a line is quoted; 0 for the writer's own."""
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">")))


def plain_line(line: Column) -> Column:
    """A line without its marks, case and spacing."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_MARKS, "")), r"\s+", " "))


def passages(text: Column) -> Column:
    """Each run of neighbouring lines of one level: ``level`` and its plain ``lines``, blank ones left out."""

    def runs(lines: Column) -> Column:
        starts = F.filter(
            F.transform(
                lines,
                lambda line, i: F.when(~line["level"].eqNullSafe(F.get(lines, i - 1)["level"]), i),
            ),
            lambda i: i.isNotNull(),
        )
        return let(starts, lambda at: F.transform(at, lambda start, k: run(lines, start, F.get(at, k + 1))))

    def run(lines: Column, start: Column, end: Column) -> Column:
        own = F.slice(lines, start + 1, F.coalesce(end, F.size(lines)) - start)
        return F.struct(
            F.get(lines, start)["level"].alias("level"),
            F.filter(own["plain"], lambda line: line != "").alias("lines"),
        )

    levels = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(quote_level(line).alias("level"), plain_line(line).alias("plain")),
    )
    return let(levels, runs)


def pieces(lines: Column) -> Column:
    """Hashes of a passage's lines and of its word runs, which don't depend on the wrapping."""
    each_line = F.transform(lines, lambda line: F.xxhash64(line))
    runs = let(
        words(F.array_join(lines, " ")),
        lambda ws: F.flatten(F.array(*[shingle_hashes(ws, size) for size in PIECE_WORDS])),
    )
    return F.array_union(each_line, runs)


def own_text(text: Column) -> Column:
    """``text`` without its quoted lines and without blank space around the rest."""
    lines = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def earlier(*keys: str) -> WindowSpec:
    """The rows of earlier turns that have the same keys."""
    return Window.partitionBy(*keys).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)


def main_writers(parts: DataFrame, unknown: DataFrame) -> DataFrame:
    """The earlier message that wrote most pieces of each ``unknown`` passage, and their share.

    Every earlier message with at least ``MIN_SHARE`` of the pieces is compared; of
    equal ones the latest counts. Such a message holds one of the passage's rarest
    pieces, all but ``MIN_SHARE`` of them, so what everybody writes makes no pairs.
    """
    quote = ["conv_id", "turn", "passage"]
    wanted = parts.where("level > 0").join(unknown, quote, "left_semi").dropDuplicates(quote)
    wanted = wanted.select(*quote, pieces(F.col("lines")).alias("wanted"))
    written = (
        parts.where("level = 0")
        .join(unknown.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id", "turn")
        .agg(F.array_distinct(F.flatten(F.collect_list(pieces(F.col("lines"))))).alias("written"))
        .withColumnRenamed("turn", "source_turn")
    )
    writers = written.select("conv_id", "source_turn", F.explode("written").alias("piece"))
    n_writers = writers.groupBy("conv_id", "piece").agg(F.count("*").alias("n_writers"))
    needed = F.ceil(F.size("by_rarity") * F.lit(MIN_SHARE)).cast("int")
    rarest = (
        wanted.select(*quote, F.explode("wanted").alias("piece"))
        .join(n_writers, ["conv_id", "piece"], "left")
        .groupBy(*quote)
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n_writers", F.lit(0)), "piece"))).alias("by_rarity"))
        .select(*quote, F.explode(F.slice("by_rarity", F.lit(1), F.size("by_rarity") - needed + 1)["piece"]).alias("piece"))
    )
    candidates = (
        rarest.join(writers, ["conv_id", "piece"])
        .where("source_turn < turn")
        .select(*quote, "source_turn")
        .distinct()
    )
    shared = F.size(F.array_intersect("wanted", "written")) / F.size("wanted")
    return (
        candidates.join(wanted, quote)
        .join(written, ["conv_id", "source_turn"])
        .where(shared >= MIN_SHARE)
        .groupBy(*quote)
        .agg(F.max(F.struct(shared.alias("share"), "source_turn")).alias("main"))
        .select(*quote, "main.share", F.col("main.source_turn").alias("main_turn"))
    )


def link_quotes(messages: DataFrame) -> DataFrame:
    """Quoted passages with their source: conv_id, turn, level, n_lines, n_words, source_turn.

    A passage that earlier messages wrote just so belongs to the latest of them. Any
    other belongs to the message that wrote most of it, and ``n_words`` counts that
    part; if nobody wrote at least ``MIN_SHARE`` of it, ``source_turn`` is null.
    """
    parts = (
        messages.select("conv_id", "turn", F.explode(passages(F.col("text"))).alias("part"))
        .select("conv_id", "turn", "part.*")
        .where(F.size("lines") > 0)
        .withColumn("passage", F.md5(F.array_join("lines", " ")))
    )
    written = F.when(F.col("level") == 0, F.col("turn"))
    n_words = F.size(F.split(F.array_join("lines", " "), " "))
    quoted = stored(
        parts.select(
            "conv_id",
            "turn",
            "level",
            "passage",
            F.size("lines").alias("n_lines"),
            n_words.alias("n_words"),
            F.max(written).over(earlier("conv_id", "passage")).alias("source_turn"),
        ).where("level > 0")
    )
    unknown = quoted.where("source_turn is null").select("conv_id", "turn", "passage")
    if unknown.isEmpty():
        return quoted.drop("passage")
    found = quoted.join(main_writers(parts, unknown), ["conv_id", "turn", "passage"], "left")
    return found.select(
        "conv_id",
        "turn",
        "level",
        "n_lines",
        (F.col("n_words") * F.coalesce("share", F.lit(1.0))).alias("n_words"),
        F.coalesce("source_turn", "main_turn").alias("source_turn"),
    )


def thread_positions(replies: DataFrame) -> DataFrame:
    """Add ``thread`` (the first message above) and ``depth`` (replies in between).

    Each round doubles how far a message looks up, so a chain of n replies takes
    about log2(n) rounds. Rounds are written to the session's checkpoint folder.
    """
    state = stored(
        replies.select(
            "conv_id",
            "turn",
            F.coalesce("reply_to", "turn").alias("thread"),
            F.col("reply_to").isNotNull().cast("long").alias("depth"),
        )
    )
    while True:
        above = state.select(
            "conv_id",
            F.col("turn").alias("thread"),
            F.col("thread").alias("next"),
            F.col("depth").alias("more"),
        )
        state = stored(
            state.join(above, ["conv_id", "thread"]).select(
                "conv_id",
                "turn",
                F.col("next").alias("thread"),
                (F.col("depth") + F.col("more")).alias("depth"),
                (F.col("more") > 0).alias("moved"),
            )
        )
        if not state.where("moved").limit(1).count():
            return state.drop("moved")


def build_conversations(messages: DataFrame) -> DataFrame:
    """One row for each message, in reply order by (conv_id, thread, depth, turn).

    Takes conv_id, turn, role and text. Returns them with the text's quotes
    removed, ``reply_to`` (the turn of which it quotes most words at the first level;
    null if it quotes none that is known), ``thread``, ``depth``, and the numbers of
    quoted lines and of those in linked passages. Null texts stay null. Rows without conv_id or turn can't be
    placed and keep null positions; repeated rows are kept and placed alike.
    """
    texts = messages.select("conv_id", "turn", "text").where("conv_id is not null and turn is not null")
    sources = link_quotes(texts.distinct())
    by_source = sources.groupBy("conv_id", "turn", "source_turn").agg(
        F.sum(F.when(F.col("level") == 1, F.col("n_words"))).alias("replied"),
        F.sum("n_lines").alias("n_lines"),
    )
    is_known = F.col("source_turn").isNotNull()
    answered = F.when(is_known & F.col("replied").isNotNull(), F.struct("replied", "source_turn"))
    quoted = by_source.groupBy("conv_id", "turn").agg(
        F.max(answered)["source_turn"].alias("reply_to"),
        F.sum("n_lines").alias("n_quoted"),
        F.sum(F.when(is_known, F.col("n_lines"))).alias("n_linked"),
    )
    known = messages.select("conv_id", "turn").dropna().distinct()
    placed = stored(known.join(quoted, ["conv_id", "turn"], "left"))
    order = placed.join(thread_positions(placed), ["conv_id", "turn"])
    own = messages.select("conv_id", "turn", "role", "text")
    return own.join(order, ["conv_id", "turn"], "left").select(
        "conv_id",
        "thread",
        "depth",
        "turn",
        "role",
        own_text(F.col("text")).alias("text"),
        "reply_to",
        F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
    )
