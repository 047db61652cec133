"""Reply-ordered conversations from messages that quote each other.

A reply repeats what it answers in lines that start with ``>``, one mark per level. Each run of lines
of one level is a passage. A message's own text is its lines without a mark. Passages and own texts
are normalised and hashed, whole and by paragraph, so a reply may quote a part only or answer between
the quoted paragraphs. Each is linked to the latest earlier message of the same conversation that
wrote it. The longest one at the shallowest level with such an original names the message that is
answered. The depth of each message in its thread follows by pointer doubling, so a thread of a
million replies takes twenty rounds. Everything is DataFrame expressions; no conversation is ever
gathered in one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextitem.llm.common import stored

# Turns per block when originals are looked up: no task sorts more of one text's places in a conversation.
TURN_BLOCK = 1 << 14


def quote_level(line: Column) -> Column:
    """The number of quotation marks in front of a line."""
    return F.length(F.translate(F.regexp_extract(line, r"^(?:[ \t]*>)*", 0), " \t", ""))


def normalised(text: Column) -> Column:
    """Lower case with single spaces, so that reflowed or re-indented quotes match."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def named_parts(texts: Column) -> Column:
    """The distinct texts and their paragraphs as (-length, hash), so that the longest one sorts first."""
    parts = F.array_distinct(F.flatten(F.transform(texts, lambda t: F.concat(F.array(t), F.split(t, r"\n\s*\n")))))
    names = F.transform(F.transform(parts, normalised), lambda t: F.struct((-F.length(t)).alias("size"), F.xxhash64(t).alias("name")))
    return F.array_distinct(F.filter(names, lambda n: n["size"] < 0))


def with_passages(messages: DataFrame, text: Column) -> DataFrame:
    """Adds ``_passages``, the text's runs of lines of one quote level as (level, text), in order."""
    lines = messages.withColumn("_lines", F.split(text, "\r?\n")).withColumn("_levels", F.transform("_lines", quote_level))
    # Each passage starts where the level changes and ends where the next one starts.
    starts = F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), lambda i: (i == 0) | (F.get("_levels", i) != F.get("_levels", i - 1)))
    unmarked = lambda line: F.regexp_replace(line, r"^(?:[ \t]*>)+ ?", "")
    passage = lambda start, place: F.struct(
        F.get("_levels", start).alias("level"),
        F.array_join(F.transform(F.slice("_lines", start + 1, F.coalesce(F.get("_starts", place + 1), F.size("_lines")) - start), unmarked), "\n").alias("text"),
    )
    return lines.withColumn("_starts", starts).withColumn("_passages", F.transform("_starts", passage)).drop("_lines", "_levels", "_starts")


def own_text(passages: Column) -> Column:
    """The text without quotations and without blank lines at its ends."""
    kept = F.array_join(F.transform(F.filter(passages, lambda p: p["level"] == 0), lambda p: p["text"]), "\n")
    return F.regexp_replace(kept, r"^\s*\n|\s+$", "")


def latest_originals(quoted: DataFrame, written: DataFrame, block: int = TURN_BLOCK) -> DataFrame:
    """``quoted`` (conv, turn, name, ...) with ``original``: the latest turn before ``turn`` in ``written`` (conv, turn, name).

    Quotes without an original are dropped. A text that is written and quoted in very many turns
    of one conversation is looked up in blocks of turns, and each block starts with the last
    original of the blocks before it.
    """
    by = ["conv", "name", "_block"]
    places = written.select("conv", "turn", "name", F.col("turn").alias("_wrote")).distinct().unionByName(quoted.withColumn("_wrote", F.lit(None)), allowMissingColumns=True)
    places = places.withColumn("_block", F.floor(F.col("turn") / F.lit(block)))
    before = Window.partitionBy("conv", "name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = places.groupBy(*by).agg(F.max("_wrote").alias("_last")).select(*by, F.max("_last").over(before).alias("_carried")).where(F.col("_carried").isNotNull())
    carried = carried.withColumnsRenamed({name: f"{name}_of" for name in by})
    earlier = F.max("_wrote").over(Window.partitionBy(*by).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1))
    found = places.withColumn("_earlier", earlier).where(F.col("_wrote").isNull())
    same = F.col("conv").eqNullSafe(F.col("conv_of")) & (F.col("name") == F.col("name_of")) & (F.col("_block") == F.col("_block_of"))
    found = found.join(carried, same, "left").withColumn("original", F.coalesce("_earlier", "_carried"))
    return found.where(F.col("original").isNotNull()).select(*quoted.columns, "original")


def _depths(parents: DataFrame) -> DataFrame:
    """(conv, turn, root, depth) from (conv, turn, parent): each round doubles the distance looked up.

    Only messages that have not reached the start of their thread take part in a round.
    """
    answers = F.col("parent").isNotNull()
    state = stored(parents.select("conv", "turn", F.coalesce("parent", "turn").alias("root"), answers.cast("bigint").alias("depth"), answers.alias("open")), "thread-depths")
    while not state.where("open").isEmpty():
        above = state.where("depth > 0").select(F.col("conv").alias("_conv"), F.col("turn").alias("_turn"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        further = state.where("open").join(above, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("root") == F.col("_turn")), "left")
        moved = further.select("conv", "turn", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.col("_root").isNotNull().alias("open"))
        state = stored(state.where("not open").union(moved), "thread-depths")
    return state.drop("open")


def link_quotations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per message: conversation, turn, role, ``answers``, ``thread``, ``depth`` and ``text`` without quotations.

    ``answers`` is the turn of the quoted message (null: none found), ``thread`` the turn that
    started the exchange, ``depth`` the number of replies since. Sorted by conversation, thread,
    depth and turn, every message follows the one that it answers. Only earlier turns can be
    answered. Quotes without an original, and texts that are null or only quote, start threads of
    their own. Rows that repeat a turn stay rows of their own and are linked as one message, by
    their longest quote; a null turn is never linked. Other columns are not read.
    """
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    read = with_passages(rows, F.col("_text")).withColumn("own", own_text(F.col("_passages")))
    # What was written between quotes arrives as separate passages when it is quoted in turn.
    runs = F.transform(F.filter("_passages", lambda p: p["level"] == 0), lambda p: p["text"])
    quotes = F.transform(F.filter("_passages", lambda p: p["level"] > 0), lambda p: F.struct(p["level"].alias("level"), named_parts(F.array(p["text"])).alias("parts")))
    read = stored(read.select("conv", "turn", "role", "own", named_parts(F.concat(F.array("own"), runs)).alias("written"), quotes.alias("quotes")), "messages-read")
    written = read.where("turn is not null").select("conv", "turn", F.explode("written.name").alias("name"))
    quoted = read.where("turn is not null").select("conv", "turn", F.explode("quotes").alias("quote")).select("conv", "turn", F.col("quote.level").alias("level"), F.explode("quote.parts").alias("part"))
    quoted = quoted.select("conv", "turn", "level", "part.size", "part.name")
    found = latest_originals(quoted, written)
    nearest = found.groupBy("conv", "turn").agg(F.min(F.struct("level", "size", (-F.col("original")).alias("back"), "original"))["original"].alias("parent"))
    turns = read.where("turn is not null").select("conv", "turn").distinct()
    nearest = nearest.select(F.col("conv").alias("_conv"), F.col("turn").alias("_turn"), "parent")
    parents = stored(turns.join(nearest, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("turn") == F.col("_turn")), "left").select("conv", "turn", "parent"), "message-parents")
    placed = _depths(parents).join(parents.select(F.col("conv").alias("_conv"), F.col("turn").alias("_turn"), "parent"), F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("turn") == F.col("_turn"))).select("_conv", "_turn", "parent", "root", "depth")
    return read.join(placed, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("turn") == F.col("_turn")), "left").select(
        F.col("conv").alias(conv_col), F.col("turn").alias(turn_col), F.col("role").alias(role_col), F.col("parent").alias("answers"),
        F.coalesce("root", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("own").alias(text_col),
    )
