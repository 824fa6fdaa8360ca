"""Removal of boilerplate lines that recur across documents, variable fields included.

Lines are parsed as log messages are: a tree of fixed depth branches on the
number of tokens and on the leading tokens, where tokens that hold digits,
addresses or links count as variable. Within a leaf, lines that agree with its
usual tokens in most places form one template whose other places are variable
too; a line that doesn't is a template of its own.

Boilerplate recurs in texts that have little else in common, so a template goes
by the number of different texts that hold it. Texts with the same set of lines
are copies and count once; a text whose lines nearly all begin or end like those
of other texts is a changed copy and doesn't count, unless what it has apart from
recurring lines is mostly new, as on short pages with a long footer. So the lines of a document
that was copied a thousand times stay: whole copies are the business of document
deduplication, and dropping their lines here would lose the text altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.sources.storage import written

LEADING_TOKENS = 3
# Share of places in which a line must agree with its leaf's usual tokens.
SIMILARITY = 0.75
# A template is dropped when so many different texts hold it. Fewer will do for
# long lines: as many as give RECURRING_WORDS together, but no fewer than FEW.
MIN_TEXTS = 10
RECURRING_WORDS = 150
FEW = 3
# A line is new if neither its first nor its last words stand in FEW texts. A text
# with a smaller share of its words in new lines is a changed copy.
EDGE_WORDS = 8
NEW_SHARE = 0.2
# It is a page of its own all the same if, without the lines that FEW texts share
# as they are, so many words and so large a share of them are new.
OWN_WORDS = 8
OWN_SHARE = 0.5

# A token with a digit, an at sign or a slash: numbers, dates, addresses, links.
_VARIES = r"[0-9@/]"
_VARIABLE = r"(?<!\S)(?=[^\s0-9@/]*[0-9@/])\S+"
_FIXED = r"(?<!\S)[^\s0-9@/]++(?!\S)"


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_texts: int = MIN_TEXTS) -> DataFrame:
    """Return ``docs`` with recurring lines cut from the text, plus ``n_lines`` and ``n_dropped``.

    No row is dropped: a document made of boilerplate alone is left with an empty
    text. A NULL text stays NULL with 0 lines; empty lines are never cut. Rows
    with equal or NULL ids are treated by their own texts. Columns of ``docs``
    named like the two new ones are replaced.
    """
    text = F.col("doc").getField(text_column)
    whole = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc").getField(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))
    lines = written(_lines(whole, text), "line-templates")

    recurring = _recurring(lines, whole, text, min_texts)
    cuts = (lines.join(recurring, "line").groupBy("id", "text_hash").agg(F.collect_set("at").alias("cut"))
            .withColumnsRenamed({"id": "cut_id", "text_hash": "cut_hash"}))
    joined = whole.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")
    kept = F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("cut", at))
    return joined.select(
        *[F.when(F.col("cut").isNull(), text).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_column
          else F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).alias("n_lines"),
        F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).alias("n_dropped"))


def _trimmed(text: Column) -> Column:
    """The lines of a text without blanks around them; tabs count as spaces."""
    spaced = F.replace(F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    return F.transform(F.split(spaced, "\n"), lambda line: F.trim(line))


def _masked(line: Column) -> Column:
    """The line with every token that varies by nature replaced by a mark, if any other token is left."""
    return F.when(line.rlike(_VARIES) & line.rlike(_FIXED), F.regexp_replace(line, _VARIABLE, "<*>")).otherwise(line)


def _spaces(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))


def _start(line: Column) -> Column:
    return F.xxhash64(F.substring_index(line, " ", LEADING_TOKENS))


def _leaf(spaces: Column, start: Column) -> Column:
    return F.xxhash64(spaces, start)


def _lines(whole: DataFrame, text: Column) -> DataFrame:
    """One row per line that isn't blank: where it stands, its hashes, and the hash of its text's set of lines."""
    trimmed = whole.select("id", "text_hash", F.transform(_trimmed(text), _masked).alias("lines"))
    parsed = trimmed.select("id", "text_hash", F.transform("lines", lambda line: F.struct(
        F.xxhash64(line).alias("line"), _start(line).alias("start"), _spaces(line).alias("spaces"),
        F.xxhash64(F.substring_index(line, " ", EDGE_WORDS)).alias("head"),
        F.xxhash64(F.substring_index(line, " ", -EDGE_WORDS)).alias("tail"), (line == "").alias("blank"))).alias("lines"))
    filled = F.filter("lines", lambda line: ~line.getField("blank")).getField("line")
    # An inner explode would have Spark test the size of the array first, and so parse every text twice.
    return (parsed.select("id", "text_hash", F.xxhash64(F.array_sort(F.array_distinct(filled))).alias("line_set"),
                          F.posexplode_outer("lines").alias("at", "own")).where("NOT own.blank")
            .select("id", "text_hash", "line_set", "at", "own.line", _leaf(F.col("own.spaces"), F.col("own.start")).alias("leaf"),
                    (F.col("own.spaces") + 1).alias("words"), "own.head", "own.tail"))


def _changed_copies(lines: DataFrame) -> DataFrame:
    """``line_set`` of the texts that have few new lines, and whether each is a page of its own (``own_page``)."""
    edges = lines.select("line_set", F.explode(F.array_distinct(F.array("head", "tail", "line"))).alias("edge")).distinct()
    known = written(edges.groupBy("edge").count().where(F.col("count") >= FEW).select("edge"), "line-edges")
    heads, tails = known.withColumnRenamed("edge", "known_head"), known.withColumnRenamed("edge", "known_tail")
    same = known.withColumnRenamed("edge", "known_line")
    new = F.col("known_head").isNull() & F.col("known_tail").isNull()
    own_page = (F.col("new") >= OWN_WORDS) & (F.col("new") >= OWN_SHARE * F.col("rest"))
    return (lines.join(heads, F.col("head") == F.col("known_head"), "left").join(tails, F.col("tail") == F.col("known_tail"), "left")
            .join(same, F.col("line") == F.col("known_line"), "left")
            .groupBy("line_set").agg(F.sum(F.when(new, F.col("words")).otherwise(0)).alias("new"), F.sum("words").alias("words"),
                                     F.sum(F.when(F.col("known_line").isNull(), F.col("words")).otherwise(0)).alias("rest"))
            .where(F.col("new") < NEW_SHARE * F.col("words")).select("line_set", own_page.alias("own_page")))


def _templates(held: DataFrame, whole: DataFrame, text: Column) -> DataFrame:
    """``line`` and ``template`` of the lines that agree with their leaf's usual tokens."""
    # Only leaves with several different lines can generalise further.
    mixed = written(held.select("leaf", "line").distinct().groupBy("leaf").count().where(F.col("count") >= FEW).select("leaf"), "mixed-leaves")
    line = F.col("line")
    tokens = (whole.select(F.explode_outer(_trimmed(text)).alias("line")).select(_masked(line).alias("line"))
              .select(_leaf(_spaces(line), _start(line)).alias("leaf"), F.xxhash64("line").alias("hash"), "line")
              .join(mixed, "leaf", "left_semi").dropDuplicates(["hash"])
              .select("leaf", F.col("hash").alias("line"), F.split("line", " ").alias("tokens")))
    places = written(tokens.select("leaf", "line", F.size("tokens").alias("size"), F.posexplode("tokens").alias("place", "token")),
                     "leaf-places")
    usual = (places.groupBy("leaf", "place", "token").count().groupBy("leaf", "place")
             .agg(F.max_by("token", F.struct("count", "token")).alias("token"), F.max("count").alias("lines")).where("lines > 1"))
    return (places.join(usual, ["leaf", "place", "token"]).groupBy("leaf", "line").agg((F.count("*") / F.first("size")).alias("share"))
            .where(F.col("share") >= SIMILARITY).select("line", F.col("leaf").alias("template")))


def _recurring(lines: DataFrame, whole: DataFrame, text: Column, min_texts: int) -> DataFrame:
    """Hashes of the lines whose template recurs in enough different texts."""
    copies = written(_changed_copies(lines), "changed-copies").withColumnRenamed("line_set", "copy")
    # The lines of a template share a leaf, so rare leaves hold nothing that recurs.
    busy = lines.groupBy("leaf").count().where(F.col("count") >= min(FEW, min_texts)).select("leaf")
    held = lines.join(busy, "leaf", "left_semi").select("line", "leaf", "words", "line_set").distinct()
    held = written(held.join(copies, F.col("line_set") == F.col("copy"), "left")
                   .select("line", "leaf", "words", "line_set", F.col("copy").isNull().alias("counts"),
                           F.coalesce("own_page", F.lit(True)).alias("own_page")), "line-texts")
    templates = written(held.join(_templates(held, whole, text), "line", "left")
                        .select("line", F.coalesce("template", "line").alias("template"), "words", "line_set", "counts", "own_page"), "line-groups")
    texts, words = F.col("texts"), F.col("words")
    # A large family of changed copies has a few members with much new text, which are too little for a long line.
    long_line = (texts >= FEW) & (texts * words >= RECURRING_WORDS) & (2 * texts > F.col("holders"))
    footer = (F.col("pages") >= min_texts) & (2 * F.col("pages") > F.col("holders"))
    dropped = (templates.groupBy("template", "line_set")
               .agg(F.max("words").alias("words"), F.max("counts").alias("counts"), F.max("own_page").alias("own_page"))
               .groupBy("template").agg(F.count_if("counts").alias("texts"), F.count_if("own_page").alias("pages"),
                                        F.count("*").alias("holders"), F.max("words").alias("words"))
               .where((texts >= min_texts) | long_line | footer))
    return templates.select("line", "template").distinct().join(dropped, "template", "left_semi").select("line").distinct()
