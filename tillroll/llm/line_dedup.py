"""Removal of lines that recur across documents, by a tree of log templates.

A line's template is the line with its variable fields counted as the same.  Words with
a digit are variable from the start.  For all others the lines are parsed into a tree
of fixed depth: by number of words, then by leading words.  In a leaf, what few of its
lines have at a place is a variable field too, and lines that agree in most other places
share the leaf's template: 'Posted by Anna in Travel' becomes 'Posted by <*> in <*>'.  A template that stands in
documents of several classes is boilerplate and is dropped everywhere.

A document's class is the least of its own lines, those that few other texts share.
Copies of a whole text count once, however many there are.  A long line whose first
or last words recur is a changed copy and no own line, so documents that only repeat
others, whole or with small changes, have no own line; together they count as one
class.  Templates with fields are judged with more care, as changed copies of a document
agree in them too: a line that has one is no own line either, at least half of a
document's lines must be its own, and a template needs half as many classes as lines.
So the lines of a text that was copied many times stay: finding copies of documents is
another job's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import written_once

# A word with a digit in it; linear in the length of the line.
VARIABLE_FIELD = r"(?<!\S)[^\s\d]*+\d\S*+"
# A line of twice as many words or more is also known by so many first and last words.
END_WORDS = 6
# Lines of equally many words with the same leading words share a leaf of the tree.
LEADING_WORDS = 2
# A line has at most so many places; in a line of more words, each is a run of words.
PLACES = 16
# What this share of a leaf's lines have at a place belongs to the leaf's template, ...
COMMON = 0.25
# ... and so do the lines that agree with it in this share of their places.
FIXED = 0.6


def _general(text: Column) -> Column:
    """The lines of a text, trimmed and with their variable fields masked."""

    def general(line: Column) -> Column:
        line = F.trim(line)
        return F.when(F.rlike(line, F.lit(r"\d")), F.regexp_replace(line, VARIABLE_FIELD, "<*>")).otherwise(line)

    return F.transform(F.split(text, "\n"), general)


def templates_of(text: Column) -> Column:
    """The template of each line as a 64-bit number; null for an empty line."""
    return F.transform(_general(text), lambda line: F.when(line != "", F.xxhash64(line)))


def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leaf(line: Column) -> Column:
    return F.xxhash64(_words(line), F.substring_index(line, " ", LEADING_WORDS))


def _lines(documents: DataFrame) -> DataFrame:
    """Each document's distinct lines: template, leaf, number of words and, for long lines, both ends."""

    def known(line: Column) -> Column:
        long = _words(line) >= 2 * END_WORDS
        return F.struct(
            F.xxhash64(line).alias("template"),
            _leaf(line).alias("leaf"),
            _words(line).alias("words"),
            F.when(long, F.xxhash64(F.lit("first"), F.substring_index(line, " ", END_WORDS))).alias("first"),
            F.when(long, F.xxhash64(F.lit("last"), F.substring_index(line, " ", -END_WORDS))).alias("last"),
        )

    lines = F.transform(F.filter(_general(F.col("text")), lambda line: line != ""), known)
    known_lines = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.array_distinct(lines).alias("lines"))
    counted = known_lines.select("doc_id", "text_id", F.size("lines").alias("text_lines"), "lines")
    # a plain explode adds a filter that parses every text a second time
    each = counted.select("doc_id", "text_id", "text_lines", F.explode_outer("lines").alias("line")).where("line IS NOT NULL")
    return each.select("doc_id", "text_id", "text_lines", "line.*")


def _places(line: Column) -> Column:
    """What stands at each place of a line, as numbers; places without a letter don't count."""
    words = F.split(line, " ")
    run = F.ceil(F.size(words) / PLACES).cast("int")
    starts = F.sequence(F.lit(1), F.size(words), run)
    runs = F.transform(starts, lambda start: F.struct(start.alias("start"), F.array_join(F.slice(words, start, run), " ").alias("run")))
    return F.transform(F.filter(runs, lambda x: F.rlike(x["run"], F.lit(r"\p{L}"))), lambda x: F.xxhash64(x["start"], x["run"]))


def lines_with_fields(documents: DataFrame, lines: DataFrame, least: int, short_words: int) -> DataFrame:
    """``text_id``, ``template`` and ``general``, the template of their leaf, of the lines that agree with one.

    ``least`` different lines make a leaf worth a look, and as many must agree at a place
    to fix it.  Only the lines of such leaves are read again."""
    leaves = lines.where(F.col("words") >= short_words).select("leaf", "template").distinct()
    leaves = leaves.groupBy("leaf").agg(F.count("*").alias("leaf_lines")).where(F.col("leaf_lines") >= least)
    leaves = written_once(leaves, "line_leaves")
    texts = documents.select(F.xxhash64("text").alias("text_id"), F.explode(F.array_distinct(_general(F.col("text")))).alias("line"))
    members = texts.where("line <> ''").withColumn("leaf", _leaf(F.col("line"))).join(leaves, "leaf")
    members = members.select("text_id", F.xxhash64("line").alias("template"), "leaf", "leaf_lines", _places(F.col("line")).alias("places"))
    members = written_once(members.distinct(), "line_members")
    placed = members.select("leaf", "leaf_lines", "template", F.size("places").alias("places"), F.explode("places").alias("place")).distinct()
    common = placed.groupBy("leaf", "leaf_lines", "place").agg(F.count("*").alias("held"))
    common = common.where((F.col("held") >= least) & (F.col("held") >= COMMON * F.col("leaf_lines"))).select("leaf", "place")
    agreeing = placed.join(common, ["leaf", "place"]).groupBy("leaf", "template", "places").agg(F.count("*").alias("fixed"))
    agreeing = agreeing.where(F.col("fixed") >= FIXED * F.col("places")).select("template", F.col("leaf").alias("general"))
    return members.select("text_id", "template").join(agreeing, "template")


def recurring_templates(
    lines: DataFrame, general: DataFrame, classes: int, short_words: int, many_classes: int
) -> DataFrame:
    """The templates to drop, those of lines that only agree but for their fields included.

    ``lines`` has every text's lines once, ``general`` those that have a template with fields."""
    keys = lines.select("text_id", "template", F.explode(F.array_compact(F.array("template", "first", "last"))).alias("key"))
    shared = keys.select("text_id", "key").distinct().groupBy("key").count().where(F.col("count") >= classes).select("key")
    repeated = keys.join(shared, "key", "left_semi").select("text_id", "template")
    own = lines.select("text_id", "text_lines", "template").join(repeated, ["text_id", "template"], "left_anti")
    own = own.join(general, ["text_id", "template"], "left").groupBy("text_id", "text_lines")
    plain = F.when(F.col("general").isNull(), F.col("template"))
    own = own.agg(F.min("template").alias("own"), F.when(2 * F.count(plain) >= F.col("text_lines"), F.min(plain)).alias("plain"))
    needed = F.when(F.col("words") < short_words, many_classes).otherwise(classes)
    placed = lines.select("text_id", "template", needed.alias("needed"), F.lit(False).alias("fields"))
    placed = placed.join(shared.withColumnRenamed("key", "template"), "template", "left_semi")
    half = general.groupBy("general").agg(F.greatest(F.lit(many_classes), F.ceil(F.count("*") / 2)).cast("int").alias("needed"))
    agreeing = general.join(half, "general").select("text_id", F.col("general").alias("template"), "needed", F.lit(True).alias("fields"))
    placed = placed.unionByName(agreeing)
    class_id = F.coalesce(F.when(F.col("fields"), F.col("plain")).otherwise(F.col("own")), F.lit(0))
    placed = placed.join(own, "text_id", "left").select("template", "needed", class_id.alias("class"))
    common = placed.distinct().groupBy("template", "needed").count().where("count >= needed").select("template")
    common = written_once(common, "common_templates")
    with_fields = general.join(common.withColumnRenamed("template", "general"), "general", "left_semi").select("template")
    return common.unionAll(with_fields).distinct()


def drop_recurring_lines(
    documents: DataFrame, classes: int = 3, short_words: int = 5, many_classes: int = 6
) -> DataFrame:
    """Documents with their recurring lines taken out of ``text``, and ``dropped_lines``, their number.

    A template is dropped from ``classes`` classes of documents on.  Lines of fewer than
    ``short_words`` words meet by chance, so they need ``many_classes`` and get no fields but
    numbers; templates with other fields need as many, and as many different lines.  Empty lines stay.  Null and empty
    texts come back as they are, and so do all other columns.  Repeated rows are treated
    alike.  An empty table gives an empty one."""
    lines = written_once(_lines(documents), "line_templates")
    texts = written_once(lines.drop("doc_id").distinct(), "text_lines")
    general = written_once(lines_with_fields(documents, texts, many_classes, short_words), "general_lines")
    dropped = recurring_templates(texts, general, classes, short_words, many_classes)
    found = lines.join(dropped, "template").groupBy("doc_id").agg(F.collect_set("template").alias("__dropped"))
    found = found.withColumnRenamed("doc_id", "__doc_id")
    joined = documents.join(found, F.col("doc_id").eqNullSafe(F.col("__doc_id")), "left")
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), templates_of(F.col("text")).alias("template"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("__dropped", x["template"]), F.lit(False)))
    cleaned = joined.withColumn("__kept", F.when(F.col("__dropped").isNotNull(), kept["line"]))
    cut = F.col("__kept").isNotNull()
    return cleaned.withColumns(
        {
            "dropped_lines": F.when(cut, F.size(F.split("text", "\n")) - F.size("__kept")).otherwise(0),
            "text": F.when(cut, F.array_join("__kept", "\n")).otherwise(F.col("text")),
        }
    ).drop("__doc_id", "__dropped", "__kept")
