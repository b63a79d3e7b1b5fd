"""Secret scanning with a trigram inverted index, in Spark SQL expressions only.

Every rule's regular expression is turned into a Boolean query over the trigrams
that any match must hold: alternatives of trigrams that all have to occur.  The
index has postings (trigram, document) for the trigrams that some rule asks for.
Intersecting them leaves each rule's candidates, and only those are searched with
the expression itself.  A rule without such trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
)
BASE_KINDS = ("assign", "access", "hex")
# Matches that are placed together.
RUN = 128

# An alternative while an expression is read: the runs of letters that must occur,
# the last of which may still go on.
Runs = tuple[str, ...]


def _follow(items, before: list[Runs]) -> list[Runs]:
    for op, arg in items:
        if op is ops.LITERAL:
            before = [(*runs[:-1], runs[-1] + chr(arg).lower()) for runs in before]
        elif op is ops.SUBPATTERN:
            before = _follow(arg[-1], before)
        elif op is ops.BRANCH:
            before = [runs for branch in arg[1] for runs in _follow(branch, before)]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] >= 1:
            before = [(*runs, "") for runs in _follow(arg[2], before)]
        else:
            before = [(*runs, "") for runs in before]
    return before


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of lower-cased text, one of which occurs whole in any text with a
    match; empty if a match needs no trigram."""
    found = {
        frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        for runs in _follow(parser.parse(pattern), [("",)])
    }
    return [] if frozenset() in found else sorted(found, key=sorted)


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row for each of ``trigrams`` and document whose text holds it in any case."""
    text = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), t) for t in trigrams]))
    return text.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Per document the ``kinds`` of secret whose trigrams it holds."""
    spark = documents.sparkSession
    terms = [
        (rule.kind, f"{rule.kind} {n}", len(wanted), trigram)
        for rule in rules
        for n, wanted in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(wanted)
    ]
    asked = spark.createDataFrame(terms, "kind string, alternative string, wanted int, trigram string")
    index = postings(documents, sorted({t[-1] for t in terms}))
    whole = (
        index.join(F.broadcast(asked), "trigram")  # the rules' own trigrams
        .groupBy("doc_id", "kind", "alternative", "wanted")
        .agg(F.count_distinct("trigram").alias("held"))
        .where("held = wanted")
    )
    return whole.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: SecretRule, number: int) -> Column:
    """Where the leftmost matches lie that don't overlap, from the texts between them.

    Adding to an array copies it, so matches are placed in short runs, each from where it starts."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    between = F.split(text, rule.pattern, -1)
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["before"]
        end = start + m["length"]
        here = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        kept = F.when(m["valued"], F.concat(state["spans"], here)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def placed(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, m: n + m["before"] + m["length"]))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda found, size: F.concat(found, F.array(F.element_at(found, -1) + size)))
        return _bound(starts, lambda starts: F.flatten(F.transform(
            runs, lambda run, i: F.aggregate(run, F.struct(F.get(starts, i).alias("at"), none.alias("spans")), step)["spans"]
        )))

    matches = F.transform(
        F.filter(
            F.arrays_zip(found.alias("found"), value.alias("value"), between.alias("between")),
            lambda m: m["found"].isNotNull(),
        ),
        lambda m: F.struct(
            F.length(m["between"]).alias("before"), F.length(m["found"]).alias("length"),
            (F.length(m["value"]) >= rule.least).alias("valued"),
        ),
    )
    runs = _bound(matches, lambda m: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(m) - 1) / RUN).cast("int")), lambda i: F.slice(m, i * RUN + 1, F.lit(RUN))
    ))
    return F.when(F.rlike(text, F.lit(rule.pattern)), _bound(runs, placed)).otherwise(none)


def scan(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Per document its ``doc_id`` and ``secrets``: an array of (start, kind, end) by start,
    then by the order of the rules; ``kind`` is the rule's number in ``rules``.

    Positions count characters from 0, the end is exclusive.  Whole texts are searched;
    a null text counts as empty; repeated rows are each returned."""
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    found = candidates(texts, rules).withColumnRenamed("doc_id", "found_id")
    texts = texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = []
    for number, rule in enumerate(rules):
        here = _spans(F.col("text"), rule, number)
        if trigram_query(rule.pattern):
            here = F.when(F.array_contains("kinds", rule.kind), here).otherwise(none)
        spans.append(here)
    return texts.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))
