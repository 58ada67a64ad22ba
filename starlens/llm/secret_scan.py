"""Finding secrets in texts through a trigram index.

Each rule is a regular expression. Any text that it matches must hold certain
strings of three characters; they are derived from the expression as a Boolean
query. An inverted index lists the documents for each such trigram, the query
intersects the lists, and only the documents that remain are searched with the
expression itself. A rule without a mandatory trigram searches every document.

Everything is a DataFrame operation. Matches are marked in the text with a
control character and their places follow from the lengths between the marks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.support import row_identity, store


@dataclass(frozen=True)
class Rule:
    """``kind`` names what ``pattern`` finds; a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assigned credentials, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Strings that one stretch of a pattern may stand for before it counts as unknown.
MOST_STRINGS = 64
MARK, OTHER = "\x01", "\x02"


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of strings, of each of which any match holds at least one, in lower case."""
    found: list[set[str]] = []

    def extend(now: set[str], more: set[str]) -> set[str]:
        joined = {a + b for a, b in product(now, more)}
        if len(joined) <= MOST_STRINGS:
            return joined
        found.append(now)
        return more

    def spelled(items) -> set[str] | None:
        """The strings that ``items`` can match, if they are few."""
        strings = {""}
        for kind, value in items:
            more = options(str(kind), value)
            if more is None:
                return None
            strings = {a + b for a, b in product(strings, more)}
            if len(strings) > MOST_STRINGS:
                return None
        return strings

    def options(kind: str, value) -> set[str] | None:
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "SUBPATTERN":
            return spelled(value[3])
        if kind == "BRANCH":
            each = [spelled(branch) for branch in value[1]]
            return None if None in each else set().union(*each)
        if kind == "MAX_REPEAT" and value[:2] == (0, 1):
            once = spelled(value[2])
            return None if once is None else once | {""}
        return None

    now = {""}
    for kind, value in re._parser.parse(pattern):
        more = options(str(kind), value)
        if more is None:
            found.append(now)
            now = {""}
        else:
            now = extend(now, more)
    return [strings for strings in [*found, now] if min(map(len, strings)) >= 3]


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Clauses that must all hold; a clause holds if all trigrams of one of its sets occur."""
    return [[{s[k:k + 3] for k in range(len(s) - 2)} for s in sorted(strings)]
            for strings in required_strings(pattern)]


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """(trigram, _row_id, _row_text): the documents that hold each trigram in either case."""
    low = docs.select(*row_identity(), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = low.select("_row_id", "_row_text", F.explode(held).alias("trigram"))
    return store(postings.select("trigram", "_row_id", "_row_text"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(_row_id, _row_text, kinds): which documents may hold a match of which rules."""
    needs = [(rule.kind, clause, option, trigram, len(trigrams), len(query))
             for rule in rules for query in [trigram_query(rule.pattern)]
             for clause, options in enumerate(query) for option, trigrams in enumerate(options)
             for trigram in sorted(trigrams)]
    spark = docs.sparkSession
    wanted = spark.createDataFrame(
        needs, "kind string, clause int, option int, trigram string, trigrams int, clauses int")
    index = trigram_index(docs, sorted({need[3] for need in needs})).distinct()
    row = ["_row_id", "_row_text"]
    held = index.join(F.broadcast(wanted), "trigram").groupBy(*row, "kind", "clause", "option").agg(
        F.count("*").alias("n"), F.first("trigrams").alias("trigrams"), F.first("clauses").alias("clauses"))
    clauses = held.where("n = trigrams").groupBy(*row, "kind").agg(
        F.count_distinct("clause").alias("n"), F.first("clauses").alias("clauses"))
    return clauses.where("n = clauses").groupBy(*row).agg(F.collect_list("kind").alias("kinds"))


def _matches(rule: Rule, place: int) -> F.Column:
    """(start, place, end) of each match in the column ``text``, in code points."""
    # A Python-only spelling of scoped flags is also Java's, so the pattern serves both.
    pieces = F.split(F.regexp_replace("text", rule.pattern, f"{MARK}$0{MARK}"), MARK)
    none = F.array().cast("array<struct<start:int,place:int,end:int>>")
    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("nth"), none.alias("found"))

    def step(state, piece):
        end = state["at"] + F.length(piece)
        long_enough = F.length(F.regexp_extract(piece, rule.pattern, rule.group)) >= rule.least
        match = F.array(F.struct(state["at"].alias("start"), F.lit(place).alias("place"), end.alias("end")))
        return F.struct(end.alias("at"), (state["nth"] + 1).alias("nth"),
                        F.when((state["nth"] % 2 == 1) & long_enough, F.concat(state["found"], match))
                        .otherwise(state["found"]).alias("found"))

    return F.when(F.col("text").rlike(rule.pattern), F.aggregate(pieces, begin, step)["found"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and spans, one row per row of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, place, end) in order, place being the
    rule's place in ``rules`` and end exclusive; places count code points.
    Matches of a rule are leftmost and do not overlap each other. A NULL text
    counts as empty and has none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    kinds = F.array().cast("array<string>")
    marked = texts.select("*", *row_identity())
    if indexed:
        marked = marked.join(candidates(texts, indexed), ["_row_id", "_row_text"], "left")
        kinds = F.coalesce("kinds", kinds)
    marked = marked.select("doc_id", F.translate("text", MARK, OTHER).alias("text"), kinds.alias("kinds"))
    none = F.array().cast("array<struct<start:int,place:int,end:int>>")
    found = [F.when(F.array_contains("kinds", rule.kind), _matches(rule, k)).otherwise(none)
             if rule in indexed else _matches(rule, k) for k, rule in enumerate(rules)]
    return marked.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
