"""Find secrets with a trigram index that narrows each rule to the texts it can match."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.session import stage_table


@dataclass(frozen=True)
class Rule:
    """One kind of secret: its pattern, and how long the match or one of its groups must be."""

    kind: str
    pattern: str
    least: int
    group: int = 0


#: The first three are the base kinds; their order breaks ties between spans that start together.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams that any match must hold, as alternatives of sets; empty if there are none.

    Reads the pattern's syntax tree for runs of literal letters. Each run gives
    one or more spellings, one for each way through its alternatives and
    optional letters. The run whose shortest spelling is longest is used: a
    match holds all trigrams of at least one spelling. Letters are lower-cased,
    so one index serves rules with and without regard to case.
    """
    runs: list[set[str]] = [{""}]
    _collect(re._parser.parse(pattern), runs)
    best = max(runs, key=lambda run: min(map(len, run)))
    if min(map(len, best)) < 3:
        return []
    return sorted({frozenset(word[i : i + 3] for i in range(len(word) - 2)) for word in best}, key=sorted)


def _collect(tree, runs: list[set[str]]) -> None:
    """Extend the last run of spellings, or start another where the pattern isn't literal."""
    for op, value in tree:
        name = str(op)
        spelled = None
        if name == "LITERAL":
            spelled = {chr(value).lower()}
        elif name == "SUBPATTERN":
            inner: list[set[str]] = [{""}]
            _collect(value[3], inner)
            spelled = inner[0] if len(inner) == 1 else None
        elif name == "BRANCH":
            branches = []
            for branch in value[1]:
                inner = [{""}]
                _collect(branch, inner)
                branches.append(inner)
            spelled = set().union(*(b[0] for b in branches)) if all(len(b) == 1 for b in branches) else None
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = [{""}]
            _collect(value[2], inner)
            spelled = {""} | inner[0] if len(inner) == 1 else None
        if spelled is None:
            runs.append({""})
        else:
            runs[-1] = {a + b for a, b in product(runs[-1], spelled)}


def _match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's leftmost matches that don't overlap, in code points."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.transform(hits, F.length)
    measured = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else sizes
    steps = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), measured.alias("measured"))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        stop = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), stop.alias("stop"))
        found = F.when(x["measured"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), found.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(hits) == 0, empty).otherwise(F.aggregate(steps, start, step, lambda s: s["spans"]))


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings of the given trigrams: one row per trigram and text that holds it.

    ``texts`` has ``text_key`` and ``text``. Only trigrams that some rule asks for
    are indexed, so the index stays far smaller than the texts.
    """
    lowered = texts.select("text_key", F.lower("text").alias("lowered"))
    held = F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(i)) for i, g in enumerate(trigrams)])
    return lowered.select("text_key", F.explode(F.array_compact(held)).alias("trigram"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All spans that look like secrets, per document.

    Each rule's pattern gives a Boolean query over trigrams. The postings of an
    inverted index are intersected per text, and only texts that satisfy a
    rule's query are searched with its pattern. A rule without mandatory
    trigrams (long hexadecimal runs) searches every text. Texts are known by a
    64-bit hash in the index: should two share one, both are searched.

    Returns the key and ``spans``, an array of (start, rank, kind, stop) in code
    points, by start and then the order of ``rules``; empty where nothing is
    found. A null text counts as empty, and repeated rows each get their row.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({g for query in queries for clause in query for g in clause})
    texts = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))

    postings = stage_table(build_index(texts, trigrams), "postings")
    met = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    wanted = F.lit(0)
    for i, query in enumerate(queries):
        clauses = [F.array(*[F.lit(trigrams.index(g)) for g in sorted(clause)]) for clause in query]
        satisfied = reduce(or_, [F.size(F.array_except(clause, "held")) == 0 for clause in clauses], F.lit(False))
        wanted = wanted + F.when(satisfied, 1 << i).otherwise(0)
    candidates = met.select("text_key", wanted.alias("wanted")).where("wanted > 0")

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int>>")
    found = []
    for i, (rule, query) in enumerate(zip(rules, queries)):
        spans = _match_spans(F.col("text"), rule, i)
        found.append(F.when(F.coalesce("wanted", F.lit(0)).bitwiseAND(F.lit(1 << i)) != 0, spans).otherwise(none) if query else spans)
    return texts.join(candidates, "text_key", "left").select(key, F.array_sort(F.concat(*found)).alias("spans"))


def describe_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
