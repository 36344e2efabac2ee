"""Scan texts for passwords, access keys and other secrets, helped by a trigram index.

Every rule is a regular expression.  From it follows a Boolean query over
trigrams that any match must hold: ``AKIA[A-Z0-9]+`` needs "aki" and "kia".
An inverted index maps the trigrams of all such queries to the texts that hold
them; intersecting its postings leaves the few texts where a rule can match,
and only those are searched with the expression itself.  Rules without a
mandatory trigram search every text.  Everything runs as built-in DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.spans import SPANS, count_of, listed, spans
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# A query holds if all trigrams of one of its clauses occur; an empty clause always holds.
Query = frozenset[frozenset[str]]
_ALWAYS: Query = frozenset([frozenset()])
_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


_ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]+)"
BASE_RULES = (
    Rule("assign", _ASSIGN, lambda hit: F.length(F.regexp_extract(hit, _ASSIGN, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x in a for y in b)


def _holding(strings: Iterable[str]) -> Query:
    """Texts that hold one of the strings hold all trigrams of it."""
    return frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def trigram_query(pattern: str) -> Query:
    """The trigrams, lower-cased, that any match of the pattern must hold."""

    def strings(node) -> set[str] | None:
        """All strings that a part of the pattern matches, if they are few."""
        kind, value = node
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.SUBPATTERN:
            return joined(value[-1])
        if kind is op.BRANCH:
            found = [joined(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[1] == 1:
            once = joined(value[2])
            return once and (once | {""} if value[0] == 0 else once)
        return {""} if kind in (op.ASSERT, op.ASSERT_NOT, op.AT) else None

    def joined(nodes) -> set[str] | None:
        found = {""}
        for node in nodes:
            more = strings(node)
            if more is None or len(found) * len(more) > _MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    def needs(nodes) -> Query:
        query, run = _ALWAYS, {""}
        for node in nodes:
            more = strings(node)
            if more is not None and len(run) * len(more) <= _MOST_STRINGS:
                run = {a + b for a, b in product(run, more)}
                continue
            query, run = _both(query, _holding(run)), {""}
            kind, value = node
            if kind is op.SUBPATTERN:
                query = _both(query, needs(value[-1]))
            elif kind is op.BRANCH:
                query = _both(query, frozenset().union(*map(needs, value[1])))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                query = _both(query, needs(value[2]))
        return _both(query, _holding(run))

    query = needs(_parser.parse(pattern))
    return _ALWAYS if frozenset() in query else query


def candidates(df: DataFrame, text_col: str, rules: Iterable[Rule]) -> DataFrame:
    """(text_key, kinds): the texts where rules with a trigram query can match, with the kinds of those rules."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) != _ALWAYS}
    trigrams = sorted({t for q in queries.values() for clause in q for t in clause})
    low = df.select(F.xxhash64(text_col).alias("text_key"), F.lower(text_col).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    out = run_dir(df.sparkSession, "secret_scan")
    postings = materialize(low.select("text_key", F.explode(held).alias("trigram")).distinct(), f"{out}/postings")

    def holds(query: Query) -> Column:
        clauses = [F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(c))))) == len(c) for c in query]
        return reduce(Column.__or__, clauses)

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    found = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held")).select(
        "text_key", kinds.alias("kinds")).filter(F.size("kinds") > 0)
    return materialize(found, f"{out}/candidates")


def with_secrets(df: DataFrame, text_col: str, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 spans_col: str = "secrets") -> DataFrame:
    """``df`` with the spans of all secrets in its whole texts, by place, then in the order of the rules.

    Null and empty texts have none; repeated rows stay.  ``spans_col`` must not
    be in ``df`` yet.
    """
    if clash := {spans_col.lower(), "_kinds", "_key"} & {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has {sorted(clash)}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    indexed = {r.kind for r in rules if trigram_query(r.pattern) != _ALWAYS}
    can_match = candidates(df.select(text.alias("text")), "text", rules).select(
        F.col("text_key").alias("_key"), F.col("kinds").alias("_kinds"))
    rows = df.withColumn("_key", F.xxhash64(text)).join(can_match, "_key", "left")
    none = F.array().cast(SPANS)
    found = [F.when(F.array_contains("_kinds", r.kind), spans(r.kind, text, r.pattern, r.valid)).otherwise(none)
             if r.kind in indexed else spans(r.kind, text, r.pattern, r.valid) for r in rules]
    place = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    ordered = F.array_sort(F.concat(*found), lambda a, b: (
        F.when(a["start"] != b["start"], a["start"] - b["start"])
        .otherwise(F.element_at(place, a["kind"]) - F.element_at(place, b["kind"]))))
    return rows.withColumn(spans_col, ordered).drop("_key", "_kinds")


def secret_digests(df: DataFrame, id_col: str, spans_col: str) -> DataFrame:
    """(id, n_assign, n_access, n_hex, base_sha256, spans): spans as text and a digest, to compare runs by."""
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter(F.col(spans_col), lambda s: s["kind"].isin(kinds))
    return df.select(id_col, *[count_of(F.col(spans_col), k).alias(f"n_{k}") for k in kinds],
                     F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col(spans_col)).alias("spans"))
