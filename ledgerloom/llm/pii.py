"""Find and mask personal data, by its form and by the context it stands in.

E-mail addresses, IP addresses, card and phone numbers are recognised by their
form.  They are the seeds of a bootstrapped search for identifiers of unknown
form: the two words before a seed make a lexical pattern; a pattern's
confidence is the share of known identifiers among the distinct ones it
introduces; patterns of high confidence make what they introduce known in
turn, and so on over the graph of patterns and instances until none is added.
Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.spans import SPANS, bound, count_of, listed, masked, matches, replaced, spans, with_cuts
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

KINDS = ("email", "ip", "card", "phone")
# Each begins only where a longer match could not have begun earlier, and never gives back
# what it has read, so that long runs of letters or digits take one pass.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_UP_TO_255 = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Stands for each character of an identifier of known form, so that it reads as one word without digits.
_BLANK = "\ufffc"
# A word that holds a digit may be an identifier; one that holds a blank has one of known form.
_CANDIDATE = rf"(?<!\S)[^\s0-9{_BLANK}]*+[0-9{_BLANK}]\S*+"


def _luhn(hit: Column) -> Column:
    """16 to 19 digits whose checksum holds: from the right, every second digit counts double, less 9 above 9."""
    digits = F.reverse(F.translate(hit, " -", ""))
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)
    return F.when(n.between(16, 19), total % 10 == 0).otherwise(F.lit(False))


def _phone_digits(hit: Column) -> Column:
    return F.length(F.regexp_replace(hit, "[^0-9]", "")).between(8, 15)


def formal_spans(text: Column) -> Column:
    """Spans of the four known forms, in the order of ``KINDS``, then by place."""
    return F.concat(spans("email", text, EMAIL),
                    spans("ip", text, IP, lambda hit: hit.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")),
                    spans("card", text, CARD, _luhn), spans("phone", text, PHONE, _phone_digits))


def _candidates(df: DataFrame, text_col: str) -> DataFrame:
    """(text_key, context, instance, start, end, seed): where identifiers are or may be, and the two words before.

    Seeds are the identifiers of known form, each whole (touching ones count
    as one); the others are words with a digit outside of them.  The two words
    may lie any distance before.  Contexts are lower-cased, and "#" stands for
    a word that holds a digit or an identifier of known form.
    """
    text = F.col(text_col).cast("string")
    # Keyed before words are taken apart, so that a text is hashed once and not for each of its words.
    rows = df.select(text.alias("text"), F.md5(text.cast("binary")).alias("text_key"), formal_spans(text).alias("formal"))
    blanked = replaced(F.col("text"), F.col("formal"), lambda kind, length, fresh: F.repeat(F.lit(_BLANK), length))

    def before(found: Column, i: Column) -> Column:
        """The text from the second candidate before this one on, each candidate cut to one blank."""
        earlier = F.concat(F.when(i > 1, F.lit(_BLANK)).otherwise(F.lit("")), found[i - 1]["gap"], F.lit(_BLANK))
        return F.concat(F.when(i > 0, earlier).otherwise(F.lit("")), found[i]["gap"])

    def words(found: Column) -> Column:
        return F.when(F.size(found) > 0, with_cuts(F.col("text"), lambda cut: F.transform(found, lambda m, i: F.struct(
            F.regexp_replace(F.regexp_extract(before(found, i), r"(?<!\S)(?:\S++\s++){0,2}$", 0), r"\s+", " ").alias("before"),
            m["text"].alias("blanked"), cut(m["start"], m["end"]).alias("word"), m["start"].alias("at")))))

    # The outer explode keeps Spark from working out the whole array a second time, only to filter by its size.
    found = rows.select("text", "text_key", blanked.alias("blanked")).select(
        "text_key", F.explode_outer(bound(matches(F.col("blanked"), _CANDIDATE), words)).alias("m")).select("text_key", "m.*")

    def item(prefix: Column, instance: Column, start: Column, seed: bool) -> Column:
        return F.struct(prefix.alias("prefix"), instance.alias("instance"), (F.col("at") + start).alias("start"),
                        (F.col("at") + start + F.length(instance)).alias("end"), F.lit(seed).alias("seed"))

    seeds = with_cuts(F.col("word"), lambda cut: F.transform(matches(F.col("blanked"), f"{_BLANK}++"), lambda m, i: item(
        F.when(i == 0, m["gap"]).otherwise(F.lit(_BLANK)), cut(m["start"], m["end"]), m["start"], True)))
    lead = F.regexp_extract("blanked", r"^[^\p{L}0-9+]*+", 0)
    unknown = F.array(item(lead, F.regexp_replace("blanked", r"^[^\p{L}0-9+]++|[^\p{L}0-9]++$", ""), F.length(lead), False))
    found = found.select("text_key", "before", F.explode(F.concat(
        seeds, F.when(F.col("blanked").rlike("[0-9]"), unknown).otherwise(F.slice(unknown, 1, 0)))).alias("m"))
    # Brackets and the like before the identifier are no word.
    context = F.regexp_extract(F.concat("before", "m.prefix"),
                               rf"(?<!\S)(\S++\s++\S++)(?:\s+[^\p{{L}}0-9\s{_BLANK}]*|\s*)$", 1)
    context = F.regexp_replace(F.regexp_replace(context, rf"\S*[0-9{_BLANK}]\S*", "#"), r"\s+", " ")
    return (found.select("text_key", F.lower(context).alias("context"), "m.instance", "m.start", "m.end", "m.seed")
            .filter("context <> '' and instance <> ''"))


def learn_contexts(candidates: DataFrame, least_known: int = 3, confidence: float = 0.8,
                   max_rounds: int = 60) -> DataFrame:
    """The (context) patterns that introduce identifiers, from (context, instance, seed) rows.

    What a pattern introduces is known in the next round, so patterns are only
    ever added; the search ends when a round adds none.
    """
    out = run_dir(candidates.sparkSession, "pii_contexts")
    graph = candidates.groupBy("context", "instance").agg(F.max("seed").alias("seed"))
    graph = materialize(graph, f"{out}/graph")
    seeds = graph.filter("seed").select("instance").distinct()
    known, accepted = seeds, 0
    for i in range(max_rounds):
        scored = graph.join(known.withColumn("is_known", F.lit(1)), "instance", "left")
        patterns = (scored.groupBy("context").agg(F.count("is_known").alias("known"), F.count("*").alias("all"))
                    .filter((F.col("known") >= least_known) & (F.col("known") >= confidence * F.col("all"))))
        patterns = materialize(patterns.select("context"), f"{out}/patterns_{i}")
        before, accepted = accepted, patterns.count()
        if accepted == before:
            return patterns
        known = graph.join(patterns, "context", "left_semi").select("instance").union(seeds).distinct()
    raise RuntimeError(f"contexts did not settle in {max_rounds} rounds")


def with_personal_data(df: DataFrame, text_col: str, formal_col: str = "formal_spans",
                       spans_col: str = "all_spans") -> DataFrame:
    """``df`` with the spans of known form and all spans, those found by context ("identifier") last.

    Whole texts are read; null and empty ones have no spans.  Rows of equal
    text get equal spans, and repeated rows stay.  The two new columns must not
    be in ``df`` yet.
    """
    if clash := {formal_col.lower(), spans_col.lower(), "_text_key"} & {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has {sorted(clash)}")
    out = run_dir(df.sparkSession, "pii")
    candidates = materialize(_candidates(df, text_col), f"{out}/candidates")
    patterns = learn_contexts(candidates)
    found = (candidates.filter("not seed").join(patterns, "context", "left_semi")
             .groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct(
                 F.lit("identifier").alias("kind"), "start", "end"))).alias("_by_context")))
    found = materialize(found, f"{out}/found").withColumnRenamed("text_key", "_text_key")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    formal = df.withColumn(formal_col, formal_spans(text)).withColumn("_text_key", F.md5(text.cast("binary")))
    # What has a known form is not reported a second time.
    fresh = F.filter(F.coalesce("_by_context", F.array().cast(SPANS)), lambda s: ~F.exists(
        F.col(formal_col), lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    return (formal.join(found, "_text_key", "left").withColumn(spans_col, F.concat(formal_col, fresh))
            .drop("_text_key", "_by_context"))


def mask_personal_data(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with all personal data in ``text_col`` replaced by its kind, such as ``[EMAIL]``."""
    found = with_personal_data(df, text_col, "_formal", "_spans")
    return found.withColumn(text_col, masked(F.col(text_col), F.col("_spans"))).select(*df.columns)


def span_digests(df: DataFrame, id_col: str, formal_col: str, spans_col: str) -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, base_sha256, spans): spans as text and a digest, to compare runs by."""
    return df.select(id_col, *[count_of(F.col(formal_col), k).alias(f"n_{k}") for k in KINDS],
                     F.sha2(listed(F.col(formal_col)), 256).alias("base_sha256"),
                     listed(F.col(spans_col)).alias("spans"))
