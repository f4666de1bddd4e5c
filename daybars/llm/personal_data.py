"""Personal data in text: fixed patterns, and identifiers that only their context gives away.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers. These
finds are seeds. The words right before and after a find form lexical patterns, and patterns
and values form a graph. A pattern is trusted for a kind as far as its values are known to be
of that kind; a value is believed to be of a kind as far as its patterns are trusted. After a
few rounds, tokens with a digit that no fixed pattern covers are reported where a trusted
pattern surrounds them. All steps are DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybars.llm.storage import stored

# In the order in which spans with the same start are listed. Possessive quantifiers and the
# conditions on the first character change no match; they keep long runs from being tried
# again at each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
TRUSTED = 0.8
CONTEXT_CHARS = 80
_BYTE = r"^0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?$"


def _matches(text: Column, kind: str, pattern: str, condition: Column) -> Column:
    """Each match as (kind, number, gap before it, value, word before, word after).

    Splitting a text at its matches gives the gaps between them, whose lengths tell where the
    matches stand.
    """
    both = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"), F.split(text, pattern, -1).alias("g")))

    def each(x: Column) -> Column:
        return F.transform(
            x["m"],
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("number"),
                F.length(F.get(x["g"], i)).alias("gap"),
                value.alias("value"),
                F.regexp_extract(F.right(F.get(x["g"], i), F.lit(CONTEXT_CHARS)), r"([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$", 1).alias("before"),
                F.regexp_extract(F.left(F.get(x["g"], i + 1), F.lit(CONTEXT_CHARS)), r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]++)", 1).alias("after"),
            ),
        )

    return F.when(condition, F.flatten(F.transform(both, each)))


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substr(digits, F.length(digits) - place + 1, F.lit(1))) - 48
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, digit).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: part.rlike(_BYTE)))
        .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _believed(edges: DataFrame, rounds: int) -> DataFrame:
    """Trust in each (pattern, kind) after ``rounds`` of scoring patterns by values and values by patterns.

    ``edges`` has the distinct (pattern, value, kind); kind is null for values not known yet.
    One more value than seen is counted, so a pattern needs several known values to be trusted.
    """
    sizes = edges.groupBy("pattern").agg((F.count_distinct("value") + 1).alias("size"))
    known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    unknown = edges.where("kind is null").select("pattern", "value").join(known.select("value").distinct(), "value", "left_anti")
    belief = known
    for step in range(rounds):
        scores = edges.select("pattern", "value").distinct().join(belief, "value").groupBy("pattern", "kind").agg(F.sum("belief").alias("total"))
        trust = scores.join(sizes, "pattern").select("pattern", "kind", (F.col("total") / F.col("size")).alias("trust"))
        trust = stored(trust, "pattern_trust")
        if step < rounds - 1:
            belief = known.union(unknown.join(trust, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("belief")))
    return trust


def find_personal_data(docs: DataFrame, rounds: int = 3) -> DataFrame:
    """Every span of personal data: row_key, doc_id, kind, start, end, value and ``by_context``.

    Positions count characters from 0, ``end`` excluded. Matches of one kind don't overlap;
    those that fail their check (IP parts over 255, card numbers that are too short, too long or
    fail the Luhn sum, phone numbers without 10 to 15 digits) are dropped. ``by_context`` marks
    what only the learned patterns found.

    ``docs`` needs ``doc_id`` and ``text``. Null and empty texts have no spans. Exact repeats of
    a row share their row_key, the hash of both columns, and are listed once. Other
    columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    digit = text.rlike("[0-9]")
    hints = {"email": text.contains("@"), "ip": digit, "card": digit, "phone": text.contains("+")}
    kinds = [_matches(text, kind, pattern, hints[kind]) for kind, pattern in PATTERNS.items()]
    every = F.flatten(F.filter(F.array(*kinds, _matches(text, "token", TOKEN, digit)), lambda x: x.isNotNull()))
    found = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.inline(every))
    found = found.dropDuplicates(["row_key", "kind", "number"])
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row_key", "kind").orderBy("number"))
    found = found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    found = found.where(_valid(F.col("kind"), F.col("value")))

    in_order = Window.partitionBy("row_key").orderBy("start")
    seed = F.col("kind") != "token"
    reached = F.max(F.when(seed, F.col("end"))).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(seed, F.col("start"))).over(in_order.rangeBetween(0, Window.unboundedFollowing))
    covered = (F.coalesce(reached, F.lit(0)) > F.col("start")) | (F.coalesce(ahead, F.col("end")) < F.col("end"))
    found = stored(found.withColumn("covered", covered).where(seed | ~F.col("covered")).drop("covered", "gap", "number"), "identifiers")

    before, after = F.lower("before"), F.lower("after")
    patterns = F.array(F.concat(before, F.lit(" _")), F.concat(F.lit("_ "), after), F.concat(before, F.lit(" _ "), after))
    around = found.withColumn("pattern", F.explode(patterns))
    edges = stored(around.select("pattern", F.lower("value").alias("value"), F.when(seed, F.col("kind")).alias("kind")).distinct(), "pattern_edges")
    trust = _believed(edges, rounds).where(F.col("trust") >= TRUSTED).withColumnRenamed("kind", "as_kind")
    best = F.max_by("as_kind", F.struct("trust", "as_kind")).alias("kind")
    places = ["row_key", "doc_id", "start", "end", "value"]
    unseen = around.where(~seed).select(*places, "pattern").join(trust, "pattern").groupBy(*places).agg(best)
    columns = ["row_key", "doc_id", "kind", "start", "end", "value"]
    return found.where(seed).select(*columns, F.lit(False).alias("by_context")).union(unseen.select(*columns, F.lit(True)))


def span_digests(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per document: counts and a digest of the fixed patterns' spans, and all spans as text."""
    order = F.array_position(F.array(*(F.lit(k) for k in PATTERNS)), F.col("kind"))
    item = F.struct("start", order.alias("order"), "end", F.concat_ws(":", "kind", "start", "end").alias("span"))
    fixed = ~F.col("by_context")

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(items), lambda x: x["span"]), ",")

    counts = [F.count_if(fixed & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in PATTERNS]
    by_row = spans.groupBy("row_key").agg(
        *counts, listed(F.collect_list(F.when(fixed, item))).alias("base"), listed(F.collect_list(item)).alias("spans")
    )
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key")).join(by_row, "row_key", "left")
    return rows.select(
        "doc_id",
        *(F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
