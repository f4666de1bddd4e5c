"""Benchmark items that leaked into documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, units after a number, and capitalised words become typed
placeholders. Windows of words are hashed and joined, once as a template and once word for word
without regard to case. A re-parameterised question then matches like a verbatim one, and its slots
tell it from chance: each value of the item must stand for one value of the document throughout.

Windows have ten words. An item that is shorter, or has too few literal words in each of its
windows, is also looked for as one window of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybars.llm.storage import stored

WINDOW = 10
# Share of an item's windows that a document must hold, or else how many in a row: a passage of 29 words.
MIN_SHARE = 0.4
MIN_RUN = 20
# Share of slots that must be consistent.
MIN_CONSISTENT = 0.8
# Windows with fewer literal words say too little about their origin and match word for word only.
MIN_LITERALS = 5
# Size up to which the items' windows are sent to all tasks instead of being shuffled.
BROADCAST_BYTES = 100_000_000
# Units of measure and currency that count as one when they follow a number.
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|mg|g|kg|lb|lbs|oz|t|ml|l|s|sec|min|h|hr|hrs|hours|minutes|seconds|days|weeks|months|years|"
    "meters|metres|kilometers|kilometres|miles|feet|inches|grams|kilograms|pounds|liters|litres|dollars|euros|cents|"
    "percent|degrees|mph|kph|usd|eur"
)
SLOT = "<(num|name|unit)>"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _template(text: Column) -> Column:
    """The text with placeholders; every word stays one word."""
    text = F.regexp_replace(text, rf"(?i)(?<=[0-9]\x20?)(?<![\p{{L}}])(?:{UNITS})(?![\p{{L}}\p{{N}}])", "<unit>")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}'-]*+", "<name>")
    return F.lower(F.regexp_replace(text, r"[0-9]++(?:[.,][0-9]++)*+", "<num>"))


def _plain(text: Column) -> Column:
    """The text's words with single spaces between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "))


def _windows(plain: Column, lengths: Column) -> Column:
    """Start (from 1) and length of every window of words, and its hashes as a template and word for word."""
    template, exact = (F.transform(F.split(x, " "), lambda w: F.xxhash64(w)) for x in (_template(plain), F.lower(plain)))

    def each(x: Column, n: Column) -> Column:
        starts = F.when(F.size(x["exact"]) >= n, F.sequence(F.lit(1), F.size(x["exact"]) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), n.alias("length"), *(F.xxhash64(F.slice(x[kind], i, n)).alias(kind) for kind in ("template", "exact"))))

    both = F.array(F.struct(template.alias("template"), exact.alias("exact")))
    return F.flatten(F.flatten(F.transform(both, lambda x: F.transform(lengths, lambda n: each(x, n)))))


def _literals(kinds: Column) -> Column:
    return F.size(F.filter(kinds, lambda w: ~w.rlike(SLOT)))


def _has_run(starts: Column) -> Column:
    """Whether ``MIN_RUN`` of the starts follow each other without a gap."""
    return F.exists(F.transform(F.array(F.array_sort(starts)), lambda x: F.exists(F.transform(x, lambda start, k: F.get(x, k + MIN_RUN - 1) - start), lambda d: d == MIN_RUN - 1)), lambda found: found)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, share, n_slots, consistent.

    ``share`` is the part of the item's windows found in the document, ``consistent`` the part
    of slots whose item value keeps its most frequent document value (1 without slots). Of several
    copies in a document the one with the greatest share is reported.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns
    are ignored. Null and empty texts match nothing; an item of a few words matches wherever they
    stand in this order. A passage of a long item counts from 29 words on, whatever its share.
    Exact repeats of a document are reported once, rows that only share a doc_id or an item_id are
    judged apart.
    """
    items = benchmark.select("item_id", "text").distinct().select("item_id", F.xxhash64("item_id", "text").alias("item_key"), _plain(F.col("text")).alias("plain"))
    items = items.where("plain != ''").withColumns({"words": F.split("plain", " "), "kinds": F.split(_template(F.col("plain")), " ")})
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.size("kinds") - WINDOW + 1, F.lit(1))), lambda i: F.slice("kinds", i, WINDOW))
    whole = (F.size("kinds") < WINDOW) | ((_literals(F.col("kinds")) >= MIN_LITERALS) & ~F.exists(pieces, lambda x: _literals(x) >= MIN_LITERALS))
    own = F.when(whole, F.array(F.lit(WINDOW), F.size("kinds"))).otherwise(F.array(F.lit(WINDOW)))
    items = items.withColumn("lengths", F.array_distinct(own))
    lengths = sorted(x[0] for x in items.select(F.explode("lengths")).distinct().collect())
    items = items.select("item_id", "item_key", "words", "kinds", F.inline(_windows(F.col("plain"), F.col("lengths"))))
    items = items.withColumns({x: F.slice(x, F.col("start"), F.col("length")) for x in ("words", "kinds")})
    items = items.withColumn("telling", _literals(F.col("kinds")) >= MIN_LITERALS)
    sizes = items.groupBy("item_key", "item_id").agg(F.count("*").alias("size"), F.count_if("telling").alias("n_telling"))
    hashes = F.when(F.col("telling"), F.array_distinct(F.array("template", "exact"))).otherwise(F.array("exact"))
    items = items.select("item_key", "kinds", F.struct("start", "length", "telling", F.col("words").alias("item_values")).alias("place"), F.explode(hashes).alias("hash"))
    items = stored(items.groupBy("item_key", "hash").agg(F.first("kinds").alias("kinds"), F.sort_array(F.collect_list("place")).alias("places")), "item_windows")
    held = F.transform("places", lambda x: F.octet_length(F.concat_ws("", x["item_values"])) + 32 * F.size(x["item_values"]))
    if (items.agg(F.sum(100 + 2 * F.aggregate(held, F.lit(0), lambda x, y: x + y))).first()[0] or 0) <= BROADCAST_BYTES:
        items = F.broadcast(items)

    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    windows = docs.select("row_key", _plain(F.col("text")).alias("plain")).select("row_key", F.inline(_windows(F.col("plain"), F.array(*(F.lit(n) for n in lengths)))))
    hashes = F.when(F.col("template") == F.col("exact"), F.array("exact")).otherwise(F.array("template", "exact"))
    found = windows.select("row_key", "start", F.explode(hashes).alias("hash")).join(items, "hash")
    # A text may hold several copies of an item, some changed and some not. Windows at the same
    # distance from their place in the item make up one copy. Words put in or left out change the
    # distance, so all windows together are judged as well, each at its first place.
    together = F.struct(F.lit(None).cast("int").alias("copy"), F.lit(0).alias("at"), F.col("places"))
    apart = F.transform("places", lambda x: F.struct((F.col("start") - x["start"]).alias("copy"), F.col("start").alias("at"), F.array(x).alias("places")))
    found = found.select("row_key", "item_key", "hash", "start", "kinds", F.inline(F.concat(F.array(together), apart)))
    found = found.dropDuplicates(["row_key", "item_key", "hash", "copy", "at"])
    # An item has few windows, so the hits of one copy are few too.
    hits = F.collect_set(F.struct("start", "kinds", F.col("places")[0]["item_values"].alias("item_values"))).alias("hits")
    places = F.array_distinct(F.flatten(F.collect_list(F.transform("places", lambda x: x.dropFields("item_values"))))).alias("places")
    found = found.groupBy("row_key", "item_key", "copy").agg(places, hits)
    # Another version of an item can only match where its windows have enough literal words.
    telling = F.size(F.filter("places", lambda x: x["telling"]))
    share = F.greatest(F.size("places") / F.col("size"), F.when(F.col("n_telling") > 0, telling / F.col("n_telling")))
    in_a_row = _has_run(F.transform(F.filter("places", lambda x: x["length"] == WINDOW), lambda x: x["start"]))
    found = found.join(sizes, "item_key").withColumn("share", share).where((F.col("share") >= MIN_SHARE) | in_a_row)

    def slots(words: Column) -> Column:
        zipped = F.transform("hits", lambda x: F.arrays_zip(x["kinds"].alias("kinds"), x["item_values"].alias("item_values"), F.slice(words, x["start"], F.size(x["kinds"])).alias("doc_values")))
        return F.filter(F.flatten(zipped), lambda x: x["kinds"].rlike(SLOT))

    pairs = ["row_key", "doc_id", "item_key", "item_id", "copy", "share"]
    slot = F.flatten(F.transform(F.array(F.split(F.lower(_plain(F.col("text"))), " ")), slots))
    matched = found.join(docs, "row_key").select(*pairs, slot.alias("slots")).dropDuplicates(["row_key", "item_key", "copy"])
    values = matched.select(*pairs, F.explode_outer("slots").alias("slot")).groupBy(*pairs, "slot.kinds", "slot.item_values", "slot.doc_values")
    values = values.agg(F.count("slot").alias("times")).groupBy(*pairs, "kinds", "item_values").agg(F.max("times").alias("most"), F.sum("times").alias("all"))
    judged = values.groupBy(*pairs).agg(F.sum("most").alias("most"), F.sum("all").alias("n_slots"))
    consistent = F.when(F.col("n_slots") > 0, F.col("most") / F.col("n_slots")).otherwise(1.0)
    judged = judged.withColumn("consistent", consistent).where(F.col("consistent") >= MIN_CONSISTENT)
    best = F.max(F.struct("share", "consistent", "n_slots")).alias("best")
    return judged.groupBy("row_key", "doc_id", "item_key", "item_id").agg(best).select("doc_id", "item_id", "best.share", "best.n_slots", "best.consistent")
