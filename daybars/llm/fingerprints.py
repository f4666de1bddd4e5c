"""Document fingerprints by consistent weighted sampling.

A text is a bag of words with their counts as weights. Each of ``SAMPLES`` samples draws, for
every word, two gamma(2, 1) variables r and c and a uniform b from a hash of the word and the
sample's number, quantises the logarithm of the weight w as t = floor(ln w / r + b), and keeps
the (word, t) with the least ln c - r (t - b) - r. Two texts keep the same pair with a
probability equal to their generalised Jaccard similarity, the sum of the smaller weights over
the sum of the larger ones.

Everything is a DataFrame expression. The gamma variables come from tables of quantiles, because
two logarithms for each word and sample would take most of the time. The least value of a long text
comes from a small c or a large r, so the tables get finer towards these tails.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
GROUP = 4
# A table has steps of LEVELS quantiles each; a step covers the lowest 32nd of the one before.
LEVELS = 512
STEPS = 4
BITS = 28
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _gamma_quantiles(upper: bool) -> list[float]:
    """Midpoint quantiles of the gamma(2, 1) distribution, counted from its upper or lower end.

    The upper tail is (1 + x) exp(-x).
    """
    found = []
    for k in range(STEPS * LEVELS):
        share, low, high = (k % LEVELS + 0.5) / LEVELS / 32 ** (k // LEVELS), 0.0, 40.0
        tail = share if upper else 1 - share
        for _ in range(50):
            x = (low + high) / 2
            low, high = (x, high) if (1 + x) * math.exp(-x) > tail else (low, x)
        found.append(low)
    return found


def _table(values: list[float]) -> Column:
    return F.split(F.lit(",".join(f"{x:.6g}" for x in values)), ",").cast("array<float>")


def weighted_terms(*texts: Column) -> Column:
    """The distinct words of one or two texts as an array of (term, weight, in0, in1).

    A term is a word's hash, its weight the count; in0 and in1 tell which texts hold the word just so
    often. The sorted hashes, which hold the text's number in their lowest bit, are cut where the
    value changes. A text without words has one term, that of the empty word, so that empty texts are
    like each other only.
    """
    words = [F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r")), WHITE_SPACE) for text in texts]

    def numbered(k: int):
        return lambda word: F.xxhash64(word).bitwiseAND(F.lit(~1)).bitwiseOR(F.lit(k))

    hashes = [F.transform(w, numbered(k)) for k, w in enumerate(words)]
    # A one-element array binds each intermediate array to a name, so that it is made once.
    ends = F.transform(
        F.array(F.sort_array(F.concat(*hashes))),
        lambda h: F.struct(
            h.alias("h"),
            F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: (i == F.size(h) - 1) | (F.get(h, i) != F.get(h, i + 1))).alias("e"),
        ),
    )
    runs = F.transform(
        ends,
        lambda x: F.transform(
            x["e"],
            lambda end, k: F.struct(F.get(x["h"], end).alias("term"), (end - F.coalesce(F.get(x["e"], k - 1), F.lit(-1))).alias("weight")),
        ),
    )

    def joined(run: Column, k: Column, all_runs: Column) -> Column:
        """A run, and whether the run of the same word in the other text is as long."""
        term, second = run["term"].bitwiseAND(F.lit(~1)), run["term"].bitwiseAND(F.lit(1)) == 1
        other = F.get(all_runs, F.when(second, k - 1).otherwise(k + 1))
        both = F.coalesce((other["term"].bitwiseAND(F.lit(~1)) == term) & (other["weight"] == run["weight"]), F.lit(False))
        # The second text's run is left out where the first one's stands for both.
        return F.when(~(second & both), F.struct(term.alias("term"), run["weight"].alias("weight"), (~second).alias("in0"), (second | both).alias("in1")))

    return F.get(F.transform(runs, lambda x: F.filter(F.transform(x, lambda run, k: joined(run, k, x)), lambda run: run.isNotNull())), F.lit(0))


def _quantile(table: Column, bits: Column) -> Column:
    """The quantile for a uniform number of ``BITS`` bits."""
    u = bits.bitwiseAND(F.lit(2**BITS - 1)).cast("int")
    at = [F.shiftright(u, BITS - 9 - 5 * k) + LEVELS * k for k in range(STEPS)]
    place = F.when(u >= 2 ** (BITS - 5), at[0]).when(u >= 2 ** (BITS - 10), at[1]).when(u >= 2 ** (BITS - 15), at[2]).otherwise(at[3])
    return F.get(table, place)


def fingerprints(texts: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """``keys`` and a fingerprint of each text column: 64 samples as 256 hexadecimal digits.

    One or two text ``columns`` (by default ``text``) can be given; words that both hold are sampled
    once. The results are named ``fingerprint`` and ``fingerprint_2``. ``keys`` must tell rows apart;
    rows with equal keys are taken as one longer text. Every sample of every word carries the keys,
    so they should be small. Where ``texts`` is already partitioned by some of the keys, nothing is
    shuffled.
    """
    r_table, c_table = _table(_gamma_quantiles(upper=True)), _table([math.log(x) for x in _gamma_quantiles(upper=False)])
    columns = columns or ("text",)
    versions, group = range(len(columns)), range(GROUP)
    terms = texts.select(*keys, F.inline(weighted_terms(*(F.col(c) for c in columns))))
    terms = terms.withColumn("ln_weight", F.ln("weight"))
    # A few samples at a time keep the generated aggregation small enough to be compiled well.
    terms = terms.withColumn("part", F.explode(F.array(*(F.lit(k) for k in range(SAMPLES // GROUP)))))
    # Each step names what the next one uses more than once, so that it is computed once.
    kept = [*keys, "part", "ln_weight", *(f"in{v}" for v in versions)]
    drawn = terms.select(*kept, *(F.xxhash64("term", F.col("part") * GROUP + i).alias(f"h{i}") for i in group))
    drawn = drawn.select("*", *(F.xxhash64(f"h{i}").alias(f"more{i}") for i in group))
    uniform = [(F.shiftright(f"h{i}", BITS).bitwiseAND(F.lit(2**24 - 1)) * F.lit(2.0**-24)).alias(f"b{i}") for i in group]
    gammas = [_quantile(r_table, F.col(f"h{i}")).alias(f"r{i}") for i in group] + [_quantile(c_table, F.col(f"more{i}")).alias(f"c{i}") for i in group]
    drawn = drawn.select(*kept, *(f"more{i}" for i in group), *uniform, *gammas)
    drawn = drawn.select("*", *(F.floor(F.col("ln_weight") / F.col(f"r{i}") + F.col(f"b{i}")).alias(f"t{i}") for i in group))

    def ranked(i: int) -> Column:
        """The value that the kept term has the least of, with the kept pair's hash in the lower half."""
        t, r = F.col(f"t{i}"), F.col(f"r{i}")
        value = ((F.col(f"c{i}") - r * (t - F.col(f"b{i}")) - r + F.lit(256.0)) * F.lit(2.0**21)).cast("long")
        pair = F.shiftrightunsigned(f"more{i}", 32).bitwiseXOR((t * F.lit(40503)).bitwiseAND(F.lit(2**32 - 1)))
        return F.shiftleft(value, 32).bitwiseOR(pair).alias(f"v{i}")

    drawn = drawn.select(*keys, "part", *(f"in{v}" for v in versions), *(ranked(i) for i in group))
    least = [F.min(F.when(F.col(f"in{v}"), F.col(f"v{i}"))).alias(f"s{i}_{v}") for i in group for v in versions]
    signed = drawn.groupBy(*keys, "part").agg(*least)

    def digits(v: int) -> Column:
        return F.lower(F.concat(*(F.lpad(F.hex(F.col(f"s{i}_{v}").bitwiseAND(F.lit(65535))), 4, "0") for i in group)))

    signed = signed.select(*keys, "part", *(digits(v).alias(f"digits{v}") for v in versions))
    names = ["fingerprint", "fingerprint_2"]
    whole = [F.concat(*(F.max(F.when(F.col("part") == k, F.col(f"digits{v}"))) for k in range(SAMPLES // GROUP))).alias(names[v]) for v in versions]
    return signed.groupBy(*keys).agg(*whole)


def likeness(a: str, b: str) -> Column:
    """Share of samples on which two fingerprints agree: an estimate of their texts' similarity."""
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: F.substr(F.col(a), i * 4 + 1, F.lit(4)) == F.substr(F.col(b), i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(SAMPLES))
