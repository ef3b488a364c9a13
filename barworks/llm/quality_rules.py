"""Document quality by weak supervision.

Simple rules look at a text and vote "good" or "bad", or abstain.  How far
each rule can be trusted is not set by hand: expectation-maximisation
estimates it from how the rules agree over the whole corpus.  A document is
kept if its votes make it more likely good than bad.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.columns import SPACES, let, words, written

GOOD, BAD, ABSTAIN = 1, 0, -1
VOTES = {"good": GOOD, "bad": BAD, "abstain": ABSTAIN}
# What is assumed of a rule before its votes are seen: it rarely condemns a
# good document, and it notices one bad document in five.
START = {"good": {"good": 0.9, "bad": 0.001, "abstain": 0.099},
         "bad": {"good": 0.7, "bad": 0.2, "abstain": 0.1}}
# The bounds for "bad" are set so far out that a rule condemns at most this
# share of good documents; without that, a common fault would pass for a trait
# of good ones.
MOST_FALSE_ALARMS = 0.001
SYMBOLS = r"[#*$%&|<>]+"
# Measure of a text per 100 words -> votes: good up to the first bound, bad
# from the second on, and an abstention between them.
BOUNDS = {"symbols": (2, 10), "capitals": (60, 200), "exclamations": (5, 20),
          "long_words": (10, 100), "repeated_lines": (2, 10), "repeated_words": (25, 45)}
RULES = list(BOUNDS)


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text has twice."""
    grams = F.transform(F.sequence(F.lit(1), F.size(tokens) - 2),
                        lambda i: F.struct(F.xxhash64(F.slice(tokens, i, 3)).alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        def twice(gram: Column, at: Column) -> Column:
            return ((gram["h"] == F.get(ordered, at - 1)["h"]) | F.lit(False)) | (
                gram["h"] == F.get(ordered, at + 1)["h"])
        places = F.transform(F.filter(ordered, lambda g, at: F.coalesce(twice(g, at), F.lit(False))),
                             lambda g: F.array(g["i"], g["i"] + 1, g["i"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    return F.when(F.size(tokens) < 4, 0).otherwise(let(F.array_sort(grams), covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text and the votes of the rules.

    A null or blank text has zero counts, and every rule abstains on it.
    Each row is judged by itself, so repeated rows get equal results.
    Columns of ``docs`` named like a new one are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    solid = F.regexp_replace(body, SPACES, "")

    def without(pattern: str) -> Column:
        return F.col("word_chars") - F.length(F.regexp_replace(solid, pattern, ""))

    counted = (docs
               .withColumn("_tokens", words(F.col(text)))
               .withColumns({
                   "n_words": F.size("_tokens").cast("long"),
                   "word_chars": F.length(solid).cast("long"),
                   "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                   "n_repeat_words": let(F.col("_tokens"), _repeated_words).cast("long")})
               .drop("_tokens")
               .withColumns({"n_symbols": without(SYMBOLS).cast("long"),
                             "_capitals": without(r"\p{Lu}+"), "_exclamations": without("!+")}))
    n = F.col("n_words")
    measures = {"symbols": F.col("n_symbols"), "capitals": F.col("_capitals"),
                "exclamations": F.col("_exclamations"),
                "long_words": F.greatest(F.lit(0), F.col("word_chars") - 12 * n),
                "repeated_lines": F.col("n_dup_lines"), "repeated_words": F.col("n_repeat_words")}
    votes = {f"vote_{rule}": F.when(n == 0, ABSTAIN).when(100 * measures[rule] <= low * n, GOOD)
             .when(100 * measures[rule] >= high * n, BAD).otherwise(ABSTAIN).cast("int")
             for rule, (low, high) in BOUNDS.items()}
    return counted.withColumns(votes).drop("_capitals", "_exclamations")


def _probability(model: dict) -> Column:
    """The posterior probability that a document is good, from its votes."""
    odds = F.lit(log(model["prior"] / (1 - model["prior"])))
    for rule in RULES:
        for vote in VOTES:
            ratio = log(model[f"good_{rule}_{vote}"] / model[f"bad_{rule}_{vote}"])
            odds = odds + F.when(F.col(f"vote_{rule}") == VOTES[vote], ratio).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def fit(measured: DataFrame, rounds: int = 12) -> dict[str, float]:
    """The share of good documents, and how often each rule votes which way
    on good and on bad ones, by expectation-maximisation.

    Faults exclude each other in practice (a shouted page is seldom a table),
    so the votes of a rule on bad documents are estimated on their own: one
    trusted vote for "bad" then outweighs the rules that saw nothing.
    Documents with equal votes count together; a round works on at most
    ``3 ** len(RULES)`` rows however large the corpus is."""
    votes = [f"vote_{rule}" for rule in RULES]
    patterns = written(measured.filter(F.col("n_words") > 0).groupBy(*votes)
                       .agg(F.count("*").alias("_n")).coalesce(1), "votes")
    model = {"prior": 0.8} | {f"{kind}_{rule}_{vote}": START[kind][vote]
                              for kind in START for rule in RULES for vote in VOTES}
    for _ in range(rounds):
        weighed = patterns.withColumn("_good", F.col("_n") * _probability(model))
        weighed = weighed.withColumn("_bad", F.col("_n") - F.col("_good"))

        # The starting rates count as ten documents, so no estimate reaches 0 or 1.
        def rate(part: Column, whole: Column, start: float) -> Column:
            return (F.coalesce(F.sum(part), F.lit(0.0)) + 10 * start) / (F.coalesce(F.sum(whole), F.lit(0.0)) + 10)

        estimates = [rate(F.col("_good"), F.col("_n"), 0.8).alias("prior")]
        estimates += [rate(F.when(F.col(f"vote_{rule}") == VOTES[vote], F.col(f"_{kind}")), F.col(f"_{kind}"),
                           START[kind][vote]).alias(f"{kind}_{rule}_{vote}")
                      for kind in START for rule in RULES for vote in VOTES]
        model = weighed.agg(*estimates).first().asDict()
        for rule in RULES:
            model[f"good_{rule}_bad"] = min(model[f"good_{rule}_bad"], MOST_FALSE_ALARMS)
    return model


def judge(measured: DataFrame, model: dict[str, float]) -> DataFrame:
    """``measured`` with ``base_failed`` (fewer than 50 words, or more than
    half of them in repeated windows), ``p_good`` and ``kept``."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({"base_failed": base, "p_good": _probability(model)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
