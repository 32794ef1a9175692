"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document; the ledger stores what was measured
and one bit per failed rule.  A policy is a set of rules with a version name,
so changing which rules count, or asking what each rule alone rejects, is
bit arithmetic on the ledger and never reads the texts again.

Defined results: a null text has no words; columns of the input that are named
like a measurement are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = " \t\n\x0b\f\r"
WINDOW = 5

#: Rule name -> failure condition over the measurements; a rule's bit is its place.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words"),
    "capitals": lambda: 100 * F.col("n_capitals") > 50 * F.col("n_words"),
    "exclamations": lambda: 100 * F.col("n_exclamations") > 20 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
}

#: Policy version -> rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "prose-1": ["few_words", "repeated_words", "symbols", "capitals", "exclamations", "long_words"],
}


def rule_mask(rules: list[str]) -> int:
    places = list(RULES)
    return reduce(lambda mask, rule: mask | 1 << places.index(rule), rules, 0)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements the rules read.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    more than once in the document: windows are hashed, equal neighbours in
    hash order give the repeated positions, and the words these cover are
    counted once.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words, grams, order = F.col("__words"), F.col("__grams"), F.col("__order")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    trimmed = F.btrim(whole, F.lit(SPACE))
    # The last four windows are shorter, so they equal no other.
    window = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    repeated = F.filter(order, lambda x, i: x["gram"].eqNullSafe(F.get(order, i - 1)["gram"])
                        | x["gram"].eqNullSafe(F.get(order, i + 1)["gram"]))
    covered = F.flatten(F.transform(repeated, lambda x: F.sequence(x["at"], x["at"] + WINDOW - 1)))
    by_hash = F.sort_array(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))
    return (docs
            .withColumn("__words", F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
            .withColumn("__lines", lines)
            .withColumn("__grams", window)
            .withColumn("__order", F.when(F.size(F.array_distinct(grams)) < F.size(grams), by_hash))
            .withColumns({
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}{2,}")).cast("long"),
                "n_exclamations": F.regexp_count(whole, F.lit("!")).cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "n_repeat_words": F.when(order.isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long"),
            })
            .drop("__words", "__lines", "__grams", "__order"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with measurements and ``failed_rules``, one bit per failed rule.

    The bits pass through ``explode`` because Spark copies plain expressions
    into every filter on them, which would measure the texts again and again.
    """
    bits = [F.when(fails(), F.lit(1 << place)).otherwise(0) for place, fails in enumerate(RULES.values())]
    return measured(docs, text).withColumn("failed_rules", F.explode(F.array(reduce(Column.bitwiseOR, bits).cast("long"))))


def fails_policy(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed_rules").bitwiseAND(rule_mask(POLICIES[policy])) != 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only
    it rejects, which dropping the rule would bring back."""
    active = F.col("failed_rules").bitwiseAND(rule_mask(POLICIES[policy]))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask([rule])).cast("long").alias("bit"))
                                for rule in POLICIES[policy]]))
    return (entries.groupBy(active.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
            .select("bits", "n", rules.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))
