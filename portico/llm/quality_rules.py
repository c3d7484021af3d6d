"""Heuristic quality rules kept as a ledger of failure bits.

Every text is measured once and every rule evaluated once; the ledger stores the
measurements and one bit per failed rule. Policies are versioned sets of rules, applied to
the stored bits afterwards, so a changed policy or the effect of leaving a rule out needs no
second look at the texts.

Words are separated by ASCII white space. Null and empty texts have no words, measure zero
everywhere and fail the rule on length. Rows come back one for one, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.common import SPACE, WORD, documents, let, window_hashes, word_hashes

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3

#: Rules by name: whether a text fails, from its measurements. A rule's position is its bit, so
#: new rules go to the end and old ledgers stay readable.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: (m["n_lines"] > 3) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 15 * m["n_words"],
    "shouting": lambda m: 2 * m["n_exclaimed"] > m["n_words"],
    "few_distinct_words": lambda m: 20 * m["n_distinct_words"] < m["n_words"],
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def repeated_window_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many of a text's words lie in a run of `window` words found twice or more in it.

    `words` has the words' hashes; windows are compared by the hash of these. Only texts that repeat one pay for finding where: the
    hashes are sorted with their positions, so that equal ones are neighbours, and the
    repeated positions, in order, cover `window` words each less what the next one covers.
    """

    def places(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            def equal(pair: Column, k: Column) -> Column:
                return F.coalesce(F.get(pairs, k)["h"] == pair["h"], F.lit(False))

            found = F.filter(pairs, lambda pair, k: equal(pair, k - 1) | equal(pair, k + 1))
            return F.sort_array(F.transform(found, lambda pair: pair["i"]))

        return let(pairs, repeated)

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        total = F.aggregate(
            starts,
            first,
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n"), i.alias("last")
            ),
        )
        return total["n"]

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(places(hashes)))

    return F.when(F.size(words) < window, 0).otherwise(let(window_hashes(words, window), count))


def measurements(text: Column) -> Column:
    """A struct of everything the rules look at, each part read from the text once."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def both(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclaimed"),
        )

    return let(word_hashes(text), lambda w: let(lines, lambda n: both(w, n)))


def entry(text: Column) -> Column:
    """A text's ledger entry: its measurements `m` and `failed`, a bit for each failed rule."""

    def judged(m: Column) -> Column:
        bits = (F.when(fails(m), F.lit(1 << k)).otherwise(0) for k, fails in enumerate(RULES.values()))
        return F.struct(m.alias("m"), reduce(Column.__add__, bits).cast("long").alias("failed"))

    return let(measurements(text), judged)


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements of its text, and `failed`."""
    return docs.select("doc_id", entry(F.col("text")).alias("e")).select("doc_id", "e.m.*", "e.failed")


def passes(failed: Column, policy: str = "v1") -> Column:
    """Whether failure bits hold none of a policy's rules."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it rejects."""
    mask = policy_mask(policy)
    failed = F.col("failed").bitwiseAND(F.lit(mask))
    by_bits = entries.groupBy(failed.alias("failed")).count()
    names = list(RULES)
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]))
    spread = by_bits.select("failed", "count", F.explode(rules).alias("r")).select("failed", "count", "r.*")
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return spread.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )


def document_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document and whether it passes."""
    return ledger(documents(spark, root)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~passes(F.col("failed"), "base")).alias("base_failed"),
        passes(F.col("failed")).alias("kept"),
        "failed",
    )


def drop_failing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """`docs` without the texts that fail a policy."""
    return docs.where(passes(entry(F.col("text"))["failed"], policy))
