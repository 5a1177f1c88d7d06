"""Quality rules as a ledger of bits: measure once, decide as often as needed.

Every text is measured once. Each rule that it fails sets one bit, and the
ledger keeps the bits beside the measurements. A policy is a set of rules,
that is, a mask: applying another version of a policy, or asking what a rule
costs, needs the bits alone and never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.text_columns import let, lines, runs, trimmed, words

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurements; ``bit`` never changes or gets reused."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 25 * n_words"),
    Rule(6, "doubled_words", "10 * n_doubled_words > 3 * n_words"),
)

POLICIES = {
    "base-1": ("too_few_words", "repeated_words"),
    "full-1": tuple(rule.name for rule in RULES),
}


def _repeated_words(tokens: Column) -> Column:
    """Words in runs of five words found twice or more in the text.

    Runs are compared by 64-bit hashes. Most texts repeat none, which a count
    of distinct hashes tells; only the others are sorted to find the places.
    """

    def covered(ordered: Column) -> Column:
        same = lambda e, k: e["run"] == F.get(ordered, k)["run"]
        twice = F.filter(ordered, lambda e, k: same(e, k - 1) | same(e, k + 1))
        starts = F.array_sort(F.transform(twice, lambda e: e["at"]))
        none = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        add = lambda acc, at: F.struct(
            (acc["total"] + at + WINDOW - F.greatest(at, acc["end"])).alias("total"), (at + WINDOW).alias("end")
        )
        return F.aggregate(starts, none, add)["total"]

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, at: F.struct(h.alias("run"), at.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), covered))

    return let(runs(tokens, WINDOW, F.xxhash64), count)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every text; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_doubled_words`` words that equal the word before, and ``n_symbols`` the
    characters ``# * $ % & | < >``.
    """
    text = F.coalesce(text_col, F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda word, at: word == F.get(w, at - 1))).alias("n_doubled_words"),
        )

    def of_lines(found: Column) -> Column:
        return F.struct(F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"))

    measured = docs.select(
        F.col(id_col),
        let(words(F.col(text_col)), of_words).alias("w"),
        let(F.filter(lines(F.col(text_col)), lambda line: trimmed(line) != ""), of_lines).alias("l"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    names = ("w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words", "w.n_doubled_words")
    return measured.select(id_col, *[F.col(name).cast("long").alias(name.split(".")[-1]) for name in names])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements with ``failed``: one bit for each rule that a text fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)) for rule in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failed", failed.cast("long"))


def mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy holds."""
    return sum(1 << rule.bit for rule in rules if rule.name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it rejects.

    The ledger is first counted by its bits, of which there are at most two to
    the number of rules, so the work does not grow with rules times texts.
    """
    held = F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")
    counts = entries.groupBy(held).agg(F.count("*").alias("n"))
    own = [r for r in rules if r.name in POLICIES[policy]]
    rows = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).alias("bit")) for r in own]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return counts.select("failed", "n", rows.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )
