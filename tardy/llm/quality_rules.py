"""Quality filtering by a learned decision list over text statistics.

Statistics of every text are native column expressions. Sequential covering learns from labelled
texts: a rule grows by the threshold that separates low-quality texts best, is pruned on texts that
growing did not see, and the texts it covers leave before the next rule. The list becomes one
ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import documents, id_and_text, stored
from tardy.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
WORD_BREAK = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Features are compared at this many evenly spaced ranks of the labelled texts.
THRESHOLDS = 24
MAX_RULES = 6
MAX_CONDITIONS = 3
MIN_PRECISION = 0.75
MIN_COVERED = 10
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature <= limit`` or, if not ``below``, ``feature > limit``."""

    feature: str
    below: bool
    limit: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value <= self.limit if self.below else value > self.limit


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in windows of WINDOW_WORDS words found twice or more in the array."""
    def covered(places: Column) -> Column:
        following = F.concat(F.slice(places, 2, F.size(places)), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(places, following,
                                      lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS))),
                           F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"),
                                                                          i.alias("i"))))
        places = let(numbered, lambda s: F.transform(s, lambda x, j: F.when(
            (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]), x["i"])))
        return let(F.sort_array(F.array_compact(places)), covered)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW_WORDS))))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
            .otherwise(repeated(w))))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: counts of words, characters, symbols and repetition in its text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` words
    in eight-word windows found twice or more. Null and empty texts have zeros throughout.
    """
    text = id_and_text(docs, id_col, text_col).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(BLANKS))
    split = text.select(
        "doc_id", "text",
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WORD_BREAK)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"))
    return split.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct_words"))


def fails_base() -> Column:
    """Too few words, or over 30 percent of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


class Learner:
    """Sequential covering on labelled statistics (``bad`` and the FEATURES)."""

    def __init__(self, labelled: DataFrame):
        self.rows = labelled.select("bad", "part", *FEATURES)
        ranks = [i / THRESHOLDS for i in range(THRESHOLDS + 1)]
        found = labelled.agg(*[F.percentile_approx(f, ranks, 10_000).alias(f) for f in FEATURES]).first()
        self.limits = {f: sorted(set(found[f] or ())) for f in FEATURES}

    def counts(self, rows: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
        """Bad and good rows per feature and step between its thresholds, in one pass."""
        def step(feature: str) -> Column:
            limits = F.array(*[F.lit(float(x)) for x in self.limits[feature]])
            return F.size(F.filter(limits, lambda limit: limit < F.col(feature)))

        steps = [F.struct(F.lit(f).alias("feature"), step(f).alias("step")) for f in FEATURES]
        found = (rows.select("bad", F.explode(F.array(*steps)).alias("at"))
                 .groupBy("at.feature", "at.step").agg(F.sum("bad"), F.sum(1 - F.col("bad"))))
        return {(f, step): (bad, good) for f, step, bad, good in found.collect()}

    def best_condition(self, rule: Rule, rows: DataFrame) -> tuple[Condition, float, float] | None:
        """Condition with the highest information gain, its gain, and the precision it leads to."""
        counts = self.counts(rows.where(covers(rule) & (F.col("part") > 0)))
        best = None
        for feature, limits in self.limits.items():
            steps = [counts.get((feature, i), (0, 0)) for i in range(len(limits) + 1)]
            bad, good = (sum(s[i] for s in steps) for i in (0, 1))
            if not bad:
                return None
            low = [0, 0]
            for limit, step in zip(limits, steps):
                low = [low[0] + step[0], low[1] + step[1]]
                for below, b, g in ((True, *low), (False, bad - low[0], good - low[1])):
                    if b >= MIN_COVERED:
                        gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                        if gain > 1e-9 and (best is None or gain > best[1]):
                            best = (Condition(feature, below, float(limit)), gain, b / (b + g))
        return best

    def grow(self, rows: DataFrame) -> Rule:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS and (found := self.best_condition(rule, rows)):
            rule += (found[0],)
            if found[2] > 0.99:
                break
        return rule

    def prune(self, rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
        """The start of the rule that is most precise on the rows kept from growing."""
        starts = [rule[:i] for i in range(1, len(rule) + 1)]
        found = rows.where("part = 0").agg(*[
            F.coalesce(F.sum(F.when(covers(r), value)), F.lit(0))
            for r in starts for value in (F.col("bad"), 1 - F.col("bad"))]).first()
        precision = [(found[2 * i] + 1) / (found[2 * i] + found[2 * i + 1] + 2)
                     for i in range(len(starts))]
        best = max(range(len(starts)), key=lambda i: (precision[i], -i))
        return starts[best], precision[best]

    def learn(self) -> list[Rule]:
        rules: list[Rule] = []
        rows = self.rows
        while len(rules) < MAX_RULES and (rule := self.grow(rows)):
            rule, precision = self.prune(rule, rows)
            if precision < MIN_PRECISION:
                break
            rules.append(rule)
            rows = rows.where(~covers(rule))
        return rules


def with_features(statistics: DataFrame) -> DataFrame:
    return statistics.select("*", *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()])


def learn_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                quality_col: str = "quality") -> list[Rule]:
    """Rules for low quality, in order, from texts labelled 0 (low) or 1.

    A third of the labelled texts, by a hash of the id, is kept for pruning. Rows without id or
    label are left out; a text with differing labels counts once for each. No labels, no rules.
    """
    marks = labels.select(labels[id_col].cast("bigint").alias("doc_id"),
                          (1 - labels[quality_col].cast("int")).alias("bad")).dropna().distinct()
    labelled = with_features(statistics).join(marks, "doc_id").where(~fails_base())
    parts = F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part")
    return Learner(stored(labelled.select("bad", parts, *FEATURES))).learn()


def verdict(rules: list[Rule]) -> Column:
    """True for texts to keep: the first rule that covers a text drops it."""
    out = None
    for rule in rules:
        out = F.when(covers(rule), False) if out is None else out.when(covers(rule), False)
    return F.lit(True) if out is None else out.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          quality_col: str = "quality") -> DataFrame:
    """Statistics of every input row with ``base_failed`` and ``kept``."""
    statistics = stored(text_statistics(docs, id_col, text_col))
    rules = learn_rules(statistics, labels, id_col, quality_col)
    return (with_features(statistics)
            .select(*statistics.columns, fails_base().alias("base_failed"),
                    (~fails_base() & verdict(rules)).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document, learned from the labelled ones."""
    judged = judge(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return judged.drop("n_capitals", "n_distinct_words")
