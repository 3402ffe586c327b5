"""Quality rules: fixed bounds on text statistics, then a decision list learned from labelled documents.

Sequential covering learns the list. Each rule is a conjunction of thresholds
that marks bad texts: it is grown condition by condition on two thirds of the
labelled rows, pruned on the others, and the rows it covers are set aside before
the next rule. Only counts by statistic and threshold come back to the driver, so
any number of labelled rows can be used. The list is one Spark expression; no
step leaves the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woonwaarde.sources.tables import new_run_dir

#: Thresholds tried for each statistic.
N_CUTS = 24
#: Statistics the rules may use, as shares that don't depend on a text's length.
RATIOS = {
    "symbols_per_word": "n_symbols / n_words",
    "word_length": "word_chars / n_words",
    "dup_lines_per_line": "n_dup_lines / n_lines",
    "repeat_words_share": "n_repeat_words / n_words",
    "capitals_share": "n_capitals / word_chars",
    "marks_per_word": "n_marks / n_words",
}

_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Condition:
    """`statistic` above (or, if not `above`, at most) `cut`."""

    statistic: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.cut if self.above else value <= self.cut


@dataclass(frozen=True)
class Rule:
    """All conditions hold."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, (c.column() for c in self.conditions))

    def __str__(self) -> str:
        return " and ".join(f"{c.statistic} {'>' if c.above else '<='} {c.cut:g}" for c in self.conditions)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the statistics of each `text` that rules are made of; every other column is kept, unless it has a statistic's name.

    Words are runs of characters other than blank, tab and line ends. A null or
    empty text has no words; its counts are 0 and its ratios null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    names = ["_words", "_windows", "_repeats", "_lines", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", *RATIOS]
    rows = documents.drop(*names)
    rows = rows.withColumn("_words", F.array_remove(F.split(text, _SPACE), ""))
    rows = rows.withColumn("_lines", F.expr(f"filter(split(coalesce(text, ''), '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"))
    # Each 3-word window's hash with its position; sorted, equal windows are neighbours.
    rows = rows.withColumn("_windows", F.expr(
        "if(size(_words) < 3, array(), sort_array(transform(sequence(0, greatest(size(_words) - 3, 0)), i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as i))))"))
    rows = rows.withColumn("_repeats", F.expr(
        "sort_array(transform(filter(_windows, (w, k) -> w.h = get(_windows, k - 1).h or w.h = get(_windows, k + 1).h), w -> w.i))"))
    counted = rows.select(
        *documents.drop(*names).columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)").alias("n_dup_lines"),
        # A window adds the words that the repeated window before it doesn't hold.
        F.expr("aggregate(_repeats, struct(0L as n, -3 as last), (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n)").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace(text, r"[^!?.,;:]+", "")).cast("long").alias("n_marks"),
    )
    return counted.withColumns({name: F.expr(f"cast(try_divide({ratio.split(' / ')[0]}, {ratio.split(' / ')[1]}) as double)") for name, ratio in RATIOS.items()})


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """Bad and good rows by statistic and number of cuts below its value."""
    bins = [F.struct(F.lit(name).alias("name"), reduce(lambda a, b: a + b, ((F.col(name) > cut).cast("int") for cut in values)).alias("bin")) for name, values in cuts.items()]
    found = rows.select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.name", "b.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    return {(r["name"], r["bin"]): (r["bad"], r["n"] - r["bad"]) for r in found.collect()}


def _best_condition(counts: dict[tuple[str, int], tuple[int, int]], cuts: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition with the most information gained per bad row covered (FOIL), and the bad and good rows it leaves."""
    best, found = 1e-9, None
    for name, values in cuts.items():
        bins = [counts.get((name, k), (0, 0)) for k in range(len(values) + 1)]
        bad, good = (sum(b[i] for b in bins) for i in (0, 1))
        if not bad:
            continue
        for k, cut in enumerate(values):
            for above, side in ((True, bins[k + 1 :]), (False, bins[: k + 1])):
                b, g = (sum(x[i] for x in side) for i in (0, 1))
                gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0
                if gain > best:
                    best, found = gain, (Condition(name, above, cut), b, g)
    return found


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_conditions: int = 4, precision: float = 0.9, min_covered: int = 5) -> list[Rule]:
    """Learn rules that mark bad texts from rows of `text_statistics` with a `quality` of 1 (good) or 0 (bad).

    Covering stops after `max_rules`, or when the next rule marks fewer than
    `min_covered` bad rows of its own or has a precision under `precision` on the
    rows kept for pruning. Rows without a label or words are ignored; without bad
    rows there are no rules. Equal gains go to the earlier statistic and lower cut.
    """
    rows = labelled.where("quality is not null and n_words > 0").select(F.when(F.col("quality") == 0, 1).otherwise(0).alias("bad"), F.expr("pmod(xxhash64(doc_id), 3) = 0").alias("prune"), *RATIOS)
    shares = [k / (N_CUTS + 1) for k in range(1, N_CUTS + 1)]
    # Cuts follow the values of bad and of good rows, so that a rare kind of bad text gets cuts too.
    quantiles = rows.groupBy("bad").agg(*(F.percentile_approx(name, shares, 1000).alias(name) for name in RATIOS)).collect()
    cuts = {name: sorted({float(f"{x:.4g}") for row in quantiles for x in row[name] or []}) for name in RATIOS}
    cuts = {name: values for name, values in cuts.items() if values}
    rules: list[Rule] = []
    while len(rules) < max_rules and cuts:
        grown: list[Condition] = []
        covered = rows.where("not prune")
        while len(grown) < max_conditions and (found := _best_condition(_counts(covered, cuts), cuts)):
            condition, bad, good = found
            grown.append(condition)
            covered = covered.where(condition.column())
            if not good:
                break
        if not grown:
            break
        # Each shorter form of the rule is judged on rows that it wasn't grown on.
        forms = [Rule(tuple(grown[:k])) for k in range(1, len(grown) + 1)]
        tally = rows.where("prune").agg(*(F.count_if(form.column() & (F.col("bad") == bad)).alias(f"f{k}_{bad}") for k, form in enumerate(forms) for bad in (0, 1))).first()
        worth = [(tally[f"f{k}_1"] - tally[f"f{k}_0"]) / max(1, tally[f"f{k}_1"] + tally[f"f{k}_0"]) for k in range(len(forms))]
        k = worth.index(max(worth))
        if tally[f"f{k}_1"] < min_covered or tally[f"f{k}_1"] < precision * (tally[f"f{k}_1"] + tally[f"f{k}_0"]):
            break
        rules.append(forms[k])
        rows = rows.where(~forms[k].column())
    return rules


def kept(rules: list[Rule]) -> Column:
    """False where the fixed bounds fail or a rule marks the text, tried in order."""
    verdict = F.when(base_failed(), False)
    for rule in rules:
        verdict = verdict.when(rule.column(), False)
    return verdict.otherwise(True)


def judge(documents: DataFrame, labels: DataFrame, carry: bool = False) -> DataFrame:
    """Statistics, `base_failed` and `kept` for every row of `documents`, with rules learned from `labels`.

    `labels` has `doc_id` and `quality`. The statistics are written to the shared
    folder, joined with the labels and then judged. With `carry` the column `document` holds the whole row, so that it can
    be filtered without a join; statistics are then worked out again beside the rows, so no text is stored.
    """
    path = new_run_dir(documents.sparkSession, "text-statistics")
    text_statistics(documents.select("doc_id", "text")).drop("text").write.parquet(path)
    statistics = documents.sparkSession.read.parquet(path)
    verdict = kept(learn_rules(_labelled(statistics, labels)))
    if carry:
        whole = F.struct(*(documents[c] for c in documents.columns)).alias("document")
        statistics = text_statistics(documents.select("doc_id", "text", whole)).drop("text").withColumn("_row", F.monotonically_increasing_id())
        # A row number can't be moved, so a filter on the verdict stays behind the statistics instead of repeating them.
        verdict = verdict & (F.col("_row") >= 0)
    return statistics.withColumns({"base_failed": base_failed(), "kept": verdict}).drop("_row")


def _labelled(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    rows = statistics.where(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id")
    path = new_run_dir(statistics.sparkSession, "labelled-statistics")
    rows.select("doc_id", "quality", "n_words", *RATIOS).write.parquet(path)
    return statistics.sparkSession.read.parquet(path)
