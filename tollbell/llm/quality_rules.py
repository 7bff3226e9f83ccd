"""Rule-based quality filtering as a short-circuit cascade, using only Spark expressions.

Each rule's cost and rejection rate are profiled on a sample. The rules are then chained in a single
CASE expression, ordered by rejections per unit of cost, so evaluation stops at the first rule that
rejects a document. The rules follow Rae et al., "Scaling Language Models" (2021), appendix A, with
thresholds loose enough for short texts and for languages other than English.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.llm.corpus import (
    WORD_PATTERN,
    count_matches,
    evaluate_once,
    text_or_empty,
)
from tollbell.session import scoped_settings

WINDOW_WORDS = 5

# A rule takes `text` and every measure, keyed by name, and returns true to reject the document.
Rule = Callable[[Mapping[str, Column]], Column]


def _count_characters(text: Column, character_class: str) -> Column:
    stripped = F.regexp_replace(text, f"{character_class}+", "")
    return (F.length(text) - F.length(stripped)).cast("long")


def _matching_lines(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(pattern))


def _count_duplicates(values: Column) -> Column:
    return evaluate_once(
        values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    ).cast("long")


def _map_windows(words: Column, func: Callable[[Column, Column], Column]) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    return F.transform(
        starts, lambda start: func(F.slice(words, start, WINDOW_WORDS), start)
    )


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows in text order. `windows` must be sorted."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            F.lit(WINDOW_WORDS), start - F.get(starts, index - 1)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    A cheap check for distinct hashes rules out most texts. Only the rest need their windows sorted.
    """
    hashes = _map_windows(words, lambda window, _: F.xxhash64(window))
    windows = _map_windows(
        words,
        lambda window, start: F.struct(
            F.concat_ws(" ", window).alias("words"), start.alias("start")
        ),
    )
    covered = evaluate_once(
        evaluate_once(F.sort_array(windows), _duplicate_window_starts),
        _count_covered_words,
    )
    has_no_repeats = (F.size(words) <= WINDOW_WORDS) | (_count_duplicates(hashes) == 0)
    return F.when(has_no_repeats, 0).otherwise(covered).cast("long")


# Lines are split on "\n" and counted only if they contain a word. Characters are code points.
MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: count_matches(text, WORD_PATTERN),
    "word_chars": lambda text: _count_characters(text, WORD_PATTERN.removesuffix("+")),
    "n_symbols": lambda text: _count_characters(text, "[#*$%&|<>]"),
    "n_letters": lambda text: _count_characters(text, r"[\p{L}\p{M}]"),
    "n_capitals": lambda text: _count_characters(text, r"\p{Lu}"),
    "n_lines": lambda text: F.size(_matching_lines(text)).cast("long"),
    "n_dup_lines": lambda text: _count_duplicates(_matching_lines(text)),
    "n_teaser_lines": lambda text: F.size(
        _matching_lines(text, r"(\.\.\.|…)\s*$")
    ).cast("long"),
    "n_repeat_words": lambda text: evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _count_repeated_words
    ),
}

BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
}

RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "symbols": lambda m: 4 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "teaser_lines": lambda m: 2 * m["n_teaser_lines"]
    > F.greatest(m["n_lines"], F.lit(4)),
    "overlong_words": lambda m: m["word_chars"] > 20 * m["n_words"],
    "few_letters": lambda m: 2 * m["n_letters"] < m["word_chars"],
    "shouting": lambda m: 10 * m["n_capitals"] > 7 * m["n_letters"],
}


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its statistics over the sampled documents that reached it."""

    rule: str
    reached: int
    rejected: int
    nanoseconds: int

    @property
    def rejections_per_second(self) -> float:
        """The metric used to order the rules."""
        return 1e9 * self.rejected / max(self.nanoseconds, 1)


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the measures listed in `report` to each document.

    `rejected_by` is the first rule in the cascade that rejects the document. Rule order depends on
    timings, so it can vary between runs when several rules reject; `kept` is deterministic.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are
    preserved. Null text is treated as empty, a rule that evaluates to null does not reject, and
    empty input returns no rows. Other columns pass through, unless an added column has the same
    name and replaces them.
    """
    measures = _measure_columns(report)
    rule_order = [step.rule for step in plan_cascade(docs, rules, report, sample_rows)]
    rejected_by = F.when(F.lit(False), F.lit(""))
    for name in rule_order:
        rejected_by = rejected_by.when(rules[name](measures), name)
    evaluated = _with_measures(docs, report).withColumn("rejected_by", rejected_by)
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> list[CascadeStep]:
    """Return the rules in execution order, profiled on about `sample_rows` random documents.

    Each step greedily selects the rule with the most rejections per second on the remaining
    documents, so documents rejected by an earlier rule are not counted again. Reported measures are
    computed for every document anyway, so they do not count toward a rule's cost.
    """
    names = list(rules)
    profile = remaining = (
        _profile_rules(docs, rules, report, sample_rows) if rules else []
    )

    def build_step(name: str, profile_rows: list) -> CascadeStep:
        i = names.index(name)
        rejected = sum(row.documents for row in profile_rows if row.verdicts[i])
        reached = sum(row.documents for row in profile_rows)
        return CascadeStep(
            name, reached, rejected, sum(row.nanoseconds[i] for row in profile_rows)
        )

    pending = sorted(names, key=lambda name: build_step(name, profile).nanoseconds)
    cascade = []
    while pending:
        best = max(
            (build_step(name, remaining) for name in pending),
            key=lambda s: s.rejections_per_second,
        )
        cascade.append(best)
        pending.remove(best.rule)
        remaining = [
            row for row in remaining if not row.verdicts[names.index(best.rule)]
        ]
    return cascade


def _profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule], report: Sequence[str], sample_rows: int
) -> list:
    """Return the sampled document count and per-rule time for each combination of rule results."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = _with_measures(docs.select("text").sample(fraction, seed=0), report)

    # Array elements are evaluated in order, so each rule runs between two timestamps.
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    measures = _measure_columns(report)
    trace_exprs = [clock]
    for rule in rules.values():
        trace_exprs += [rule(measures).cast("long"), clock]
    trace = F.col("trace")
    result_indices = range(1, len(trace_exprs), 2)
    durations = F.array(*(F.sum(trace[i + 1] - trace[i - 1]) for i in result_indices))
    profile = (
        sample.select(F.array(*trace_exprs).alias("trace"))
        .groupBy(F.array(*(trace[i] for i in result_indices)).alias("verdicts"))
        .agg(F.count("*").alias("documents"), durations.alias("nanoseconds"))
    )
    # Subexpression elimination would compute a measure shared by two rules before timing starts.
    profiling_conf = {"spark.sql.subexpressionElimination.enabled": "false"}
    with scoped_settings(docs.sparkSession, profiling_conf):
        return profile.collect()


def _with_measures(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    return docs.withColumns({name: MEASURES[name](text_or_empty()) for name in report})


def _measure_columns(report: Sequence[str]) -> dict[str, Column]:
    """Map reported measures to their columns and the rest to lazily evaluated expressions."""
    text = text_or_empty()
    return {"text": text} | {
        name: F.col(name) if name in report else measure(text)
        for name, measure in MEASURES.items()
    }
