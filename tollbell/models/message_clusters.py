"""Clustering of log messages by the fault they describe.

Messages are first normalized to templates (the `wording` column) by removing case, ids, numbers and
duplicate lines. Templates with the same majority error-code family form a cluster. Codes that
differ only in their numbers belong to one family, which groups a fault spread over many rare codes.

Templates with no majority family are linked to each other, or to a template that has one, by three
rules. None of them ever merges two families.

* Co-occurrence: they are logged for the same player within seconds far more often than expected by
  chance. This needs no shared words, so it works across languages.
* Word similarity: their word sets differ by at most one word and share more than one.
* Headline match: one is a headline alone, the other is that headline with its most frequent trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import hour_start, seconds_between
from tollbell.functions.measures import sum_columns
from tollbell.functions.text import first_line, mask_numbers, normalize_message
from tollbell.operators.checkouts import SHARED_USER_IDS
from tollbell.operators.components import with_connected_component
from tollbell.sources.scratch import materialize, materialize_as_parquet

# Scripts written without spaces are tokenized per character.
_WORD_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|\p{L}+"

# Log entries up to this many seconds apart may describe the same payment.
_COOCCURRENCE_WINDOW = 5
# Co-occurrences needed to link two templates, on top of twice the count expected by chance.
_MIN_COOCCURRENCES = 3


def cluster_failure_messages(logs: DataFrame) -> DataFrame:
    """Return one row per message template with its assigned cluster.

    `cluster_id` is the cluster's lowest log id and `label` is its most frequent template.
    `own_code` is the error code on the majority of its entries; a large cluster without one is a
    fault that the error-code reports cannot show.
    """
    lines = F.transform(
        F.split(F.lower("message"), "\n"), lambda line: normalize_message(line)
    )
    template = F.array_join(F.array_remove(F.array_distinct(lines), ""), "\n")
    logs = materialize_as_parquet(
        logs.withColumn("wording", F.coalesce(template, F.lit(""))).drop("message")
    )
    code = F.nullif(F.upper(F.trim("error_code")), F.lit("")).alias("code")
    counts = materialize(
        logs.groupBy("wording", code).agg(
            F.count("*").alias("entries"),
            F.min("log_ts").alias("first_ts"),
            F.min("log_id").alias("example_log_id"),
        )
    )
    family = F.when(F.col("wording") != "", mask_numbers("code"))
    templates = materialize(
        _majority_vote(counts.withColumn("family", family), "wording", "family")
    )
    signatures = _word_signatures(templates).union(_headline_signatures(templates))
    signatures = materialize(signatures.union(_cooccurrence_signatures(logs)))
    members = materialize(
        counts.join(_assign_clusters(templates, signatures), "wording")
    )

    template_stats = members.groupBy("cluster", "wording").agg(
        *sum_columns("entries"),
        *[F.min(name).alias(name) for name in ("first_ts", "example_log_id")],
    )
    labels = template_stats.groupBy("cluster").agg(
        F.min("example_log_id").alias("cluster_id"),
        _most_frequent("wording")["wording"].alias("label"),
    )
    codes = _majority_vote(members, "cluster", "code").withColumnsRenamed(
        {"code": "own_code", "entries": "cluster_entries"}
    )
    return template_stats.join(labels.join(codes, "cluster"), "cluster").select(
        "cluster_id",
        "label",
        "own_code",
        "cluster_entries",
        "wording",
        "entries",
        "first_ts",
        "example_log_id",
    )


def _assign_clusters(templates: DataFrame, signatures: DataFrame) -> DataFrame:
    """Assign each template a `cluster`: a code family, or else its shared-signature component."""
    coded = templates.filter(F.col("family").isNotNull())
    uncoded = templates.filter(F.col("family").isNull()).select("wording")

    uncoded_signatures = uncoded.join(signatures, "wording")
    representatives = uncoded_signatures.groupBy("signature").agg(
        F.min("wording").alias("b")
    )
    edges = uncoded_signatures.join(representatives, "signature").select(
        F.col("wording").alias("a"), "b"
    )
    components = with_connected_component(uncoded, "wording", edges)

    signature_families = coded.join(signatures, "wording").groupBy("signature")
    signature_families = signature_families.agg(
        _most_frequent("family").alias("anchor")
    )
    component_families = (
        components.join(signatures, "wording")
        .join(signature_families, "signature")
        .groupBy("component")
        .agg(F.max("anchor")["family"].alias("family"))
    )
    assigned = components.join(component_families, "component", "left").unionByName(
        coded, allowMissingColumns=True
    )
    cluster = F.coalesce(
        F.concat(F.lit("code:"), "family"), F.concat(F.lit("text:"), "component")
    )
    return assigned.select("wording", cluster.alias("cluster"))


def _word_signatures(templates: DataFrame) -> DataFrame:
    """Hash each template's full word set and its leave-one-out subsets into signatures."""
    words = F.array_distinct(F.regexp_extract_all("wording", F.lit(_WORD_PATTERN), 0))
    hashed = templates.withColumn(
        "hashes", F.transform(words, lambda word: F.xxhash64(word))
    )
    zero = F.lit(0).cast("bigint")
    set_hash = F.aggregate(
        "hashes", zero, lambda acc, word_hash: acc.bitwiseXOR(word_hash)
    )
    n_omitted = (F.col("omitted") != zero).cast("int")
    return (
        hashed.withColumns({"whole": set_hash, "words": F.size("hashes")})
        .withColumn("omitted", F.explode(F.array_append("hashes", zero)))
        .filter(F.col("words") - n_omitted > n_omitted)
        .select(
            "wording", F.col("whole").bitwiseXOR(F.col("omitted")).alias("signature")
        )
    )


def _headline_signatures(templates: DataFrame) -> DataFrame:
    multiline = templates.filter(F.col("wording").contains("\n"))
    top_template = _most_frequent("wording")["wording"].alias("b")
    return _pair_signatures(
        multiline.groupBy(first_line("wording").alias("a")).agg(top_template)
    )


def _cooccurrence_signatures(logs: DataFrame) -> DataFrame:
    """Build signatures for template pairs that are adjacent in players' logs unusually often."""
    user_logs = logs.filter(
        ~F.col("user_id").isin(*SHARED_USER_IDS) & (F.col("wording") != "")
    )
    user_window = Window.partitionBy("user_id", "provider", hour_start("log_ts"))
    previous = F.lag(F.struct("log_ts", "wording")).over(
        user_window.orderBy("log_ts", "log_id")
    )
    cooccurrences = user_logs.withColumn("previous", previous).filter(
        seconds_between("previous.log_ts", "log_ts") <= _COOCCURRENCE_WINDOW
    )
    pair_cols = [F.col("wording").alias("a"), F.col("previous.wording").alias("b")]
    pair_counts = materialize(cooccurrences.groupBy(*pair_cols).count())
    symmetric_counts = (
        pair_counts.union(pair_counts.select("b", "a", "count"))
        .groupBy("a", "b")
        .agg(*sum_columns("count"))
    )
    marginal_a, marginal_b = (
        F.sum("count").over(Window.partitionBy(side)) for side in "ab"
    )
    expected_count = marginal_a / F.col("total") * marginal_b
    pair_stats = symmetric_counts.withColumn(
        "total", symmetric_counts.agg(F.sum("count")).scalar()
    )
    pair_stats = pair_stats.withColumn("chance", expected_count)
    return _pair_signatures(
        pair_stats.filter(F.col("count") >= 2 * F.col("chance") + _MIN_COOCCURRENCES)
    )


def _pair_signatures(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")), F.xxhash64("a", "b"))


def _majority_vote(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's total `entries` and the value held by more than half of them, if any."""
    votes = df.groupBy(group_col, value_col).agg(*sum_columns("entries"))
    totals = votes.groupBy(group_col).agg(
        *sum_columns("entries"), _most_frequent(value_col).alias("leader")
    )
    majority_value = F.when(
        2 * F.col("leader.entries") > F.col("entries"), F.col("leader")[value_col]
    )
    return totals.select(group_col, "entries", majority_value.alias(value_col))


def _most_frequent(value_col: str) -> Column:
    return F.max(F.struct("entries", value_col))
