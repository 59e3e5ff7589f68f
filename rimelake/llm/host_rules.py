"""Quality rules that judge whole hosts by how often their documents fail, in built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
)

from rimelake.functions.columns import named
from rimelake.llm.columns import WORD_PATTERN, extract_host, text_or_empty
from rimelake.operators.joins import lookup_join
from rimelake.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "rule_failed",
    "host",
    "host_rate",
    "host_kept",
)
# How many documents the prior may count for. Hosts that look all alike would make it infinite.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """The limits beyond which a document, or a host's estimated share of such documents, fails."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    max_mean_word_length: float = 20.0
    max_host_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame,
    address: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """One row per document: its columns but ``text``, its measures, and the verdicts.

    Words are split at ASCII white space. The measures are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in a five-word window that occurs more than once). The verdicts are

    * ``base_failed``: too few words, or too many of them repeated;
    * ``rule_failed``: that, or too many symbols or duplicate lines, or overlong words;
    * ``host``, taken from the URL or name in the ``address`` column;
    * ``host_rate`` and ``host_kept``, as ``judge_hosts`` gives them;
    * ``kept``: the document passes the base rules and its host is kept.

    A null or empty text has no words, so it fails. Texts of any length are measured whole. Rows
    without an address share the empty host. Repeated rows each count, a value exactly on a limit
    passes, and no documents give no rows. Input columns named like the new ones are replaced. The
    texts are read once and never shuffled.
    """
    words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * words
    base_failed = (words < rules.min_words) | too_repetitive
    rule_failed = (
        base_failed
        | (col("n_symbols") > rules.max_symbols_per_word * words)
        | (col("n_dup_lines") > rules.max_duplicate_line_share * col("n_lines"))
        | (col("word_chars") > rules.max_mean_word_length * words)
    )
    own = [
        name
        for name in docs.columns
        if name.lower() not in ("text", *METRIC_COLUMNS, *VERDICT_COLUMNS)
    ]
    rows = docs.select(
        struct(*map(named, own)).alias("own"),
        extract_host(named(address)).alias("host"),
        text_or_empty().alias("text"),
    )
    rows = _with_quality_metrics(rows).withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )
    rows = materialize(rows, "measures")
    hosts = evaluate_hosts(rows, rules.max_host_rate).select(
        "host", "host_rate", "host_kept"
    )
    kept = col("host_kept") & ~col("base_failed")
    judged = lookup_join(rows, hosts, ["host"]).withColumn("kept", kept)
    return judged.select("own.*", *METRIC_COLUMNS, *VERDICT_COLUMNS)


def evaluate_hosts(
    rows: DataFrame, max_rate: float = QualityThresholds.max_host_rate
) -> DataFrame:
    """From rows with ``host`` and ``rule_failed``, each host's counts, rate and verdict.

    ``host_rate`` is the posterior mean of its failure rate under a beta prior fitted to all hosts.
    A host with few documents is drawn to the common rate, so one bad page doesn't condemn it.
    """
    counts = [count("*").alias("documents"), count_if("rule_failed").alias("failures")]
    hosts = materialize(rows.groupBy("host").agg(*counts), "hosts")
    mean, strength = _fit_beta_prior(hosts)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    return hosts.withColumns({"host_rate": rate, "host_kept": rate <= max_rate})


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The prior's mean and its alpha plus beta, by the method of moments.

    Every host counts alike, so that one huge host doesn't set the prior. The variance of their
    rates is ``mean (1 - mean) (noise + (1 - noise) / (strength + 1))``, where ``noise`` is the
    average of one over their sizes.
    """
    rate = col("failures") / col("documents")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("documents"))).first()
    # Rounding keeps the order in which tasks finish out of the result.
    mean, variance, noise = (round(moment or 0.0, 9) for moment in moments)
    if (
        not 0 < mean < 1
        or (spread := variance / (mean * (1 - mean)) - noise) <= 0
        or noise == 1
    ):
        return mean, MAX_STRENGTH
    return mean, min(max((1 - noise) / spread - 1, MIN_STRENGTH), MAX_STRENGTH)


def _with_quality_metrics(rows: DataFrame) -> DataFrame:
    """Each array is made in a projection of its own, so that the loops over it don't rebuild it."""
    rows = rows.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        }
    ).withColumns(
        {
            "n_words": size("words"),
            "word_chars": length(concat_ws("", "words")),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
        }
    )
    counts = [col(name).cast("long") for name in (*METRIC_COLUMNS, "n_lines")]
    return _with_repeat_words(rows).select("own", "host", *counts)


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Sorting numbers that pack a window's hash and start finds the few windows worth comparing."""

    def window(start: Column) -> list[Column]:
        return [get("words", start + place) for place in range(REPEAT_NGRAM_SIZE)]

    def packed(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*window(start)).cast("long"), 32).bitwiseOR(start)

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def repeated(ordered: str, key) -> Column:
        return F.filter(
            ordered,
            lambda entry, at: (key(entry) == key(get(ordered, at - 1)))
            | (key(entry) == key(get(ordered, at + 1))),
        )

    openers = F.slice(
        "words", 1, greatest(col("n_words") - REPEAT_NGRAM_SIZE + 1, lit(0))
    )
    suspects = repeated("hashed", lambda number: shiftright(number, 32))
    covered = transform(
        "starts",
        lambda start, at: least(get("starts", at + 1) - start, lit(REPEAT_NGRAM_SIZE)),
    )
    return (
        rows.withColumn("hashed", sort_array(transform(openers, packed)))
        .withColumn("spelled", sort_array(transform(suspects, spelled)))
        .withColumn(
            "starts", sort_array(repeated("spelled", lambda w: w["words"])["start"])
        )
        .withColumn(
            "n_repeat_words", aggregate(covered, lit(0), lambda total, n: total + n)
        )
    )
