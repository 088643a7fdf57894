"""Rule-based quality filtering at the document and host level.

Documents that fail a rule are counted per host. Each host's failure rate is shrunk towards the mean using a
beta prior fitted across hosts, so two bad pages do not get a small host rejected, while thousands do for a
large one. The host-level result is joined back, dropping all pages of a rejected host even if they pass the rules.
"""

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    codes,
    count_distinct,
    map_texts,
    to_byte_buffer,
    split_words,
    struct_array,
)
from starsift.llm.frames import with_struct_fields, with_group_columns
from starsift.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
# Must be a power of two, because windows are compared by repeatedly doubling their width.
WINDOW_WORDS = 8
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Maps each rule name to a SQL predicate that is true when a document fails the rule.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbol_heavy": "2 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "unbroken_words": "word_chars > 30 * n_words",
}
MAX_HOST_FAILURE_RATE = 0.5

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


def _repeated_word_mask(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    if len(words) <= WINDOW_WORDS:
        return np.zeros(len(words), bool)
    # Codes are specific to each text, so matching windows are in the same text and never cross a text boundary.
    windows = codes(text_indices << 32 | codes(words))
    width = 1
    while width < WINDOW_WORDS:
        windows = codes(windows[:-width] << 32 | windows[width:])
        width = 2 * width
    is_repeated = np.bincount(windows)[windows] > 1
    return reduce(
        or_,
        (
            np.pad(is_repeated, (shift, WINDOW_WORDS - 1 - shift))
            for shift in range(WINDOW_WORDS)
        ),
    )


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words, word_text_indices = split_words(texts)
    data, offsets = to_byte_buffer(texts)
    symbol_offsets = np.flatnonzero(reduce(or_, (data == symbol for symbol in SYMBOLS)))
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    return struct_array(
        n_words=sum_by_text(word_text_indices),
        word_chars=sum_by_text(word_text_indices, pc.utf8_length(words).to_numpy()),
        n_symbols=np.diff(np.searchsorted(symbol_offsets, offsets)),
        n_dup_lines=sum_by_text(line_text_indices)
        - count_distinct(
            lines.flatten().filter(has_word), line_text_indices, len(texts)
        ),
        n_repeat_words=sum_by_text(
            word_text_indices[_repeated_word_mask(words, word_text_indices)]
        ),
        n_lines=sum_by_text(line_text_indices),
    )


def text_metrics(text: Column | str) -> Column:
    """Return a struct of `METRICS` computed over the full text. All are 0 for a null or empty text.

    `word_chars` counts code points in words, and `n_symbols` counts occurrences of `SYMBOLS`. `n_lines` counts
    non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts words in
    windows of `WINDOW_WORDS` that occur at least twice, including the first occurrence.
    """
    return map_texts(
        _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS), text
    )


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.` or `m.`, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate (alpha, beta) for host failure rates from `n_rows` and `n_failed` by the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the prior. Sampling variance is
    subtracted; if no variance remains, hosts are treated as homogeneous and all get close to the mean rate.
    """
    rate = F.col("n_failed") / F.col("n_rows")
    mean, variance, mean_inverse_n = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_rows"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean_inverse_n * mean * (1 - mean)
    strength = (
        mean * (1 - mean) * (1 - mean_inverse_n) / excess_variance - 1
        if excess_variance > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def assess_hosts(
    rule_results: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Aggregate rows with `host` and `failed_rules` into (host, n_rows, n_failed, host_rate, host_rejected).

    `host_rate` is the posterior mean of the failure rate. Rows with a null host are unrelated to each other,
    so they are excluded from the prior, get a null rate and are never rejected.
    """
    counts = F.count("*").alias("n_rows"), F.count_if(F.size("failed_rules") > 0).alias(
        "n_failed"
    )
    hosts = materialize(rule_results.groupBy("host").agg(*counts))
    has_host = F.col("host").isNotNull()
    alpha, beta = fit_beta_prior(hosts.filter(has_host))
    rate = F.when(
        has_host,
        F.round((F.col("n_failed") + alpha) / (F.col("n_rows") + alpha + beta), 9),
    )
    return hosts.withColumns(
        {"host_rate": rate, "host_rejected": has_host & (rate > max_failure_rate)}
    )


def _with_failed_rules(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "failed_rules": F.array_compact(
                F.array(*(F.when(F.expr(rule), name) for name, rule in RULES.items()))
            ),
            "base_failed": reduce(or_, map(F.expr, BASE_RULES.values())),
        }
    )


def _select_with_metrics(
    docs: DataFrame, host: Column | str, *passthrough_cols: Column | str
) -> DataFrame:
    """Select `passthrough_cols`, `host` and the `text_metrics` fields for each row."""
    host = F.col(host) if isinstance(host, str) else host
    return with_struct_fields(
        docs.select(*passthrough_cols, host.alias("host"), "text"), text_metrics("text")
    ).drop("text")


def assess_quality(
    docs: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return doc_id, host, the `text_metrics`, failed_rules, base_failed, host_rate, host_rejected and kept per row.

    A document is `kept` if it passes all `RULES` and its host's smoothed failure rate is less than or equal to
    `max_failure_rate`. For web pages, pass `host=extract_host("url")`.

    Null or empty texts fail as too short, and long texts are not truncated. Rows with a null host are evaluated
    on the rules alone. Duplicate rows and rows with a null id are each counted and returned. Empty input gives
    an empty result, and other columns are ignored. Texts are scanned once and never shuffled.
    """
    rule_results = _with_failed_rules(
        materialize(_select_with_metrics(docs, host, "doc_id"))
    )
    assessed = with_group_columns(
        rule_results,
        assess_hosts(rule_results, max_failure_rate).drop("n_failed"),
        "host",
    )
    return assessed.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def drop_low_quality(
    docs: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return the rows that `assess_quality` keeps, preserving all columns regardless of name. No id is required.

    Texts are scanned twice: once to assess hosts and once to filter. Only rejected hosts are joined back, so
    texts are not shuffled unless that list is too large to broadcast, in which case skewed hosts are split.
    """
    host_stats = assess_hosts(
        _with_failed_rules(_select_with_metrics(docs, host)), max_failure_rate
    )
    rejected_hosts = materialize(host_stats.filter("host_rejected").select("host"))
    passing_docs = _with_failed_rules(
        _select_with_metrics(docs, host, F.struct("*").alias("row"))
    ).filter(F.size("failed_rules") == 0)
    return passing_docs.join(rejected_hosts, "host", "left_anti").select("row.*")
