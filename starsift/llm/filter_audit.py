"""Audit how document filters overlap and what each one removes at every step of every possible filter order.

Each text is scanned once to compute a bitmask of the filters it fails. Documents with the same part and mask
behave identically under every order, so they are aggregated into counts (*cells*): at most 2^k per part for k
filters. A recursive CTE then extends each filter prefix with every unused filter. It tracks the bits applied so
far and joins the part's cells, and each recursion level emits the metrics for that step. Orders with a common
prefix share those steps, so five filters need only 325 prefixes to cover their 600 steps.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import text_or_empty
from starsift.sources.scratch import materialize, scratch_scope

# Maps each filter's letter to its failure condition, a SQL predicate over `text` and `words`.
RULES = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
# Letter of the deduplication filter, which a document fails if another with a smaller id has the same text.
DEDUP_FILTER_LETTER = "E"
# Eight filters already have 40,320 permutations.
MAX_FILTERS = 8
METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# `LIMIT ALL` disables Spark's row limit for recursive CTEs, which a few thousand parts would reach.
_PREFIX_STEPS_SQL = """
WITH RECURSIVE steps (part, prefix, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
    SELECT part, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {parts}
    UNION ALL
    SELECT part, prefix || letter, applied | bit,
           aggregate(alive, 0L, (n, cell) -> n + if(cell.mask & bit = 0, cell.n_docs, 0)),
           aggregate(alive, 0L, (n, cell) -> n + if(cell.mask & bit > 0, cell.n_docs, 0)),
           aggregate(cells, 0L, (n, cell) -> n + if(cell.mask & bit > 0 AND cell.mask & applied > 0, cell.n_docs, 0)),
           aggregate(cells, 0L, (n, cell) -> n + if(cell.mask = bit, cell.n_docs, 0)),
           aggregate(alive, 0L, (n, cell) -> n + if(cell.mask & bit > 0, cell.n_good, 0)),
           aggregate(alive, 0L, (n, cell) -> n + if(cell.mask & bit > 0, cell.n_toxic, 0))
    FROM (
        SELECT part, prefix, applied, cells, filter(cells, cell -> cell.mask & applied = 0) AS alive,
               inline(filter(filters, next -> next.bit & applied = 0))
        FROM steps JOIN {parts} USING (part)
    )
)
SELECT * FROM steps LIMIT ALL
"""


def compute_failure_masks(
    docs: DataFrame, rules: Mapping[str, str] = RULES, part_col: str = "source"
) -> DataFrame:
    """Return (doc_id, part, mask) per row. Bit n is set if it fails rule n, and one extra bit flags duplicates.

    Texts are compared by SHA-256 across the whole table. The minimum id per digest is aggregated map-side and
    joined back on (digest, id), so a heavily duplicated text does not skew any single task.
    """
    part_expr = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    texts = docs.select("doc_id", part_expr, text_or_empty())
    rule_mask = sum(
        (
            F.when(F.expr(rule), 1 << bit).otherwise(0)
            for bit, rule in enumerate(rules.values())
        ),
        F.lit(0),
    )
    # A struct key makes the join null-safe: null fields compare equal, whereas bare nulls do not.
    join_key = F.struct(F.unhex(F.sha2("text", 256)).alias("digest"), "doc_id")
    flagged = materialize(
        texts.withColumn(
            "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        ).select(join_key.alias("origin"), "part", rule_mask.alias("mask"))
    )
    min_ids = flagged.groupBy("origin.digest").agg(
        F.min("origin.doc_id").alias("doc_id")
    )
    canonical_docs = min_ids.select(
        F.struct("digest", "doc_id").alias("origin"), F.lit(0).alias("copy_bit")
    )
    mask = F.col("mask") + F.coalesce("copy_bit", F.lit(1 << len(rules)))
    return flagged.join(canonical_docs, "origin", "left").select(
        "origin.doc_id", "part", mask.alias("mask")
    )


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `compute_failure_masks` output with `labels` and aggregate to (part, mask, n_docs, n_good, n_toxic)."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return (
        masks.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if("good").alias("n_good"),
            F.count_if("toxic").alias("n_toxic"),
        )
    )


def compute_prefix_metrics(cells: DataFrame, letters: str) -> DataFrame:
    """Return (part, prefix, `METRICS`) for the last step of each filter prefix. Mask bit n is filter `letters[n]`."""
    filters = [
        F.struct(F.lit(letter).alias("letter"), F.lit(1 << n).alias("bit"))
        for n, letter in enumerate(letters)
    ]
    by_part = cells.groupBy("part").agg(
        F.collect_list(F.struct("mask", "n_docs", "n_good", "n_toxic")).alias("cells")
    )
    steps = cells.sparkSession.sql(
        _PREFIX_STEPS_SQL,
        parts=materialize(by_part).withColumn("filters", F.array(*filters)),
    )
    return steps.filter("prefix <> ''").drop("applied")


def _expand_to_orders(steps: DataFrame, n_filters: int) -> DataFrame:
    """Expand each full order to one row per step, and add that filter's total removals across all orders."""
    orders = steps.filter(F.length("prefix") == n_filters).select(
        "part",
        F.col("prefix").alias("filter_order"),
        F.explode(F.sequence(F.lit(1), F.lit(n_filters))).alias("step"),
    )
    filter_window = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    return (
        orders.withColumn("prefix", F.left("filter_order", "step"))
        .join(steps, ["part", "prefix"])
        .select(
            "part",
            "filter_order",
            "step",
            *METRICS,
            F.sum("removed").over(filter_window).alias("shapley"),
        )
    )


def _filter_letters(rules: Mapping[str, str], copy_letter: str) -> str:
    """Validate the filter letters and return them in bit order."""
    letters = [*rules, copy_letter]
    if (
        len(letters) > MAX_FILTERS
        or copy_letter in rules
        or any(len(letter) != 1 for letter in letters)
    ):
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )
    return "".join(letters)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] = RULES,
    copy_letter: str = DEDUP_FILTER_LETTER,
    part_col: str = "source",
) -> DataFrame:
    """Return these document counts for every `part`, `filter_order` and `step`, including zero counts:

    - `kept` remain after the step and `removed` are dropped by it. Of those removed, `good_lost` have quality 1 in
      `labels` (doc_id, quality, toxic) and `toxic_lost` have toxic 1.
    - `redundant` fail the step's filter but were already removed, and `unique_fails` fail only that filter.
    - `shapley` is the filter's total removals across all orders, i.e. its Shapley value times the number of orders.

    A null text or part is treated as an empty string, and texts are never truncated. A rule that evaluates to null
    counts as a pass. Duplicate rows are each counted, and rows sharing an id are not deduplicated against each other.
    A null id sorts last and has no label. A document with multiple labels is good or toxic if any label says so.
    Other columns are ignored, and empty input gives empty output.
    """
    letters = _filter_letters(rules, copy_letter)
    with scratch_scope() as persist:
        steps = persist(
            compute_prefix_metrics(
                count_by_mask(compute_failure_masks(docs, rules, part_col), labels),
                letters,
            )
        )
    return _expand_to_orders(steps, len(letters))


def rank_orders_by_cost(audit: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Rank the orders from `audit_filters` by cost, cheapest first, and return (part, filter_order, cost, rank).

    All orders keep the same documents, but a filter only incurs cost for those that reach it. `costs` gives each
    filter's cost per document in integer units, such as microseconds; missing filters cost 0. Ties are broken by
    `filter_order`, and empty input gives empty output.
    """
    letter = F.substr("filter_order", "step", F.lit(1))
    unit_cost = F.coalesce(
        *(F.when(letter == name, cost) for name, cost in costs.items()), F.lit(0)
    )
    totals = audit.groupBy("part", "filter_order").agg(
        F.sum((F.col("kept") + F.col("removed")) * unit_cost).alias("cost")
    )
    return totals.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("part").orderBy("cost", "filter_order")),
    )


def trace_documents(
    docs: DataFrame,
    order: str,
    rules: Mapping[str, str] = RULES,
    copy_letter: str = DEDUP_FILTER_LETTER,
    part_col: str = "source",
) -> DataFrame:
    """Return the row-level audit detail for one filter `order` as (doc_id, part, fails, removed_by, step).

    `fails` lists the letters of all filters the document fails, in that order. `removed_by` is the first of them and
    `step` is its position; both are null for kept documents. `order` may omit filters. Edge cases, extra columns and
    empty input are handled as in `audit_filters`.
    """
    letters = _filter_letters(rules, copy_letter)
    if not order or len(set(order) & set(letters)) < len(order):
        raise ValueError(
            f"an order holds some of the letters {letters}, each once, unlike {order!r}"
        )
    failed = (
        F.when(F.col("mask").bitwiseAND(1 << letters.index(letter)) > 0, letter)
        for letter in order
    )
    traced = compute_failure_masks(docs, rules, part_col).select(
        "doc_id", "part", F.concat_ws("", *failed).alias("fails")
    )
    first_failure = F.nullif(F.left("fails", F.lit(1)), F.lit(""))
    return traced.withColumns(
        {"removed_by": first_failure, "step": F.position(first_failure, F.lit(order))}
    )
