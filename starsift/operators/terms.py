"""Count the terms in cleaned text and look them up in a table of any size.

A review has dozens of terms. Exploding them, joining with the vocabulary and regrouping by review would
shuffle many times the input size and skew on common words. Instead, each task extracts terms locally,
and only the distinct terms in each block of texts are shuffled.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from starsift.functions.text import WORDS_AND_PAIRS, extract_terms
from starsift.kernels.terms import (
    TermOccurrences,
    count_terms,
    find_terms,
    coalesce_batches,
)
from starsift.operators.distribute import Blocks

# Maximum size of a term table to broadcast.
MAX_BROADCAST_BYTES = 32 << 20
# Bytes of text that a task processes at a time.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes `clean_text` into terms using the given stop words and n-gram range."""

    stop_words: Collection[str]
    ngram_range: tuple[int, int] = WORDS_AND_PAIRS

    def terms(self) -> Column:
        """Return an array column of each row's terms, including duplicates."""
        return extract_terms(F.col("clean_text"), self.stop_words, self.ngram_range)

    def finder(self) -> Callable[[pa.Array], TermOccurrences]:
        """Return a serializable function that extracts the same terms as `terms` from a batch of texts."""
        return partial(
            find_terms, stop_words=sorted(self.stop_words), ngram_range=self.ngram_range
        )

    def partial_counts(self, docs: DataFrame, once_per_text: bool) -> DataFrame:
        """Return (term, n) counts for each block of texts. Sum `n` by term to get the total counts."""
        tokenize, block_bytes = self.finder(), BLOCK_BYTES

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in coalesce_batches(
                (batch["clean_text"] for batch in batches), block_bytes
            ):
                yield count_terms(tokenize(texts), once_per_text)

        return docs.select("clean_text").mapInArrow(count, "term string, n bigint")

    def document_frequencies(self, docs: DataFrame) -> DataFrame:
        """Return (term, df), where `df` is the number of documents containing the term."""
        return (
            self.partial_counts(docs, once_per_text=True)
            .groupBy("term")
            .agg(F.sum("n").alias("df"))
        )


@dataclass(frozen=True, eq=False)
class TermLookup:
    """Looks up the terms of each text in a `table` with one row of numeric values per `term`."""

    table: DataFrame
    analyzer: Analyzer

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """The table as a broadcast variable, or None if it exceeds `MAX_BROADCAST_BYTES`."""
        row_text = F.concat_ws(
            "", *(name for name, dtype in self.table.dtypes if dtype == "string")
        )
        size_bytes = (
            self.table.agg(
                F.sum(F.octet_length(row_text) + 8 * len(self.table.columns))
            ).first()[0]
            or 0
        )
        if size_bytes > MAX_BROADCAST_BYTES:
            return None
        return self.table.sparkSession.sparkContext.broadcast(
            self.table.toArrow().sort_by(self.table.columns[0])
        )

    def add_column(
        self,
        docs: DataFrame,
        name: str,
        data_type: DataType,
        compute: Callable[[TermOccurrences, pa.Table], pa.Array],
    ) -> DataFrame:
        """Add a column by calling `compute` on the terms of each batch of texts and their lookup rows.

        Lookup rows are sorted by the table's first column. A table within the size limit is broadcast to avoid
        a shuffle. Otherwise, each block of texts receives only the rows it needs.
        """
        if self.broadcast is None:
            return self._add_by_blocks(docs, StructField(name, data_type), compute)
        tokenize = self.analyzer.finder()
        broadcast_table = self.broadcast

        @F.arrow_udf(data_type)
        def look_up_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in coalesce_batches(batches, broadcast_table.value.nbytes // 8):
                yield compute(tokenize(texts), broadcast_table.value)

        return docs.withColumn(name, look_up_terms("clean_text"))

    def _add_by_blocks(
        self,
        docs: DataFrame,
        field: StructField,
        compute: Callable[[TermOccurrences, pa.Table], pa.Array],
    ) -> DataFrame:
        schema = StructType([*docs.schema, field]).toNullable()
        tokenize = self.analyzer.finder()
        sort_col = self.table.columns[0]
        arrow_schema = to_arrow_schema(schema)

        def list_terms(block: pa.Table) -> pa.Table:
            terms = tokenize(block["clean_text"].combine_chunks()).distinct
            return pa.table(
                {"_block": pa.repeat(block["_block"][0], len(terms)), "term": terms}
            )

        def look_up_terms(block: pa.Table, entries: pa.Table) -> pa.Table:
            values = compute(
                tokenize(block["clean_text"].combine_chunks()),
                entries.drop_columns("_block").sort_by(sort_col),
            )
            return (
                block.drop_columns("_block")
                .append_column(field.name, values)
                .cast(arrow_schema)
            )

        size_bytes = (
            docs.agg(
                F.sum(F.octet_length("clean_text") + 8 * len(docs.columns))
            ).first()[0]
            or 0
        )
        blocks = Blocks.for_load(docs.sparkSession, size_bytes, BLOCK_BYTES)
        texts = blocks.group(blocks.deal(docs, "review_id"))
        matched_terms = texts.applyInArrow(list_terms, "_block int, term string").join(
            self.table, "term"
        )
        entries = blocks.group(matched_terms.select("_block", *self.table.columns))
        return texts.cogroup(entries).applyInArrow(look_up_terms, schema)
