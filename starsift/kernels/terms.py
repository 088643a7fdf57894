"""Term counting and TF-IDF weighting for a batch of cleaned texts."""

from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.kernels.vectors import row_offsets


class TermOccurrences(NamedTuple):
    """Dictionary-encoded term occurrences in a batch: `rows` indexes the texts and `codes` indexes `distinct`."""

    n_texts: int
    distinct: pa.Array
    rows: np.ndarray
    codes: np.ndarray


def coalesce_batches(batches: Iterable[pa.Array], min_bytes: int) -> Iterator[pa.Array]:
    """Concatenate consecutive batches until they reach `min_bytes`, to amortize the work done per distinct term."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def find_terms(
    texts: pa.Array, stop_words: Collection[str], ngram_range: tuple[int, int]
) -> TermOccurrences:
    """Split each text on ASCII whitespace, remove stop words, and extract the n-grams in `ngram_range`."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = token_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary
    word_codes = encoded.indices.to_numpy().astype(np.int64)
    is_content_word = ~pc.is_in(distinct_words, pa.array(["", *stop_words])).to_numpy(
        zero_copy_only=False
    )[word_codes]
    word_codes = word_codes[is_content_word]
    rows = np.append(
        pc.list_parent_indices(token_lists).to_numpy()[is_content_word], -1
    )

    results = []
    ngrams = distinct_words
    codes = word_codes
    starts = np.arange(len(word_codes))
    for n in range(1, ngram_range[1] + 1):
        if n > 1:
            in_same_text = rows[starts + n - 1] == rows[starts]
            starts = starts[in_same_text]
            encoded_ngrams = pa.array(
                codes[in_same_text] * len(distinct_words) + word_codes[starts + n - 1]
            ).dictionary_encode()
            prefix_codes, last_word_codes = np.divmod(
                encoded_ngrams.dictionary.to_numpy(), len(distinct_words)
            )
            ngrams = pc.binary_join_element_wise(
                ngrams.take(prefix_codes), distinct_words.take(last_word_codes), " "
            )
            codes = encoded_ngrams.indices.to_numpy().astype(np.int64)
        if n >= ngram_range[0]:
            results.append(
                (
                    ngrams,
                    rows[starts],
                    codes + sum(len(result[0]) for result in results),
                )
            )
    ngrams, rows, codes = zip(*results)
    return TermOccurrences(
        len(texts),
        pa.concat_arrays(ngrams),
        np.concatenate(rows),
        np.concatenate(codes),
    )


def _count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in ascending order, with their counts."""
    packed_keys, counts = np.unique(rows << 32 | codes, return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def count_terms(terms: TermOccurrences, once_per_text: bool) -> pa.RecordBatch:
    """Return (term, n) with each term's total count in the batch, or its document frequency if `once_per_text`."""
    codes = _count_pairs(terms.rows, terms.codes)[1] if once_per_text else terms.codes
    counts = np.bincount(codes, minlength=len(terms.distinct))
    return pa.record_batch({"term": terms.distinct, "n": counts}).filter(counts > 0)


def find_heavy_hitters(
    terms: TermOccurrences, min_fraction: float, min_terms: int
) -> pa.RecordBatch:
    """Return (term, n) for the terms that make up at least `min_fraction` of all occurrences.

    The `min_terms` most frequent terms are always included. A final row with a null term holds the total count.
    """
    counts = count_terms(terms, once_per_text=False).sort_by([("n", "descending")])
    n_heavy = np.count_nonzero(
        counts["n"].to_numpy() >= min_fraction * len(terms.codes)
    )
    total = pa.record_batch(
        {"term": [None], "n": [len(terms.codes)]}, schema=counts.schema
    )
    return pa.concat_batches([counts.slice(0, max(n_heavy, min_terms)), total])


def _compute_tfidf(
    terms: TermOccurrences, vocabulary: pa.Table, *columns: str
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the row index, vocabulary `columns`, `tf` and L2-normalized `weight` of each (text, vocabulary term) pair.

    Each text's terms are in vocabulary order, so identical texts produce identical sums in any batch.
    """
    term_codes = pc.index_in(vocabulary["term"], terms.distinct)
    batch_vocabulary = vocabulary.filter(term_codes.is_valid())
    vocab_indices = np.full(len(terms.distinct), -1)
    vocab_indices[term_codes.drop_null().to_numpy()] = np.arange(len(batch_vocabulary))
    vocab_indices = vocab_indices[terms.codes]
    rows, vocab_indices, tf = _count_pairs(
        terms.rows[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]
    )

    tfidf = tf * batch_vocabulary["idf"].to_numpy()[vocab_indices]
    norms = np.sqrt(np.bincount(rows, tfidf * tfidf))[rows]
    weights = np.divide(tfidf, norms, out=np.zeros(len(rows)), where=norms > 0)
    vocab_columns = [
        batch_vocabulary[name].combine_chunks().take(vocab_indices) for name in columns
    ]
    return rows, pa.StructArray.from_arrays(
        [*vocab_columns, tf.astype(np.int32), weights], [*columns, "tf", "weight"]
    )


def weight_lists(terms: TermOccurrences, vocabulary: pa.Table) -> pa.ListArray:
    """Return each text's in-vocabulary terms as structs of the vocabulary columns (except idf), tf and weight."""
    rows, entries = _compute_tfidf(
        terms, vocabulary, *vocabulary.drop_columns("idf").column_names
    )
    return pa.ListArray.from_arrays(row_offsets(rows, terms.n_texts), entries)


def weight_vectors(terms: TermOccurrences, vocabulary: pa.Table) -> pa.MapArray:
    """Return each text's sparse TF-IDF vector as a map from `feature` to weight."""
    rows, entries = _compute_tfidf(terms, vocabulary, "feature")
    return pa.MapArray.from_arrays(
        row_offsets(rows, terms.n_texts),
        entries.field("feature"),
        entries.field("weight"),
    )


def linear_evidence(terms: TermOccurrences, vocabulary: pa.Table) -> pa.Array:
    """Return the dot product of each text's TF-IDF weights with the vocabulary's `coef` column."""
    rows, entries = _compute_tfidf(terms, vocabulary, "coef")
    contributions = (
        entries.field("weight").to_numpy() * entries.field("coef").to_numpy()
    )
    return pa.array(np.bincount(rows, contributions, terms.n_texts), pa.float64())


def evidence_per_model(terms: TermOccurrences, vocabulary: pa.Table) -> pa.ListArray:
    """Return each text's `linear_evidence` per model, given one (idf, coef) column pair per model after the term column."""
    models = (
        vocabulary.select([0, idf_idx, idf_idx + 1])
        for idf_idx in range(1, vocabulary.num_columns, 2)
    )
    scores = np.column_stack(
        [
            linear_evidence(terms, model.rename_columns(["term", "idf", "coef"]))
            for model in models
        ]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1], scores.ravel()
    )


def column_sums(terms: TermOccurrences, table: pa.Table) -> pa.ListArray:
    """For each text, sum every `table` column after the term column over the text's distinct terms."""
    table_indices = (
        pc.index_in(terms.distinct, table["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[terms.codes]
    )
    rows, table_indices, _ = _count_pairs(
        terms.rows[table_indices >= 0], table_indices[table_indices >= 0]
    )
    sums = [
        np.bincount(rows, column.to_numpy()[table_indices], terms.n_texts)
        for column in table.columns[1:]
    ]
    offsets = np.arange(terms.n_texts + 1, dtype=np.int32) * len(sums)
    return pa.ListArray.from_arrays(
        offsets, np.column_stack(sums).ravel().astype(float)
    )


def evidence_and_coverage(
    terms: TermOccurrences, vocabulary: pa.Table
) -> pa.StructArray:
    """Return each text's `linear_evidence`, unigram count and out-of-vocabulary unigram count."""
    is_unigram = pc.invert(pc.match_substring(terms.distinct, " "))
    is_unknown = pc.and_not(is_unigram, pc.is_in(terms.distinct, vocabulary["term"]))
    counts = [
        np.bincount(
            terms.rows[mask.to_numpy(zero_copy_only=False)[terms.codes]],
            minlength=terms.n_texts,
        )
        for mask in (is_unigram, is_unknown)
    ]
    return pa.StructArray.from_arrays(
        [linear_evidence(terms, vocabulary), *counts],
        ["evidence", "words", "unknown_words"],
    )
