"""Feature hashing for the unigrams and bigrams in a batch of texts, with precomputed hashes for frequent features.

A feature's bucket is the CRC-32 of its UTF-8 bytes modulo the number of buckets. The *head* vocabulary stores
the precomputed CRC state of each frequent word and the bucket of each frequent bigram. All other features form
the *tail* and are hashed on the fly; a tail bigram resumes from the CRC state of its first word.
Both paths produce the same bucket, so the choice of head vocabulary only affects performance.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import from_byte_buffer, lookup_indices, to_byte_buffer

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to 0.
_WORD_BYTE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in `texts` in order, and the word count of each text.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
    """
    data, offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), np.uint8)
    in_word = np.pad(normalized > 0, 1)
    mid_word = in_word[:-1] & in_word[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~mid_word)
    ends = np.flatnonzero(in_word[:-1] & ~mid_word)
    words = from_byte_buffer(
        normalized[in_word[1:-1]],
        np.cumulative_sum(ends - starts, include_initial=True),
    )
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


def find_bigrams(
    words: pa.DictionaryArray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bigrams as two arrays of word codes, and the bigram index of each occurrence."""
    codes = words.indices.to_numpy().astype(np.int64)
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    bigrams = pc.dictionary_encode(
        (codes[:-1] << 32 | codes[1:])[text_indices[:-1] == text_indices[1:]]
    )
    return (
        *np.divmod(bigrams.dictionary.to_numpy(), 1 << 32),
        bigrams.indices.to_numpy(),
    )


def _crc(values: pa.Array, states: np.ndarray | None = None) -> np.ndarray:
    """Compute the CRC-32 of each value, resuming from `states` if given."""
    seeds = [0] * len(values) if states is None else states.tolist()
    return np.fromiter(
        map(zlib.crc32, values.to_numpy(zero_copy_only=False), seeds),
        np.int64,
        len(values),
    )


def _bigram_crc(first_states: np.ndarray, second_words: pa.Array) -> np.ndarray:
    return _crc(pc.binary_join_element_wise(b"", second_words, b" "), first_states)


@dataclass(frozen=True)
class FeatureHasher:
    """Feature hasher that stores the CRC `states` of head `words`, and head bigram buckets keyed by word indices."""

    n_buckets: int
    with_pairs: bool
    words: pa.Array
    states: np.ndarray
    pair_keys: pa.Array
    pair_buckets: np.ndarray

    @classmethod
    def with_head(
        cls,
        n_buckets: int,
        with_pairs: bool,
        words: pa.Array,
        first_words: pa.Array,
        second_words: pa.Array,
    ) -> "FeatureHasher":
        """Precompute hashes for the frequent `words` and for the given bigrams whose words are both among them."""
        first, second = (
            np.array(pc.index_in(side, words).fill_null(-1), np.int64)
            for side in (first_words, second_words)
        )
        in_head = (first >= 0) & (second >= 0)
        states = _crc(words)
        first, second = first[in_head], second[in_head]
        buckets = _bigram_crc(states[first], words.take(second)) % n_buckets
        return cls(
            n_buckets,
            with_pairs,
            words,
            states,
            pa.array(first << 32 | second),
            buckets,
        )

    def hash_texts(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (buckets in occurrence order, count per text) for unigrams, then for bigrams if enabled."""
        words, n_words = tokenize_words(texts)
        head_indices = lookup_indices(self.words, words.dictionary)
        in_head = head_indices >= 0
        states = np.empty(len(head_indices), np.int64)
        states[in_head] = self.states[head_indices[in_head]]
        states[~in_head] = _crc(words.dictionary.filter(~in_head))
        features = [((states % self.n_buckets)[words.indices.to_numpy()], n_words)]

        if self.with_pairs:
            first, second, bigram_indices = find_bigrams(words, n_words)
            # A bigram containing a tail word gets a negative key, so it never matches a head bigram.
            matches = pc.index_in(
                head_indices[first] << 32 | head_indices[second], self.pair_keys
            )
            in_tail = matches.is_null().to_numpy(zero_copy_only=False)
            buckets = np.empty(len(first), np.int64)
            buckets[~in_tail] = self.pair_buckets[matches.drop_null().to_numpy()]
            tail_states = _bigram_crc(
                states[first[in_tail]], words.dictionary.take(second[in_tail])
            )
            buckets[in_tail] = tail_states % self.n_buckets
            features.append((buckets[bigram_indices], np.maximum(n_words - 1, 0)))
        return features


def frequent_features(
    texts: pa.Array, with_pairs: bool, min_fraction: float
) -> pa.RecordBatch:
    """Return (first, second, count) for features that occur at least twice and reach `min_fraction` of all words.

    Unigrams have a null `second`. An extra row with null `first` and `second` holds the total word count.
    """
    words, n_words = tokenize_words(texts)
    min_count = max(2, min_fraction * len(words))
    null_code = np.array([-1])
    counts = np.bincount(words.indices.to_numpy())
    frequent = np.flatnonzero(counts >= min_count)
    features = [
        (null_code, null_code, [len(words)]),
        (frequent, null_code.repeat(len(frequent)), counts[frequent]),
    ]
    if with_pairs:
        first, second, bigram_indices = find_bigrams(words, n_words)
        counts = np.bincount(bigram_indices)
        features.append(
            tuple(column[counts >= min_count] for column in (first, second, counts))
        )
    *word_codes, counts = map(np.concatenate, zip(*features))
    first, second = (
        words.dictionary.take(pa.array(codes, mask=codes < 0)) for codes in word_codes
    )
    return pa.record_batch({"first": first, "second": second, "count": counts})
