"""Tokenize batches of texts and compute 64-bit hashes of their words and n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from papertrends.llm.batches import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer. Every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def encode_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's words as indices into the batch vocabulary, and the vocabulary's hashes.

    Texts are split on ASCII whitespace: the space character and code points 9 to 13.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = Ragged(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    return (
        word_ids.where(word_ids.values != encoded.dictionary.index(b"").as_py()),
        hashes,
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each word of each text after lowercasing ASCII letters."""
    word_ids, hashes = encode_words(pc.ascii_lower(texts))
    return word_ids.with_values(hashes[word_ids.values])


def hash_ngrams(words: Ragged, size: int) -> Ragged:
    """Hash the n-gram of length `size` starting at each word, truncated at the end of its text."""
    num_words = len(words.values)
    positions = np.arange(num_words) + words.rows * (size - 1)
    padded = np.zeros(num_words + (len(words) + 1) * (size - 1), np.uint64)
    padded[positions] = words.values
    ngram_hashes = padded[: len(padded) - size + 1].copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += padded[offset : offset + len(ngram_hashes)]
    return words.with_values(mix64(ngram_hashes[positions]))
