"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Each model gives the probability of a character given the previous one. A string's log-likelihood
ratio is positive if it is more likely under the secret model than under the identifier model.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.llm.expressions import let, seeded_uniform

# Token characters, grouped by class. All other characters map to a single extra symbol.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CHARACTER_CLASSES) + 1), [*map(len, _CHARACTER_CLASSES), 1]
)
_BYTE_TO_SYMBOL = np.array(
    [_ALPHABET.find(chr(byte)) % len(_SYMBOL_TO_CLASS) for byte in range(256)]
)

# Interpolation weight of the class-level transition probabilities. This smoothing avoids
# over-penalising bigrams from languages that are missing from the training samples.
_CLASS_WEIGHT = 0.3

# Common key alphabets: hexadecimal and base 32, 36, 62 and 64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in source code identifiers, regardless of the corpus language.
CODE_WORDS = """
    get set add remove update delete create read write load save open close find parse build make
    init start stop run check test handle process convert format validate request response client
    server user account session config settings option default value key name type index count size
    length list map array string number object class method function module package file path
    directory buffer stream queue table column query result error exception message event listener
    manager factory service controller context connection timeout maximum minimum current previous
    next first last total public private static abstract application version source target output
    input data item node element window view model http json
""".split()

_WORDS_PER_IDENTIFIER = 3

# Format arguments: a name (1), a large number (2) and two small ones (3, 4). Most use no number.
_IDENTIFIER_FORMATS = (
    *["%1$s"] * 12,
    *("%1$s%2$d", "%1$s%3$d", "%1$s_%2$d", "%1$s-v%3$d-%4$d"),
    *("%2$d-%3$02d-%4$02d_%1$s", "%2$d/%3$02d/%4$02d/%1$s"),
)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (secret versus identifier) for each symbol bigram."""

    log_ratios: np.ndarray

    @classmethod
    def train(cls, samples: DataFrame) -> Self:
        """Fit both models on all rows, using the ``sample`` (string) and ``is_secret`` columns.

        Rows with a null are skipped. If either class has no samples, every log ratio is 0.
        """
        normalised = F.regexp_replace("sample", f"[^{_ALPHABET}]", " ")
        bigrams = F.explode(F.regexp_extract_all(normalised, F.lit("(?=(..))"))).alias(
            "pair"
        )
        bigram_counts = (
            samples.select("is_secret", bigrams)
            .dropna()
            .groupBy("is_secret", "pair")
            .count()
        )
        counts = np.zeros((2, len(_SYMBOL_TO_CLASS), len(_SYMBOL_TO_CLASS)))
        for is_secret, bigram, count in bigram_counts.collect():
            counts[int(is_secret), *_encode_symbols(bigram)] = count
        identifier_counts, secret_counts = counts
        if not (identifier_counts.any() and secret_counts.any()):
            return cls(np.zeros_like(secret_counts))
        return cls(
            np.log(
                _transition_probabilities(secret_counts)
                / _transition_probabilities(identifier_counts)
            )
        )

    def log_likelihood_ratio(self, token: str) -> float:
        symbols = _encode_symbols(token)
        return float(self.log_ratios[symbols[:-1], symbols[1:]].sum())


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 200, num_keys: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training samples for use when no labelled data is available.

    Secrets are ``num_keys`` seeded random keys in common alphabets. Identifiers use common naming
    styles, with words from ``CODE_WORDS`` and a seeded sample of at most ``max_docs`` documents.
    """
    row_ids = docs.sparkSession.range(num_keys)
    hash_cols = (F.lit(seed), F.col("id"))

    def random_choices(count: Column, options: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), count),
            lambda i: _choose_by_hash(options, *hash_cols, i),
        )

    alphabet = F.split(_choose_by_hash(F.lit(list(KEY_ALPHABETS)), *hash_cols), "")
    characters = let(
        alphabet, partial(random_choices, (20 + F.col("id") % 25).cast("int"))
    )
    secrets = row_ids.select(F.array_join(characters, ""), F.lit(True))

    code_phrases = row_ids.select(
        F.array_join(
            random_choices(F.lit(_WORDS_PER_IDENTIFIER), F.lit(CODE_WORDS)), " "
        )
    )
    phrases = code_phrases.union(_sample_phrases(docs, max_docs, seed))
    identifiers = phrases.select(_format_identifier(phrases[0], seed), F.lit(False))
    return secrets.union(identifiers).toDF("sample", "is_secret")


def _sample_phrases(docs: DataFrame, max_docs: int, seed: int) -> DataFrame:
    # Downsample before the limit, or every task would send its top documents to a single task.
    texts = docs.select(F.col("text").cast("string"))
    random_value = seeded_uniform(seed, "text")
    sampled = texts.filter(random_value * docs.count() < 2 * max_docs).distinct()
    phrase_pattern = F.lit(" ".join(["[a-z]+"] * _WORDS_PER_IDENTIFIER))
    phrases = F.regexp_extract_all(F.lower("text"), phrase_pattern, 0)
    return sampled.orderBy(random_value).limit(max_docs).select(F.explode(phrases))


def _choose_by_hash(options: Column, *hash_cols: Column) -> Column:
    return options[F.pmod(F.xxhash64(*hash_cols), F.size(options)).cast("int")]


def _format_identifier(words: Column, seed: int) -> Column:
    """Format space-separated words as an identifier, sometimes adding a number, version or date."""

    def join_words(text: Column, separator: str) -> Column:
        return F.replace(text, F.lit(" "), F.lit(separator))

    pascal = join_words(F.initcap(words), "")
    camel = F.concat(F.left(words, F.lit(1)), F.substr(pascal, F.lit(2)))
    lower = (join_words(words, separator) for separator in ("", "_", "-", "/"))
    upper = (join_words(F.upper(words), separator) for separator in ("", "_"))
    name = _choose_by_hash(F.array(pascal, camel, *lower, *upper), F.lit(seed), words)
    numbers = [
        F.pmod(F.xxhash64(F.lit(seed + bound), words), F.lit(bound))
        for bound in (2100, 13, 32)
    ]
    return F.printf(
        _choose_by_hash(F.lit(list(_IDENTIFIER_FORMATS)), F.lit(seed + 1), words),
        name,
        *numbers,
    )


def _encode_symbols(token: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[np.frombuffer(token.encode("ascii", "replace"), np.uint8)]


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed transition matrix from previous symbol (row) to next symbol (column)."""
    membership = np.eye(len(_CHARACTER_CLASSES) + 1)[_SYMBOL_TO_CLASS]
    class_counts = membership.T @ counts @ membership + 1
    member_probs = (
        class_counts / class_counts.sum(axis=1, keepdims=True) / membership.sum(axis=0)
    )
    class_prior = member_probs[np.ix_(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS)]
    bigram_probs = (counts + class_prior) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _CLASS_WEIGHT) * bigram_probs + _CLASS_WEIGHT * class_prior
