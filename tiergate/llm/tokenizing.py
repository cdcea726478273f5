"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tiergate.errors import GateError
from tiergate.llm.execution import (
    chunks,
    share,
    to_python_strings,
    configure_arrow_batch_size,
)
from tiergate.llm.words import RaggedArray

_CHUNK_BYTES = 5 << 20
_WORDS_PER_CALL = 2_000

# Word cache size per Python worker. Growth and eviction need a few times this much memory.
_MEMO_BYTES = 32 << 20

# Latin letters, except the dotted capital I, whose lowercase form ends in a combining mark.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ž]+$"
_TRAILING_PUNCTUATION = (".", ",")
_PROBE_TEXT = " It's  one\tTest,\nOF 12 34. (spaced)\r\n\vÉté. words!. .\f\u0301x "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise GateError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return os.path.join(directory, name)


class _WordTokenCache:
    """Cache of token ids by word. Evicts the least frequently used half when full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray.of_arrays([], np.int32)
        self._uses = np.zeros(0, np.int32)

    def ids_of(self, words: pa.Array) -> RaggedArray:
        if self._words.nbytes + self._ids.nbytes() + self._uses.nbytes > _MEMO_BYTES:
            keep_indices = self._uses.argsort()[len(self._uses) // 2 + 1 :]
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices] // 2

        # The cache is larger, so use it as the probe side of the hash lookup.
        requested = words.dictionary_encode()
        match_indices = (
            pc.index_in(self._words, requested.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[match_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(requested.dictionary.take(misses))
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices[requested.indices.to_numpy()])

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids.values]
        lengths = [self._ids.lengths()]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))
        self._uses = np.pad(self._uses, (0, len(words)))


class Encoder:
    """Tokenizes each text without adding special tokens, then appends ``end_id``.

    Some tokenizers work word by word: they ignore case, split words from punctuation and emit no
    whitespace tokens. A probe text detects this behaviour. If it applies, each distinct word is
    encoded once and cached, which is many times faster than encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self._memo: _WordTokenCache | None = None

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield each chunk with the 32-bit token ids of its ``text``, treating null as empty."""
        if self._tokenizer is None:
            self._load()
        encode = self._encode_by_word if self._memo else self._encode_whole
        for chunk in chunks(batches, _CHUNK_BYTES):
            yield chunk, encode(to_python_strings(chunk["text"])).appended(self._end_id)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = _WordTokenCache(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [_PROBE_TEXT, *added_tokens, *map(str.upper, added_tokens)]
        if not np.array_equal(
            self._encode_whole(probes).values, self._encode_by_word(probes).values
        ):
            self._memo = None

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return RaggedArray.of_arrays(
            [np.array(encoding.ids, np.int32) for encoding in encodings], np.int32
        )

    def _encode_by_word(self, texts: list[str]) -> RaggedArray:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        piece_ids = self._memo.ids_of(_split_trailing_punctuation(words.dictionary))
        ids = RaggedArray(piece_ids.values, piece_ids.offsets[::2]).take(
            words.indices.to_numpy()
        )
        return RaggedArray(ids.values, ids.offsets[word_lists.offsets.to_numpy()])


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a stem and a suffix, so that "Word," and "word" share a stem.

    Only plain words with at most one trailing punctuation mark are split. Any other word is
    returned unchanged, followed by an empty suffix.
    """
    last_chars = pc.utf8_slice_codeunits(words, -1)
    has_punctuation = pc.is_in(last_chars, pa.array(_TRAILING_PUNCTUATION))
    stripped = pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, 0, -1), words)
    is_plain = pc.match_substring_regex(stripped, _PLAIN_WORD_PATTERN)
    stems = pc.if_else(is_plain, pc.ascii_lower(stripped), words)
    suffixes = pc.if_else(pc.and_(is_plain, has_punctuation), last_chars, "")
    return pa.concat_arrays([stems, suffixes]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast an ``Encoder`` that each Python worker reuses across tasks.

    Executors do not need access to the tokenizer file.
    """
    configure_arrow_batch_size(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return share(spark, Encoder(definition, end_id))
