"""Tokenize batches of texts using a tokenizer file from the `tokenizers` library.

Most tokenizers start by splitting text at word boundaries, and most words in a corpus are
repeated. Each worker therefore tokenizes a word once and caches its token ids, which gives the
same ids as encoding whole texts at a fraction of the cost.
"""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, islice
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flightlake.llm.executors import distribute_library
from flightlake.llm.text_blocks import (
    TextBlock,
    build_byte_class,
    group_into_lists,
    iter_text_blocks,
)

WORD_CACHE_SIZE = 1_000_000

_BLOCKS_PER_BATCH = 9
_WORDS_PER_CALL = 128
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"

_BLANK_BYTES = build_byte_class(b" \n")
# Bytes that never start a whitespace character. The four excluded can start non-ASCII whitespace.
_NON_SPACE_BYTES = build_byte_class(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
# ASCII letters and digits, then the lead and continuation bytes of Latin and Cyrillic letters that
# remain letters when lowercased. This excludes İ, as well as × and ÷.
_WORD_END_BYTES = (
    build_byte_class((ascii_letters + digits).encode()),
    build_byte_class([0xC3, 0xC5, 0xD0, 0xD1]),
    build_byte_class(set(range(0x80, 0xC0)) - {0x97, 0xB7}),
)
_CLOSING_PUNCTUATION_BYTES = build_byte_class(b".,;:!?")

# Covers every kind of boundary that `_find_split_offsets` splits on.
_PROBE_TEXT = "It's one.\nTwo,  3.5; é!\n\n(Five) \n six\u00a0 7: eight?\t ...\r\nNine 'll ΟΔΟΣ 語 ten"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast an `Encoder` so executors don't need the file. Each worker has its own instance."""
    distribute_library(spark)
    return spark.sparkContext.broadcast(
        Encoder(Path(path).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Encodes texts without special tokens. Special token strings are treated as ordinary text."""

    def __init__(
        self, tokenizer_json: str, end_id: int, remembered_words: int = WORD_CACHE_SIZE
    ):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._capacity = remembered_words
        self._known_words = pa.chunked_array([], pa.string())
        self._known_ids = pa.chunked_array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, *, release_memory: bool = False
    ) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield consecutive slices of `texts` with each text's token ids, followed by the end id.

        `release_memory` saves about 150 MB per worker but increases run time by about 20%.
        """
        blocks = iter_text_blocks(texts)
        for first_block in blocks:
            yield from self._encode_together(
                chain([first_block], islice(blocks, _BLOCKS_PER_BATCH - 1))
            )
            if release_memory:
                pa.default_memory_pool().release_unused()

    def _encode_together(
        self, blocks: Iterator[TextBlock]
    ) -> Iterator[tuple[slice, pa.ListArray]]:
        block_metadata, words = zip(*map(self._split, blocks))
        block_offsets = np.cumsum([0, *map(len, words)])
        words = (
            pa.chunked_array([*words, pa.array([""])])
            .dictionary_encode()
            .combine_chunks()
        )
        dictionary_token_ids = self._look_up(words.dictionary)
        for (row_slice, word_offsets), start, end in zip(
            block_metadata, block_offsets, block_offsets[1:]
        ):
            word_token_ids = dictionary_token_ids.take(words.indices[start:end])
            offsets = word_token_ids.offsets.to_numpy()[word_offsets]
            token_ids = np.insert(
                word_token_ids.values.to_numpy(), offsets[1:], self._end_id
            )
            offsets += np.arange(len(offsets), dtype=np.int32)
            yield row_slice, pa.ListArray.from_arrays(offsets, token_ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def splits_at_words(self) -> bool:
        """Whether per-word encoding matches whole-text encoding. If not, texts are encoded whole."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or not all(token.special for token in added_tokens):
            return False

        def pre_tokenize(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]

        (block,) = iter_text_blocks(pa.array([_PROBE_TEXT]))
        words = _slice_block(block, _find_split_offsets(block)).to_pylist()
        return [
            pre_token for word in words for pre_token in pre_tokenize(word)
        ] == pre_tokenize(_PROBE_TEXT)

    def _split(self, block: TextBlock) -> tuple[tuple[slice, np.ndarray], pa.Array]:
        split_offsets = (
            _find_split_offsets(block)
            if self.splits_at_words
            else np.unique(block.offsets)
        )
        return (
            block.rows,
            np.searchsorted(split_offsets, block.offsets),
        ), _slice_block(block, split_offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words and update the LRU cache."""
        match_indices = pc.index_in(self._known_words, words)
        is_hit = pc.is_valid(match_indices)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(miss_indices), _PLAIN_WORD_PATTERN)
        )
        plain_indices = miss_indices[is_plain]
        other_indices = miss_indices[~is_plain]
        chunks = [
            *self._known_ids.filter(is_hit).chunks,
            self._tokenize(
                words.take(plain_indices), as_sentences=self.splits_at_words
            ),
            self._tokenize(words.take(other_indices), as_sentences=False),
        ]
        token_ids = pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([hit_indices, plain_indices, other_indices]))
        )
        if self.splits_at_words:
            is_unused = pc.invert(is_hit)
            self._known_words, self._known_ids = (
                pa.chunked_array([recent, *cached.filter(is_unused).chunks])[
                    : self._capacity
                ]
                for recent, cached in (
                    (words, self._known_words),
                    (token_ids, self._known_ids),
                )
            )
        return token_ids

    def _tokenize(self, words: pa.Array, *, as_sentences: bool) -> pa.ListArray:
        """Return the token ids of each word.

        `as_sentences` concatenates the words first, which is faster and is correct as long as each
        word is a single pre-token.
        """
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        token_ids = [np.zeros(0, np.int32)]
        word_indices = [np.zeros(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = encode("".join(batch)) if as_sentences else None
            if not encoded or encoded.token_to_word(len(encoded) - 1) != len(batch) - 1:
                encoded = encode(batch, is_pretokenized=True)
            token_ids.append(np.array(encoded.ids, np.int32))
            word_indices.append(start + np.array(encoded.word_ids, np.int32))
        return group_into_lists(
            np.concatenate(token_ids), np.concatenate(word_indices), len(words)
        )


def _find_split_offsets(block: TextBlock) -> np.ndarray:
    """Return the byte offsets at which to split a block into words.

    Splits occur at text boundaries, before the last space or newline preceding a word, and before
    punctuation that ends a word.
    """
    is_split = np.zeros(len(block.data) + 1, bool)
    is_split[:-2] = block.marks(_BLANK_BYTES)[:-1] & block.marks(_NON_SPACE_BYTES)[1:]
    data = np.frombuffer(block.data, np.uint8)
    punct_offsets = np.flatnonzero(block.marks(_CLOSING_PUNCTUATION_BYTES))
    punct_offsets = punct_offsets[punct_offsets > 1]
    is_alnum, is_lead, is_continuation = (
        np.frombuffer(table, bool) for table in _WORD_END_BYTES
    )
    is_split[punct_offsets] = (
        is_alnum[data[punct_offsets - 1]]
        | is_lead[data[punct_offsets - 2]] & is_continuation[data[punct_offsets - 1]]
    )
    is_split[block.offsets] = True
    return np.flatnonzero(is_split)


def _slice_block(block: TextBlock, split_offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(split_offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(split_offsets) - 1, offsets_buffer, pa.py_buffer(block.data)
    )
