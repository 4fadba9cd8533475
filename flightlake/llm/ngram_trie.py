"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

For a trigram (u, v, w), the three trie levels are keyed by v, then w, then u. Probabilities are
interpolated, with a prior weight m for each context:

    p(w | v)    = (c(v w)   + m(v)   p(w))     / (c(v)   + m(v))
    p(w | u, v) = (c(u v w) + m(u v) p(w | v)) / (c(u v) + m(u v))

The backoff factor m(u v) / (c(u v) + m(u v)) does not depend on w, so it is applied one word
earlier, where "u v" is already looked up, and is excluded from the stored trigram value. A text's
total score is unchanged, and scoring a word needs only the shard that owns its trigram. The
exception is a rare word missing from that shard: its bigram is then unseen, and its count comes
from the shard that owns the word.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from flightlake.llm.succinct import EliasFano, PackedInts
from flightlake.llm.text_blocks import combine_hashes, mark_run_starts

# Token ids: begin and end markers, then frequent words by rank. Rare words use hash-based ids.
BEGIN, END, FIRST_WORD = range(3)
_RARE_ID_OFFSET = 1 << 62
RARE_ID_SQL = f"shiftrightunsigned(word, 2) + {_RARE_ID_OFFSET}"

# Counts of bigrams with both ids below this ("top pairs") are shared with every task.
# Any other bigram accounts for less than 1/500 of the tokens.
NUM_TOP_IDS = 512

# Stored log10 values are quantised to multiples of 1 / QUANTISATION_STEPS.
QUANTISATION_STEPS = 64


class Trigrams(NamedTuple):
    """Columnar trigram token ids. `extra` holds each trigram's count or source text index."""

    u: np.ndarray
    v: np.ndarray
    w: np.ndarray
    extra: np.ndarray

    def take(self, indices: np.ndarray) -> "Trigrams":
        return Trigrams(*(column[indices] for column in self))

    def merged(self) -> "Trigrams":
        """Merge duplicate trigrams, summing their counts."""
        sorted_trigrams = self.take(
            np.argsort(combine_hashes(combine_hashes(self.u, self.v), self.w))
        )
        starts = np.flatnonzero(
            mark_run_starts(sorted_trigrams.u, sorted_trigrams.v, sorted_trigrams.w)
        )
        return sorted_trigrams.take(starts)._replace(
            extra=np.add.reduceat(sorted_trigrams.extra, starts)
        )


def top_pair_index(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Return each bigram's flat index if both ids are below `NUM_TOP_IDS`, otherwise -1."""
    return np.where(np.maximum(v, w) < NUM_TOP_IDS, v * NUM_TOP_IDS + w, -1)


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for the interpolated probabilities.

    A context's prior weight is `pseudo_counts` plus a multiple of its expected count under the
    unigram model. A bigram that occurs no more often than chance is a weak predictor of the next
    word, while a collocation is a strong one.
    """

    pseudo_counts: float = 100.0
    word_multiple: float = 0.5
    pair_multiple: float = 20.0


@dataclass(frozen=True)
class UnigramStats:
    """Statistics shared by all tasks: frequent words by rank, their counts and corpus totals.

    `top_pair_counts` is indexed by `top_pair_index`.
    """

    hashes: np.ndarray
    word_counts: np.ndarray
    top_pair_counts: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int
    smoothing: SmoothingConfig

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _counts(self) -> np.ndarray:
        """Token counts indexed by id, excluding rare words."""
        return np.hstack([self.texts, self.texts, self.word_counts])

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(hashes.view(np.int64))
        return np.where(
            ranks < 0,
            (hashes >> 2).view(np.int64) + _RARE_ID_OFFSET,
            ranks + FIRST_WORD,
        )

    def is_frequent(self, ids: np.ndarray) -> np.ndarray:
        return ids < FIRST_WORD + len(self.hashes)

    def distinct(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted unique ids and the inverse indices, like `np.unique`."""
        # Frequent ids index a lookup table, whose last slot is a placeholder for all rare ids.
        slots = np.minimum(ids, len(self._counts))
        is_present = np.zeros(len(self._counts) + 1, bool)
        is_present[slots] = True
        frequent_ids = np.flatnonzero(is_present[:-1])
        rare_idx = np.flatnonzero(~self.is_frequent(ids))
        lookup = np.zeros(len(is_present), np.int64)
        lookup[frequent_ids] = np.arange(len(frequent_ids))
        inverse = lookup[slots]
        rare_ids, rare_inverse = np.unique(ids[rare_idx], return_inverse=True)
        inverse[rare_idx] = len(frequent_ids) + rare_inverse
        return np.concatenate([frequent_ids, rare_ids]), inverse

    def counts(self, ids: np.ndarray, of_rare: np.ndarray | int) -> np.ndarray:
        return np.where(
            self.is_frequent(ids), self._counts.take(ids, mode="clip"), of_rare
        )

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one (Laplace) smoothed probabilities for the given token counts."""
        return (counts + 1) / (self.tokens + self.distinct_tokens + 1)

    def bigram(
        self, v_counts: np.ndarray, w_counts: np.ndarray, of_vw: np.ndarray | int
    ) -> np.ndarray:
        """Return p(w | v) from the unigram counts and the bigram counts `of_vw`."""
        expected_counts = self.tokens * self.add_one(v_counts)
        prior = (
            self.smoothing.pseudo_counts
            + self.smoothing.word_multiple * expected_counts
        )
        return (of_vw + prior * self.add_one(w_counts)) / (v_counts + prior)

    def pair_counts(
        self, v: np.ndarray, w: np.ndarray, of_others: np.ndarray | int
    ) -> np.ndarray:
        pair_idx = top_pair_index(v, w)
        return np.where(pair_idx < 0, of_others, self.top_pair_counts[pair_idx])

    def backoff(
        self,
        w: np.ndarray,
        v_counts: np.ndarray,
        w_counts: np.ndarray,
        of_vw: np.ndarray,
    ):
        """Return the backoff factor that the context "v w" applies to the next word."""
        return 1 / (1 + (w != END) * of_vw / self.pair_prior(v_counts, w_counts))

    def pair_prior(
        self, first_counts: np.ndarray, second_counts: np.ndarray
    ) -> np.ndarray:
        expected_counts = (
            self.tokens * self.add_one(first_counts) * self.add_one(second_counts)
        )
        return (
            self.smoothing.pseudo_counts
            + self.smoothing.pair_multiple * expected_counts
        )


class _Level(NamedTuple):
    """One trie level. The children of parent p span `pointers[p]` to `pointers[p + 1]`.

    A child's key is its word id plus one, offset by the last key of the preceding contexts, so the
    keys of the whole level form one increasing sequence. The sequence has a leading zero.
    """

    pointers: EliasFano
    keys: EliasFano

    @classmethod
    def build(
        cls, parents: np.ndarray, words: np.ndarray, parent_count: int
    ) -> "_Level":
        gaps = np.where(mark_run_starts(parents), words + 1, words - np.roll(words, 1))
        child_counts = np.bincount(parents, minlength=parent_count)
        return cls(_encode_prefix_sums(child_counts), _encode_prefix_sums(gaps))

    def find(
        self, parents: np.ndarray, words: np.ndarray, word_count: int
    ) -> np.ndarray:
        """Return the child node for each (parent, word), or -1 if absent or either input is -1."""
        valid_idx = np.flatnonzero((parents >= 0) & (words >= 0))
        query_parents, query_words, inverse = _unique_pairs(
            parents[valid_idx], words[valid_idx], word_count
        )
        is_run_start = mark_run_starts(query_parents)
        contexts = query_parents[np.flatnonzero(is_run_start)]
        context_idx = np.cumsum(is_run_start) - 1
        base_keys = self.keys[self.pointers[contexts]][context_idx]
        positions, is_match = self.keys.successor(base_keys + query_words + 1)
        is_child = is_match & (positions <= self.pointers[contexts + 1][context_idx])
        nodes = np.full(len(parents), -1)
        nodes[valid_idx] = np.where(is_child, positions - 1, -1)[inverse]
        return nodes


class TrieShard:
    """A view over a serialised shard. Small queries decode only the entries they access."""

    _SECTIONS = 10

    def __init__(self, content):
        storage = np.frombuffer(content, "<u8")
        section_ends = storage[: self._SECTIONS].astype(np.int64)
        sections = np.split(storage[self._SECTIONS :], section_ends[:-1])
        self._frequent, self._rare, self._rare_counts, *levels = map(
            EliasFano, sections[:7]
        )
        self._bigrams = _Level(*levels[:2])
        self._trigrams = _Level(*levels[2:])
        self._bigram_values, self._backoffs, self._trigram_values = map(
            PackedInts, sections[7:]
        )

    def score(
        self, trigrams: Trigrams, unigrams: UnigramStats
    ) -> tuple[np.ndarray, ...]:
        """Return quantised per-trigram scores, the counts of v, and deferred trigram indices.

        A trigram is deferred if it ends in a rare word missing from this shard. It scores 0 here
        and must be scored by `score_unseen_pairs` on the shard that owns that word.
        """
        words, codes = unigrams.distinct(np.concatenate(trigrams[:3]))
        codes = codes.reshape(3, -1)
        nodes, counts = self._look_up(words, unigrams)
        (u, v, w), (v_counts, w_counts) = nodes[codes], counts[codes[1:]]
        is_deferred = (w < 0) & ~unigrams.is_frequent(trigrams.w)

        word_count = len(self._frequent) + len(self._rare)
        bigram_nodes = self._bigrams.find(v, w, word_count)
        trigram_nodes = self._trigrams.find(bigram_nodes, u, word_count)
        scores = np.zeros(len(bigram_nodes), np.int64)
        missing_idx = np.flatnonzero((bigram_nodes < 0) & ~is_deferred)
        scores[missing_idx] = _backoff_score(
            trigrams.take(missing_idx),
            v_counts[missing_idx],
            w_counts[missing_idx],
            unigrams,
        )
        bigram_hits = np.flatnonzero(bigram_nodes >= 0)
        trigram_hits = np.flatnonzero(trigram_nodes >= 0)
        scores[bigram_hits] = self._bigram_values[bigram_nodes[bigram_hits]]
        scores[trigram_hits] = self._trigram_values[trigram_nodes[trigram_hits]]
        scores[bigram_hits] += self._backoffs[bigram_nodes[bigram_hits]]
        return scores, v_counts, np.flatnonzero(is_deferred)

    def score_unseen_pairs(
        self, v_counts: np.ndarray, w: np.ndarray, unigrams: UnigramStats
    ) -> np.ndarray:
        """Return quantised scores for unseen bigrams ending in a rare word owned by this shard."""
        _, w_counts = self._look_up(w, unigrams)
        return _quantise_log10(unigrams.bigram(v_counts, w_counts, of_vw=0))

    def _look_up(
        self, words: np.ndarray, unigrams: UnigramStats
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's node and count. A missing word gets node -1 and, if rare, count 0."""
        is_frequent = unigrams.is_frequent(words)
        nodes = np.full(len(words), -1)
        counts = unigrams.counts(words, of_rare=0)
        positions, is_known = self._frequent.successor(words[is_frequent])
        nodes[is_frequent] = np.where(is_known, positions, -1)
        positions, is_known = self._rare.successor(
            words[~is_frequent] - _RARE_ID_OFFSET
        )
        rare_idx = np.flatnonzero(~is_frequent)[is_known]
        positions = positions[is_known]
        nodes[rare_idx] = len(self._frequent) + positions
        counts[rare_idx] = (
            self._rare_counts[positions + 1] - self._rare_counts[positions]
        )
        return nodes, counts


def _backoff_score(
    trigrams: Trigrams,
    v_counts: np.ndarray,
    w_counts: np.ndarray,
    unigrams: UnigramStats,
):
    """Score unseen bigrams, and top pairs whose trigrams are all stored in other shards."""
    vw_counts = unigrams.pair_counts(trigrams.v, trigrams.w, of_others=0)
    factors = unigrams.bigram(v_counts, w_counts, vw_counts), unigrams.backoff(
        trigrams.w, v_counts, w_counts, vw_counts
    )
    return sum(map(_quantise_log10, factors))


def build_shard(
    trigrams: Trigrams,
    rare_ids: np.ndarray,
    rare_counts: np.ndarray,
    unigrams: UnigramStats,
) -> bytes:
    """Build a serialised `TrieShard` from trigram counts, which may contain duplicates.

    The input must be partitioned so that all trigrams sharing (v, w) are in the same shard, unless
    (v, w) is a top pair. The same applies to all trigrams sharing a rare v. `rare_ids` are the rare
    words that occur in the input as u or w, and `rare_counts` are their corpus-wide counts.
    """
    words, codes = unigrams.distinct(np.concatenate(trigrams[:3]))
    u, v, w = codes.reshape(3, -1)
    counts = unigrams.counts(
        words, np.bincount(v, trigrams.extra, len(words)).astype(np.int64)
    )
    counts[np.searchsorted(words, rare_ids)] = rare_counts

    bigram_v, bigram_w, bigram_inverse = _unique_pairs(v, w, len(words))
    w_ids = words[bigram_w]
    v_counts = counts[bigram_v]
    w_counts = counts[bigram_w]
    bigram_counts = unigrams.pair_counts(
        words[bigram_v], w_ids, np.bincount(bigram_inverse, trigrams.extra)
    )
    bigram_probs = unigrams.bigram(v_counts, w_counts, bigram_counts)
    backoffs = unigrams.backoff(w_ids, v_counts, w_counts, bigram_counts)

    # Skip the first word of each text: its only context is BEGIN, so it has no trigram entry.
    full_context_idx = np.flatnonzero(trigrams.v != BEGIN)
    parents, trigram_u, trigram_inverse = _unique_pairs(
        bigram_inverse[full_context_idx], u[full_context_idx], len(words)
    )
    trigram_counts = np.bincount(trigram_inverse, trigrams.extra[full_context_idx])
    trigram_values = (
        trigram_counts / unigrams.pair_prior(counts[trigram_u], v_counts[parents])
        + bigram_probs[parents]
    )

    num_frequent = np.count_nonzero(unigrams.is_frequent(words))
    sections = [
        EliasFano.build(words[:num_frequent]),
        EliasFano.build(words[num_frequent:] - _RARE_ID_OFFSET),
        _encode_prefix_sums(counts[num_frequent:]),
        *_Level.build(bigram_v, bigram_w, len(words)),
        *_Level.build(parents, trigram_u, len(bigram_v)),
        *(
            PackedInts.build(_quantise_log10(values))
            for values in (bigram_probs, backoffs, trigram_values)
        ),
    ]
    section_ends = np.cumsum(
        [len(section.storage) for section in sections], dtype=np.uint64
    )
    return (
        np.concatenate([section_ends, *(section.storage for section in sections)])
        .astype("<u8")
        .tobytes()
    )


def _unique_pairs(parents: np.ndarray, words: np.ndarray, word_count: int):
    """Return the sorted unique (parent, word) pairs as two arrays, plus the inverse indices."""
    keys, inverse = _unique_with_inverse(parents * word_count + words)
    parents = keys // max(word_count, 1)
    return parents, keys - parents * word_count, inverse


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique(keys, return_inverse=True)` for non-negative keys.

    When a key and its index fit in 63 bits, sorting them as one integer is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> index_bits
    inverse = np.empty_like(packed)
    is_run_start = mark_run_starts(sorted_keys)
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_run_start) - 1
    return sorted_keys[np.flatnonzero(is_run_start)], inverse


def _encode_prefix_sums(deltas: np.ndarray) -> EliasFano:
    return EliasFano.build(np.pad(np.cumsum(deltas, dtype=np.int64), (1, 0)))


def _quantise_log10(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * QUANTISATION_STEPS).astype(np.int64)
