"""Test succinct sequences against NumPy, and the sharded model against an in-memory reference."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlake.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from flightlake.llm.ngram_trie import (
    QUANTISATION_STEPS,
    SmoothingConfig,
    Trigrams,
    _unique_with_inverse,
)
from flightlake.llm.succinct import (
    EliasFano,
    PackedInts,
    decode_varints,
    encode_varints,
)
from flightlake.llm.text_blocks import NOT_SPACE, iter_text_blocks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**63 - 2)
)
SMOOTHING = SmoothingConfig(pseudo_counts=2.0, word_multiple=0.5, pair_multiple=3.0)
SKEWED_BIGRAM_TEXT = generate_text("hot", 3000).replace(" ", " hot pair ")
TRAINING_ROWS = [(n, generate_text(n % 25)) for n in range(40)]
TRAINING_ROWS += [(50, SKEWED_BIGRAM_TEXT), (51, "x y z " * 999), *EDGE_CASE_ROWS]
SCORING_ROWS = [
    *TRAINING_ROWS,
    (100, generate_text(100)),
    (101, "never seen ba BA seen"),
    (102, generate_text(3, 30)),
]
SCORING_ROWS += [(103, generate_text(103).replace(" ", " y z "))]


@settings(database=None, deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_finds_values_and_successors(numbers, extra_targets):
    values = np.array(sorted(numbers), np.int64)
    targets = np.array(numbers + extra_targets, np.int64)
    sequence = EliasFano(EliasFano.build(values).storage)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == [target in numbers for target in targets.tolist()]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-(2**62), 2**62 - 1) | st.integers(-200, 200)))
def test_packed_ints_and_varints_round_trip(numbers):
    values = np.array(numbers, np.int64)
    assert PackedInts.build(values)[np.arange(len(values))].tolist() == numbers
    assert decode_varints(encode_varints(values)[0]).tolist() == numbers


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000 << 6, 100_000))
    assert 8 * EliasFano.build(values).storage.nbytes / len(values) < 6 + 2.1


@settings(database=None, deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_supports_point_lookups(numbers, extra_targets):
    values = np.array(sorted([*numbers, *range(20)]), np.int64)
    sequence = EliasFano.build(values)
    assert [
        sequence[np.array([i])].item() for i in range(len(values))
    ] == values.tolist()
    for target in numbers + extra_targets:
        position, is_match = sequence.successor(np.array([target]))
        assert (position.item(), is_match.item()) == (
            values.searchsorted(target),
            target in values,
        )


def test_bulk_lookups_decode_once_and_small_lookups_decode_partially(monkeypatch):
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 30, 20_000))
    sequence = EliasFano.build(values)
    decode_counts = []
    original_getitem = PackedInts.__getitem__

    def counting_getitem(packed, positions):
        decode_counts.append(len(positions))
        return original_getitem(packed, positions)

    monkeypatch.setattr(PackedInts, "__getitem__", counting_getitem)
    assert sequence.successor(values[:10])[0].tolist() == list(range(10))
    assert sum(decode_counts) < 100
    decode_counts.clear()
    for targets in (values, values[::2], values[::-3]):
        positions, is_match = sequence.successor(targets)
        assert is_match.all()
        assert sequence[positions].tolist() == targets.tolist()
    assert sum(decode_counts) == len(values)


def test_large_batch_of_mixed_width_varints_round_trips():
    rng = np.random.default_rng(1)
    values = rng.integers(-(2**63), 2**63, 100_000) >> rng.integers(0, 64, 100_000)
    encoded, end_offsets = encode_varints(values)
    assert end_offsets.tolist() == (np.flatnonzero(encoded < 128) + 1).tolist()
    assert decode_varints(encoded).tolist() == values.tolist()


@settings(database=None, deadline=None)
@given(NUMBERS)
def test_unique_with_inverse_matches_numpy_for_any_key_width(numbers):
    keys = np.array(numbers, np.int64)
    for actual, expected in zip(
        _unique_with_inverse(keys), np.unique(keys, return_inverse=True), strict=True
    ):
        assert actual.tolist() == expected.tolist()


def trigrams(text):
    tokens = (
        ["<begin text>"] * 2 + split_on_whitespace(lower_ascii(text)) + ["<end text>"]
    )
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Direct implementation of the interpolation formulas over in-memory n-gram counts."""

    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in (0, 1))
        self.contexts = Counter(ngram[start:2] for ngram in ngrams for start in (0, 1))
        self.words = Counter(ngram[2] for ngram in ngrams)
        self.tokens, self.mass = len(ngrams), len(ngrams) + len(self.words) + 1
        self.known = self.words + Counter({"<begin text>": len(texts)})

    def unigram(self, word):
        return (self.known[word] + 1) / self.mass

    def bigram(self, v, w):
        prior = 2.0 + 0.5 * self.tokens * self.unigram(v)
        return (self.counts[v, w] + prior * self.unigram(w)) / (
            self.contexts[v,] + prior
        )

    def prior(self, u, v):
        return 2.0 + 3.0 * self.tokens * self.unigram(u) * self.unigram(v)

    def probability(self, u, v, w):
        if v == "<begin text>":
            return self.bigram(v, w)
        prior = self.prior(u, v)
        return (self.counts[u, v, w] + prior * self.bigram(v, w)) / (
            self.contexts[u, v] + prior
        )

    def rounded_score(self, u, v, w):
        """Return the log10 probability, quantising the backoff and remaining factors separately."""
        backoff = 1 / (
            1 + (v != "<begin text>") * self.contexts[u, v] / self.prior(u, v)
        )
        factors = (backoff, self.probability(u, v, w) / backoff)
        return (
            sum(round(math.log10(x) * QUANTISATION_STEPS) for x in factors)
            / QUANTISATION_STEPS
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(n) for n in range(9)])
    for u, v, _ in trigrams(generate_text(1, 5) + " unseen ba"):
        total = sum(model.probability(u, v, w) for w in [*model.words, "any other"])
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("tokens_per_shard", "max_frequent"), [(10**6, 1000), (3000, 40)]
)
def test_scores_match_reference_model(spark, tmp_path, tokens_per_shard, max_frequent):
    path = f"{tmp_path}/the model"
    options = {"tokens_per_shard": tokens_per_shard, "max_frequent_words": max_frequent}
    train_language_model(documents(spark, TRAINING_ROWS), path, SMOOTHING, **options)
    model = load_language_model(spark, path)
    reference = ReferenceModel([row[1] for row in TRAINING_ROWS])
    assert model.unigrams.tokens == reference.tokens
    assert len(list(Path(path).glob("*.trie"))) == math.ceil(
        reference.tokens / tokens_per_shard
    )

    scored_rows = score_texts(documents(spark, SCORING_ROWS), model).collect()
    assert Counter({row.doc_id: row.n_texts for row in scored_rows}) == Counter(
        r[0] for r in SCORING_ROWS
    )
    for row in scored_rows:
        ngrams = [
            ngram
            for doc in SCORING_ROWS
            if doc[0] == row.doc_id
            for ngram in trigrams(doc[1])
        ]
        counts = [reference.words[w] for _, _, w in ngrams]
        assert (row.n_tokens, row.n_known) == (len(ngrams), np.count_nonzero(counts))
        add_one_score = sum(
            math.log10((count + 1) / reference.mass) for count in counts
        )
        assert row.unigram_score == pytest.approx(add_one_score, rel=1e-10)
        exact_score = sum(math.log10(reference.probability(*ngram)) for ngram in ngrams)
        assert row.score == sum(reference.rounded_score(*ngram) for ngram in ngrams)
        assert row.score == pytest.approx(
            exact_score, abs=len(ngrams) / QUANTISATION_STEPS
        )


def test_scores_are_independent_of_max_frequent_words(spark, tmp_path):
    # Synthetic words seen one to three times, and an unknown word, scored after unseen contexts.
    training_rows = [
        *TRAINING_ROWS,
        *((200 + n, f"rare{n} " * (1 + n % 3)) for n in range(30)),
    ]
    scoring_rows = [
        *SCORING_ROWS,
        (200, "x rare2"),
        (201, "x rare1"),
        (202, "x rare0"),
        (203, "x qzxv"),
    ]
    scoring_rows += [
        (204, " ".join(f"rare{n} rare{29 - n} qzxv{n} hot" for n in range(30)))
    ]
    scores = {}
    for limit in (0, 40, 1000):
        options = {"tokens_per_shard": 3000, "max_frequent_words": limit}
        path = f"{tmp_path}/model-{limit}"
        model = train_language_model(
            documents(spark, training_rows), path, SMOOTHING, **options
        )
        rows = score_texts(documents(spark, scoring_rows), model).collect()
        scores[limit] = {
            row.doc_id: (row.score, row.perplexity, row.n_known) for row in rows
        }
    assert scores[0] == scores[40] == scores[1000]
    seen_three_times, seen_twice, seen_once, unseen = (
        scores[40][doc_id][0] for doc_id in range(200, 204)
    )
    assert seen_three_times > seen_twice > seen_once > unseen


def test_skewed_bigram_is_distributed_across_shards(spark, tmp_path):
    input_df = documents(spark, [(1, SKEWED_BIGRAM_TEXT)])
    model = train_language_model(input_df, f"{tmp_path}/model", tokens_per_shard=1000)
    (block,) = iter_text_blocks(pa.array([SKEWED_BIGRAM_TEXT]))
    ids = model.unigrams.ids(block.words(NOT_SPACE).hashes())[:-1].reshape(-1, 3)
    shard_sizes = model.to_shards(Trigrams(*ids.T, np.ones(len(ids), np.int64)))[
        "size"
    ].to_pylist()
    assert max(shard_sizes) < sum(shard_sizes) / 4


def test_empty_model_assigns_probability_one(spark, tmp_path):
    model = train_language_model(documents(spark, []), f"{tmp_path}/model")
    scored_df = score_texts(documents(spark, [(1, "a b")]), model)
    assert collect_multiset(scored_df) == Counter([(1, 3, 0, 0.0, 0.0, 1.0, 1)])
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), f"{tmp_path}/model")
