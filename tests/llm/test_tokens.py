"""Test token IDs against whole-text tokenization and verify the token file layout."""

from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from flightlake.llm.text_blocks import BLOCK_BYTES
from flightlake.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from flightlake.llm.tokenization import Encoder, get_tokenizer_path
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
CHARACTERS = " \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000\u0301aAsté×жΣİ語😀19'.,!-<|>"
TEXTS = st.lists(
    st.none() | st.text(CHARACTERS, max_size=30) | st.text(max_size=9), max_size=6
)


@cache
def whole_text_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, text, end_id):
    return [
        *whole_text_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@cache
def forgetful_encoder(name):
    return Encoder(whole_text_tokenizer(name).to_str(), end_id=7, remembered_words=20)


def encode_texts(encoder, texts):
    blocks = encoder.encode(pa.array(["sliced off", *texts])[1:])
    return [ids for _, block in blocks for ids in block.to_pylist()]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=400, database=None, deadline=None)
@given(TEXTS)
def test_cached_word_encoding_matches_whole_text_tokenization(name, texts):
    assert forgetful_encoder(name).splits_at_words
    assert encode_texts(forgetful_encoder(name), texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_word_splitting_preserves_token_ids_across_code_points(name):
    texts = [f"a{char}. {char}\n{char}, b{char}c" for char in map(chr, range(0x3100))]
    assert encode_texts(forgetful_encoder(name), texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_preserves_row_order_when_text_exceeds_block_size():
    ids = encode_texts(
        forgetful_encoder(TOKENIZER_NAMES[0]), ["a", " the" * BLOCK_BYTES, None, "a"]
    )
    assert ids == [[64, 7], [262] * BLOCK_BYTES + [7], [7], [64, 7]]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_NAMES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str(), end_id=7)
    texts = ["One, two.\nThree", "", "four"]
    assert not encoder.splits_at_words
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(text).ids, 7] for text in texts
    ]


ROWS = [*((997 * n % 1000, generate_text(n)) for n in range(400)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(spark, tmp_path_factory, request):
    path = f"{tmp_path_factory.mktemp('tokens')}/corpus"
    layout = TokenFileLayout(request.param, row_group_bytes=4096, page_bytes=2048)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, ROWS),
            path,
            get_tokenizer_path(TOKENIZER_NAMES[1]),
            1,
            layout,
        )
    return path, request.param


def test_token_files_round_trip_in_id_order_with_contiguous_offsets(spark, written):
    rows = sorted(
        read_token_files(spark, written[0]).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == Counter(
        (row[0], *reference_token_ids(TOKENIZER_NAMES[1], row[1], 1)) for row in ROWS
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]

    all_tokens = [token for row in rows for token in row.token_ids]
    for start, stop in [
        (0, 1),
        (5000, 30_000),
        (len(all_tokens) - 9000, 10**9),
        (7, 7),
    ]:
        chunks = sorted(
            read_token_range(spark, written[0], start, stop).drop("doc_id").collect()
        )
        assert [token for chunk in chunks for token in chunk.token_ids] == all_tokens[
            start:stop
        ]


def test_token_files_use_configured_parquet_layout(written):
    path, encoding = written
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[encoding]
    footers = [
        pq.read_metadata(file) for file in Path(path, "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    assert all(group.column(0).has_column_index for group in row_groups)
    assert all(group.column(4).has_offset_index for group in row_groups)
    assert (
        sum(expected_encoding in group.column(4).encodings for group in row_groups)
        > len(row_groups) / 2
    )
