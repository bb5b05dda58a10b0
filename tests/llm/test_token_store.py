"""Round-trip tests for the token store's data files and index."""

import zlib
from itertools import accumulate
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from launchwatch.llm import queries, token_store
from launchwatch.llm.perfect_hash import PerfectHash
from launchwatch.llm.token_store import TokenStore, write_token_store
from launchwatch.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_sample_texts,
    random_sentences,
    tokenizer_path,
)
from tests.support import assert_rows_equal, create_df, sample_dir

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0.,!?#*|<>'sSJIİΣé1_-",
    "́",
    "̌",
    "̸",
    "'ll",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def by_word():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_NAME))
    return tokenizer, Encoder(tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
            max_size=30,
        ).map("".join),
        min_size=1,
    )
)
def test_word_cache_preserves_token_ids(by_word, texts):
    tokenizer, encoder = by_word
    token_ids, offsets = encoder(pa.array(texts))
    assert encoder.by_word
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_all_latin1_pairs_encode_correctly_under_cache_eviction(by_word, monkeypatch):
    monkeypatch.setattr("launchwatch.llm.tokenizing._SLOTS", 64)
    monkeypatch.setattr("launchwatch.llm.tokenizing._REMEMBERED_WORDS", 5000)
    tokenizer = by_word[0]
    characters = list(map(chr, range(256)))
    encoder = Encoder(tokenizer.to_str())
    for first in characters:
        text = " ".join(
            f"{first}{second} the{second}{first}s {second}" for second in characters
        )
        assert (
            encoder(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.column_stack(
        [np.arange(count) // 3 * 2**33 - 2**62, np.arange(count) % 3]
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash(keys)) == list(range(count))
    assert perfect_hash.bitmap.nbytes * 8 <= 4 * count + 512


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_NAME, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_store_round_trips_tokens_by_key(spark, tmp_path, name, end_id):
    docs = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *(random_sentences(seed, seed) for seed in range(60))]
    )
    rows = [*docs.items(), (5, "b"), (5, "a"), (5, "b"), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    store_dir = tmp_path / "store"
    input_df = documents(spark, [(*row, None, None) for row in rows])
    write_token_store(
        input_df, str(store_dir), tokenizer_path(name), end_id, keys_per_index=2
    )

    duplicate_id_rows = [(5, 0, "a"), (5, 1, "b"), (5, 2, "b")]
    expected_rows = sorted(
        [(doc_id, 0, text or "") for doc_id, text in docs.items()] + duplicate_id_rows
    )
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for *_, text in expected_rows
    ]
    store = TokenStore.open(store_dir.as_uri())
    assert_rows_equal(
        store.fetch(store.keys(spark)).drop("shard"),
        [
            (*row[:2], start, len(ids), np.array(ids, "<u4").tobytes())
            for row, ids, start in zip(
                expected_rows, token_ids, accumulate(map(len, token_ids), initial=0)
            )
        ],
    )
    assert [store.get(*row[:2]).tolist() for row in expected_rows] == token_ids
    payload = b"".join(path.read_bytes() for path in sorted(store_dir.glob("*.ids")))
    assert np.frombuffer(payload, store.id_type).tolist() == sum(token_ids, [])

    assert (
        all(store.get(doc_id) is None for doc_id in range(6, 500))
        and store.get(5, 3) is None
    )
    assert_rows_equal(
        store.fetch(create_df(spark, "doc_id int", zip([4, 5, None]))).select(
            "doc_id", "copy"
        ),
        [(5, 0)],
    )
    with pytest.raises(FileExistsError):
        write_token_store(input_df, str(store_dir), tokenizer_path(name), end_id)


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert queries.stored_tokens(documents(spark, []), str(tmp_path)).isEmpty()
    assert TokenStore.open(str(tmp_path)).get(1) is None


def test_sample_is_stored_in_doc_id_order(spark, by_word):
    docs = dict(sorted(read_sample_texts("sf0.001").items()))
    token_ids = [
        [*encoding.ids, 1]
        for encoding in by_word[0].encode_batch(
            list(docs.values()), add_special_tokens=False
        )
    ]
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in token_ids]
    expected = zip(
        docs, accumulate(map(len, token_ids), initial=0), map(len, token_ids), checksums
    )
    assert_rows_equal(
        queries.token_files(spark, sample_dir("sf0.001")).drop("copy"), expected
    )


def test_qualifies_schemeless_path_and_coalesces_nearby_reads(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, {doc_id: "some words" for doc_id in range(200)})
    store = write_token_store(
        docs,
        str(tmp_path / "my 100%"),
        tokenizer_path(queries.TOKENIZER_NAME),
        end_id=1,
    )
    assert (
        store.folder == f"file:{tmp_path}/my 100%"
        and (tmp_path / "my 100%" / "manifest.json").exists()
    )

    mock_file = MagicMock()
    mock_file.__enter__().read_at.side_effect = pa.BufferReader(
        np.arange(60_000, dtype="<u2").tobytes()
    ).read_at
    monkeypatch.setattr(
        token_store,
        "_file_system",
        lambda folder: (MagicMock(open_input_file=lambda _: mock_file), folder),
    )
    payloads = store._payloads(
        0, np.array([0, 2, 2, 9, 50_000]), np.array([2, 1, 1, 1, 2])
    )
    assert [ids.tolist() for ids in payloads] == [
        [0, 1],
        [2],
        [2],
        [9],
        [50_000, 50_001],
    ]
    assert mock_file.__enter__().read_at.call_count == 2
