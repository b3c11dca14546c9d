import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.llm import queries
from filmkin.llm.packing import pack, pieces
from filmkin.llm.tokenizer import Tokenizer, serialize_token_ids
from filmkin.llm.words import WordMemo
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    library_encoder,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x85'sSJé.,_Σ1<|>\u0301\u030c",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def ids_of(text):
    return [*library_encoder(queries.WORD_TOKENIZER)(text), 1]


def unpacked(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER, queries.PIECE_TOKENIZER, "byte_bpe_50k.json"]
)
def test_token_ids_match_library_encoder(name):
    encoded = Tokenizer.load(name).encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist()
    assert list(map(unpacked, encoded)) == list(
        map(library_encoder(name), EDGE_CASE_TEXTS[1:])
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    encoded = word_tokenizer._by_word.encode(pa.array(texts, pa.string())).to_pylist()
    assert [[*unpacked(data), 1] for data in encoded] == list(map(ids_of, texts))


def test_full_cache_keeps_oldest_entries_and_returns_correct_results():
    compute_counts = Counter()

    def reverse(words):
        compute_counts.update(words.to_pylist())
        return pc.utf8_reverse(words)

    cache = WordMemo(reverse, capacity=50)
    for text in ("ab cd ef", "", " gh ij", "ab ij ab"):
        words, results = cache.look_up(pa.array([text]))
        assert results.take(words.index).to_pylist() == [
            word[::-1] for word in text.split()
        ]
    assert (compute_counts["ab"], compute_counts["ij"]) == (1, 2)


@pytest.mark.parametrize("length", [7, 2048])
def test_packed_sequences_match_concatenated_documents(spark, word_tokenizer, length):
    rows = [*EDGE_CASE_ROWS, *((100 + i, generate_text(i, i)) for i in range(40))]
    packed_df = pack(
        documents(spark, rows), word_tokenizer, length=length, end_id=1, pad_id=9
    )
    sequences = sorted(packed_df.collect())
    expected_ids = [token for _, text in rows for token in ids_of(text)]

    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(expected_ids) // length))
    )
    assert {row.n_tokens for row in sequences[:-1]} == {length}
    actual_ids = unpacked(b"".join(row.token_ids for row in sequences))
    assert actual_ids[: len(expected_ids)] == expected_ids and set(
        actual_ids[len(expected_ids) :]
    ) <= {9}

    sizes = [(doc_id, len(ids_of(text))) for doc_id, text in rows]
    expected_positions = [
        (doc_id, i, size) for doc_id, size in sizes for i in range(size)
    ]
    actual_positions = {
        row.sequence_id * length + offset + i: (doc_id, start + i, doc_tokens)
        for row in sequences
        for offset, size, doc_id, start, doc_tokens in row.boundaries
        for i in range(size)
    }
    assert actual_positions == dict(enumerate(expected_positions))
    assert sum(piece.length for row in sequences for piece in row.boundaries) == len(
        expected_ids
    )


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(3, [1, 1, 1, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, word_tokenizer, n_rows, expected
):
    docs = documents(spark, [(i, None) for i in range(n_rows)]).repartition(3)
    (sequence,) = pack(docs, word_tokenizer, length=6, end_id=1, pad_id=9).collect()
    assert (sequence.n_tokens, unpacked(sequence.token_ids)) == (n_rows, expected)


def test_empty_input_returns_no_sequences(spark, word_tokenizer):
    assert (
        pieces(pack(documents(spark, []), word_tokenizer, length=8, end_id=1)).collect()
        == []
    )


def test_manifest_covers_each_document_exactly_once(spark, tables, stored_documents):
    pieces_by_doc = defaultdict(list)
    for piece in queries.pack_documents(spark, tables).collect():
        pieces_by_doc[piece.doc_id].append(piece)
    assert pieces_by_doc.keys() == stored_documents.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = ids_of(stored_documents[doc_id]["text"])
        start = 0
        for piece in sorted(doc_pieces):
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                serialize_token_ids(ids[start : start + piece.length])
            )
            assert piece.offset + piece.length <= 2048
            start += piece.length
        assert start == len(ids)
