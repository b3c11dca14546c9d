from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmkin.llm import queries
from filmkin.llm.token_counts import CACHE_TABLE, count_tokens
from filmkin.sources.store import Output
from tests.llm.corpus import EDGE_CASE_ROWS, documents, library_encoder
from tests.support import SimulatedJobFailure, fail_before_write


def reference_token_counts(rows, tokenizer_name=queries.PIECE_TOKENIZER):
    encode = library_encoder(tokenizer_name)
    return Counter(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )


def collect_token_counts(spark, rows, tokenizer, cache_dir=None):
    return Counter(
        map(tuple, count_tokens(documents(spark, rows), tokenizer, cache_dir).collect())
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, *((i, "a copy") for i in range(30))], []]
)
def test_token_counts_match_library_encoder(spark, piece_tokenizer, hot_above, rows):
    hot_above(5)
    assert collect_token_counts(spark, rows, piece_tokenizer) == reference_token_counts(
        rows
    )


def test_invalid_utf8_bytes_are_replaced(spark, piece_tokenizer):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS string) AS text"
    )
    actual = Counter(map(tuple, count_tokens(docs, piece_tokenizer).collect()))
    assert actual == reference_token_counts([(0, "a�b")])


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, piece_tokenizer, word_tokenizer, tmp_path
):
    cache = Output(spark, tmp_path).table(CACHE_TABLE)
    first_batch = [(1, "old text"), (2, "old text"), (3, None), (4, "")]
    second_batch = [*first_batch, (5, "A new one"), (6, "A new one")]
    for rows, expected_cache_size in (
        (first_batch, 2),
        (second_batch, 3),
        (second_batch, 3),
    ):
        assert collect_token_counts(
            spark, rows, piece_tokenizer, tmp_path
        ) == reference_token_counts(rows)
        assert cache.read().count() == expected_cache_size
    assert cache.last_number() == 1

    word_token_counts = collect_token_counts(
        spark, second_batch, word_tokenizer, tmp_path
    )
    assert word_token_counts == reference_token_counts(
        second_batch, queries.WORD_TOKENIZER
    )
    assert cache.read().count() == 6

    cache.replace(cache.read().withColumn("n_tokens", F.lit(77).cast("bigint")))
    assert collect_token_counts(spark, first_batch[:1], piece_tokenizer, tmp_path) == {
        (1, 8, 77): 1
    }


def test_cache_remains_usable_after_job_failure(spark, piece_tokenizer, tmp_path):
    rows = [(1, "old text"), (2, "new text")]
    collect_token_counts(spark, rows[:1], piece_tokenizer, tmp_path)
    with fail_before_write(CACHE_TABLE, 1), pytest.raises(SimulatedJobFailure):
        collect_token_counts(spark, rows, piece_tokenizer, tmp_path)
    assert collect_token_counts(
        spark, rows, piece_tokenizer, tmp_path
    ) == reference_token_counts(rows)


def test_document_tokens_are_counted_without_truncation(
    spark, tables, stored_documents
):
    result = queries.count_document_tokens(spark, tables).collect()
    expected = reference_token_counts(
        (doc_id, row["text"]) for doc_id, row in stored_documents.items()
    )
    assert Counter(row[:3] for row in result) == expected
    assert all(row.over_limit == (row.n_tokens > 4096) for row in result)
    assert any(row.over_limit for row in result)
