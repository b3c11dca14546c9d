"""Cached token counting, so that a tokenizer never encodes the same text twice.

The cache is a table of ``(tokenizer_digest, content_digest, n_tokens)``. Each run joins its content
digests to the cache, encodes the deduplicated cache misses, and appends their counts in one atomic
write. Changing the tokenizer file or library version changes the digest, so counts are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.llm.columns import sanitize_text
from filmkin.llm.tasks import map_texts
from filmkin.llm.tokenizer import Tokenizer
from filmkin.operators.skew import look_up
from filmkin.sources.store import Output, Table
from filmkin.workspace import spill, spill_counted

CACHE_TABLE = "token_counts"


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_dir: str | None = None
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``, using the cache.

    Runs with the same ``cache_dir`` share cached counts; if it is omitted, a new cache is created
    in the shared directory. Content is normalised only in ways that cannot change a count: null
    text is treated as empty (zero bytes and tokens), and invalid UTF-8 is repaired. Texts are never
    truncated. Rows with a null or duplicate ``doc_id`` each get their own count. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    cache = Output(docs.sparkSession, cache_dir).table(CACHE_TABLE)
    contents_df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "content_digest", F.unhex(F.sha2("text", 256))
    )
    digests_df = spill(
        contents_df.select(
            "doc_id", F.octet_length("text").cast("bigint"), "content_digest"
        ).toDF("doc_id", "n_bytes", "content_digest")
    )

    # Duplicates within a task are dropped map-side, before any text is shuffled.
    deduplicated_df = contents_df.drop("doc_id").dropDuplicates(["content_digest"])
    if cache.exists():
        lookup_keys_df = digests_df.select("content_digest").distinct()
        misses_df, n_misses = spill_counted(
            lookup_keys_df.join(
                _read_cached_counts(cache, tokenizer), "content_digest", "left_anti"
            )
        )
        if n_misses:
            _append_counts(
                cache,
                tokenizer,
                deduplicated_df.join(misses_df, "content_digest", "left_semi"),
            )
    else:
        _append_counts(cache, tokenizer, deduplicated_df)
    counts_df = look_up(
        digests_df, _read_cached_counts(cache, tokenizer), "content_digest"
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(cache: Table, tokenizer: Tokenizer) -> DataFrame:
    """Return one count per content digest, even if concurrent runs appended duplicates."""
    cached_df = cache.read().filter(
        F.col("tokenizer_digest") == tokenizer.version_digest
    )
    return cached_df.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def _append_counts(cache: Table, tokenizer: Tokenizer, contents_df: DataFrame) -> None:
    cache.append(
        contents_df.select(
            F.lit(tokenizer.version_digest).alias("tokenizer_digest"),
            "content_digest",
            map_texts(tokenizer.count, "bigint").alias("n_tokens"),
        )
    )
