"""Queries that apply the corpus operators to the stored tables with production settings.

Tables are stored in one directory as ``<name>.parquet``: ``documents (doc_id, text, lang, source)``,
``labels (doc_id, toxic)`` and ``embeddings (vec_id, embedding)``. Tokenizer files are read from
``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.llm import (
    jaccard,
    language,
    licenses,
    mixing,
    packing,
    search,
    simhash,
    token_counts,
    toxicity,
    whitening,
)
from filmkin.llm.columns import in_fold, word_count
from filmkin.llm.tokenizer import Tokenizer
from filmkin.workspace import spill

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

SEQUENCE_LENGTH = 2048
END_ID = 1
TOKEN_LIMIT = 4096
MIXTURE = mixing.MixtureConfig(weights=(5, 2, 1), share=1.5, max_rate=2)

# The holdout fold excluded from each model's training data, as (fold, number of folds).
TOXICITY_HOLDOUT = (2, 4)
LANGUAGE_HOLDOUT = (1, 3)

# License phrases whose exact-match positions are reported.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table with all its columns."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def train_toxicity_model(
    spark: SparkSession, tables_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the stored labels, excluding the holdout fold."""
    train_labels = read(spark, tables_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_toxicity_model(
        read(spark, tables_dir, "documents"), train_labels
    )


def train_language_model(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> language.LanguageModel:
    """Train the language identification model on the stored documents, excluding the holdout fold."""
    train_docs = read(spark, tables_dir, "documents").filter(
        ~in_fold(*LANGUAGE_HOLDOUT)
    )
    return language.fit_language_model(
        train_docs, Tokenizer.load(PIECE_TOKENIZER, tokenizer_dir)
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 token ids, with their boundary records."""
    tokenizer = Tokenizer.load(WORD_TOKENIZER, tokenizer_dir)
    return packing.pack(docs, tokenizer, length=SEQUENCE_LENGTH, end_id=END_ID)


def build_packing_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per document segment with its position, token ids and their CRC-32."""
    return packing.pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def pack_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the manifest without token ids."""
    sequences = build_training_sequences(
        read(spark, tables_dir, "documents"), tokenizer_dir
    )
    return build_packing_manifest(sequences).drop("token_ids")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` flags the evaluation rows."""
    return (
        read(spark, tables_dir, "documents")
        .select(
            "doc_id",
            in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
            train_toxicity_model(spark, tables_dir).score().alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def identify_languages(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language; ``held_out`` flags the evaluation rows."""
    prediction = train_language_model(spark, tables_dir, tokenizer_dir).identify()
    return (
        read(spark, tables_dir, "documents")
        .select(
            "doc_id",
            in_fold(*LANGUAGE_HOLDOUT).alias("held_out"),
            prediction.alias("found"),
        )
        .select(
            "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
        )
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def count_document_tokens(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 4096-token context limit."""
    tokenizer = Tokenizer.load(PIECE_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        read(spark, tables_dir, "documents"), tokenizer, cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license notices and the positions of exact base phrase matches."""
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    return licenses.scan_license_notices(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.to_json("matches").alias("spans"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents and report the number of words each contributes as ``taken``."""
    doc_sizes = spill(
        read(spark, tables_dir, "documents").select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "source",
            word_count().alias("size"),
        )
    )
    rates = mixing.compute_sampling_rates(doc_sizes, MIXTURE, F.col("size"))
    resampled = mixing.resample_documents(doc_sizes, rates)
    sampled_sizes = resampled.groupBy("row_id").agg(F.sum("size").alias("taken"))
    return (
        mixing.with_sampling_rates(doc_sizes, rates)
        .select("row.row_id", "row.doc_id", "row.size", "source_size", "target")
        .join(sampled_sizes, "row_id", "left")
        .drop("row_id")
        .fillna({"taken": 0})
    )


def load_quantized_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``(vec_id, vector)`` quantized to steps of 1/256; non-finite vectors become null."""
    return read(spark, tables_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each id that is a multiple of 50."""
    vectors = load_quantized_embeddings(spark, tables_dir)
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each vector onto the top four principal components of the deduplicated vectors.

    Returns one row per vector and component. ``explained`` is the component's explained variance
    ratio, and ``identity_error`` measures the whitening error.
    """
    vectors = load_quantized_embeddings(spark, tables_dir)
    distinct_vectors = whitening.deduplicate_vectors(vectors)
    model = whitening.fit_whitening(distinct_vectors, components=4)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        vectors.select("vec_id", model.transform().alias("found"))
        .select(
            "vec_id",
            "found.deviation",
            F.posexplode("found.whitened").alias("i", "whitened"),
        )
        .select(
            "vec_id",
            (F.col("i") + 1).alias("component"),
            F.lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("i")].alias("explained"),
            F.lit(model.identity_error(distinct_vectors)).alias("identity_error"),
        )
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its Jaccard similarity group."""
    return jaccard.assign_similarity_groups(read(spark, tables_dir, "documents"))
