"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files filmkin.zip corpus_pipeline.py --input TABLES --output FOLDER

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages but the last return complete rows of ``docs``, so any extra columns pass through.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from filmkin.llm import language, mixing, queries, simhash, toxicity
from filmkin.session import build_session
from filmkin.sources.store import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the stored labels and drop documents scoring 0.3 or higher.

    Null text is scored as an empty string. If there are no toxic labels, all rows are kept.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language is at least as likely as all the others combined.

    Candidate languages come from the stored corpus. Texts that are null, contain no letters or
    match no candidate are dropped. The document's own ``lang`` column is ignored.
    """
    return language.filter_by_language(
        docs, queries.train_language_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping each group's smallest ``doc_id`` (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights; null counts as a source.

    A document appears at most twice in the output, with the same ``doc_id``.
    """
    return mixing.mix(docs, queries.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 2048 tokens.

    Returns one row per document segment, with its ``token_ids``, ``sequence_id`` and ``offset``
    within the sequence.
    """
    return queries.build_packing_manifest(queries.build_training_sequences(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    If ``output_dir`` is omitted, results go to a new directory under ``spark.checkpoint.dir``.
    """
    output = Output(spark, output_dir)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.publish(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, metavar="FOLDER")
    parser.add_argument("--output", required=True, metavar="FOLDER")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input, arguments.output)


if __name__ == "__main__":
    main()
