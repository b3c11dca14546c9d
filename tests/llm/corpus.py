"""Small test corpora and plain Python reference implementations of the operators."""

import os
import random
import re
from functools import cache

import pyarrow as pa
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from tests.support import find_connected_components

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row columns key draw rate copy place score found fingerprint first leader label matches "
    "content_digest n_tokens token_ids terms toxic size target weight position turns hash a.b"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "an ble ed he in on re st th"
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Synthetic edge cases: null, blank, unusual whitespace, non-Latin scripts and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "It's 42,\tisn't it?\nYes\x1cno maybe so.",
    "ÉCOLE Straße ΟΔΟΣ İstanbul é ́x 日本語のテキスト 😀\x00",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk>",
    "123 456 !!!",
    "x" * 9_000,
    generate_text(0, 30_000),
]

# Ids of the edge case texts that have many letters but match none of the synthetic languages.
FOREIGN_IDS = [5, 6, 7, 9]

# One row per edge case text, followed by null ids, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1, 40)),
    (None, None),
    (50, generate_text(2, 40)),
    (50, generate_text(2, 40)),
    (50, generate_text(3, 40)),
    (-(2**63), generate_text(4, 40)),
]


def table(
    spark, rows, columns: dict[str, pa.DataType], add_clashing_columns: bool = True
):
    """Build a DataFrame, padding short rows with nulls and optionally adding clashing columns."""
    records = [dict(zip(columns, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))
    extra_columns = [
        F.lit(name).alias(name) for name in CLASHING_NAMES if name not in columns
    ]
    return df.select("*", *extra_columns) if add_clashing_columns else df


def documents(spark, rows):
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    string_columns = dict.fromkeys(("text", "lang", "source"), pa.string())
    return table(spark, rows, {"doc_id": pa.int64(), **string_columns})


def labels(spark, rows):
    return table(spark, rows, {"doc_id": pa.int64(), "toxic": pa.int32()})


def uses_python(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))


@cache
def library_encoder(name: str):
    """Return a function that encodes a whole text directly with the tokenizer's library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, radius: int) -> dict[int, set[int]]:
    """Find connected components of unsigned fingerprints by all-pairs Hamming distance."""
    nodes = sorted(set(fingerprints))
    edges = (
        (a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= radius
    )
    return find_connected_components(nodes, edges)
