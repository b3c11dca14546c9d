import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.llm import queries
from filmkin.llm.language import LanguageModel, fit_language_model, filter_by_language
from filmkin.llm.lattice import Lattice, Vocabulary
from filmkin.llm.words import normalize_letters
from tests.llm.corpus import FOREIGN_IDS, EDGE_CASE_ROWS, documents, generate_text

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "an ble ed he in on re st th",
    "bb": "sch ung ü ein ber",
    "cc": "ка ро ми на",
}

VOCABULARY = Vocabulary(
    [b" a", b"ab", b"ba", b"aba", b" ab", b"bb", "é".encode(), b"b a"]
)


def segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word and word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def identify_languages(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [tuple(row[0]) for row in docs.select(model.identify()).collect()]


@pytest.fixture(scope="module")
def model(spark, piece_tokenizer):
    rows = [
        (i, generate_text(i, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(10)
    ]
    dirty_rows = [
        (None, None, "aa"),
        (1, "123", "no letters"),
        (2, generate_text(0, 9), None),
        rows[0],
    ]
    return fit_language_model(documents(spark, rows + dirty_rows), piece_tokenizer)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(texts):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    words = [text.encode() for text in texts]
    likelihoods = []
    counts = np.zeros(len(VOCABULARY))
    for i, word in enumerate(words):
        paths = [
            (path, probs[path].prod(axis=0)) for path in segmentations(b" " + word)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, (i + 1) * prob[0] / likelihoods[-1][0])

    lattice = Lattice(VOCABULARY, words)
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    lattice_counts = lattice.expected_counts(
        np.log(probs[:, 0]), np.arange(len(words)) + 1
    )
    assert lattice_counts == pytest.approx(counts)


def test_long_word_is_scored_without_truncation():
    log_probs = np.full((len(VOCABULARY), 1), -2.0)
    lattice = Lattice(VOCABULARY, [b"x" * 10_000, b"x"])
    assert lattice.log_likelihoods(log_probs).tolist() == [[-20_002], [-4]]


def reference_log_likelihoods(model, text: str) -> np.ndarray:
    """Compute per-language log-likelihoods by running the forward algorithm on each word."""
    piece_log_probs = dict(zip(model.vocabulary.pieces, model.log_probs))
    total = 0
    for word in (f" {word}".encode() for word in text.lower().split()):
        forward = [0]
        for end in range(1, len(word) + 1):
            starts = (
                i
                for i in range(max(end - 48, 0), end)
                if word[i:end] in piece_log_probs
            )
            forward.append(
                np.logaddexp.reduce(
                    [forward[i] + piece_log_probs[word[i:end]] for i in starts]
                )
            )
        total += forward[-1]
    return total


def test_scores_match_reference_forward_algorithm_for_any_word_length(spark, model):
    # Two nearly identical languages make the score sensitive to tiny log-likelihood differences.
    noise = np.random.default_rng(0).normal(0, 1e-3, (len(model.vocabulary), 2))
    perturbed_model = LanguageModel(
        ("x", "y"), model.vocabulary, model.log_probs[:, :1] + noise
    )
    texts = [
        generate_text(5, 2000).replace(" ", ""),
        generate_text(6, 300).upper(),
        generate_text(7, 9, SYLLABLES["cc"]),
    ]
    assert len(texts[0]) > 10_000
    for text, prediction in zip(
        texts, identify_languages(spark, perturbed_model, texts)
    ):
        x, y = reference_log_likelihoods(perturbed_model, text)
        assert prediction == (
            "xy"[int(y > x)],
            pytest.approx(1 / (1 + np.exp(-abs(x - y))), abs=1e-3),
        )
    _, log_likelihoods = perturbed_model._memo.look_up(
        normalize_letters(pa.array(texts[:1]))
    )
    assert log_likelihoods.to_pylist() == [
        pytest.approx(reference_log_likelihoods(perturbed_model, texts[0]))
    ]


def test_language_is_identified_from_full_text(spark, model):
    mixed_text = f"{generate_text(1, 2000, SYLLABLES['bb'])} {generate_text(2, 30_000, SYLLABLES['cc'])}"
    texts = [
        generate_text(99, 8, syllables).upper() for syllables in SYLLABLES.values()
    ]
    predictions = identify_languages(spark, model, [*texts, mixed_text])
    assert model.languages == ("aa", "bb", "cc")
    assert [lang for lang, _ in predictions] == ["aa", "bb", "cc", "cc"]
    assert all(0.99 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined_and_ties_break_by_name(
    spark, model, piece_tokenizer
):
    assert (
        identify_languages(spark, model, [None, "", " ", "12 !? 😀 ́"])
        == [("und", 0.0)] * 4
    )
    tied_model = fit_language_model(
        documents(spark, [(1, "same", "y"), (2, "same", "x")]), piece_tokenizer
    )
    assert identify_languages(spark, tied_model, ["same"]) == [("x", 0.5)]


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = identify_languages(spark, model, [text for _, text in EDGE_CASE_ROWS])
    assert all(math.isfinite(score) for _, score in predictions)

    def expected_rows(*languages):
        scored_rows = (
            pair
            for pair in zip(docs.collect(), predictions)
            if pair[0].doc_id not in FOREIGN_IDS
        )
        return [
            row
            for row, (lang, score) in scored_rows
            if lang in languages and score >= 0.5
        ]

    assert filter_by_language(docs, model).collect() == expected_rows(*SYLLABLES)
    assert (
        filter_by_language(docs, model, ["aa"]).collect() == expected_rows("aa") != []
    )
    assert filter_by_language(documents(spark, []), model).collect() == []


def test_gibberish_and_unseen_languages_are_dropped(spark, model):
    # Syllables for gibberish and two synthetic languages that are not in the training data.
    unseen_syllables = ("q w x z k j v p", "ka lu mi ää yö tti", "λα μο πε τι")
    foreign_texts = [
        generate_text(n, n, syllables)
        for syllables in unseen_syllables
        for n in (10, 2000)
    ]
    clean_texts = [
        generate_text(100 + n, n, syllables)
        for syllables in SYLLABLES.values()
        for n in (1, 3, 10, 2000)
    ]
    clean_texts += [
        f"{generate_text(1, 300)} {generate_text(2, 200, SYLLABLES['cc'])}",
        f"{generate_text(3, 3)} Paris",
    ]
    assert all(
        score >= 0.5 for _, score in identify_languages(spark, model, foreign_texts[:4])
    )
    filtered_df = filter_by_language(
        documents(spark, enumerate(foreign_texts + clean_texts)), model
    )
    assert [row.text for row in filtered_df.collect()] == clean_texts


def test_model_fit_on_empty_input_predicts_undetermined(spark, piece_tokenizer):
    model = fit_language_model(documents(spark, []), piece_tokenizer)
    assert identify_languages(spark, model, ["word"]) == [("und", 0.0)]
    filtered_df = filter_by_language(
        documents(spark, [(1, "word"), (2, "12"), (3, None)]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_fit_rejects_too_many_languages(spark, piece_tokenizer):
    docs = documents(spark, [(i, "word", str(i)) for i in range(3)])
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(docs, piece_tokenizer, max_languages=2)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tables, stored_documents, tmp_path
):
    result = queries.identify_languages(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    held_out = [row for row in result if row.held_out]
    is_correct = [
        row.lang_pred == stored_documents[row.doc_id]["lang"] for row in held_out
    ]
    assert len(result) == len(stored_documents) and np.mean(is_correct) >= 0.98

    held_out_ids = {row.doc_id for row in held_out}
    rows = [
        (doc_id, doc["text"], "zz" if doc_id in held_out_ids else doc["lang"])
        for doc_id, doc in stored_documents.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    relabeled_result = queries.identify_languages(spark, str(tmp_path)).collect()
    assert {row[:3] for row in relabeled_result} == {row[:3] for row in result}
