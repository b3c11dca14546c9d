import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from filmkin.llm import queries
from filmkin.llm.factorization import FactorizationMachine, TrainingConfig
from filmkin.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text

# Synthetic insults and group names.
INSULTS = ("blorg", "snarf")
GROUPS = ("zibbers", "quomps")


def collect_scores(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts)).select(model.score()).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1000 + n, f"{generate_text(n, 30)} {'blorg' * (n % 5 == 0)}")
        for n in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    dirty_labels = [
        (None, 1),
        (1001, None),
        (1000, 1),
        (1000, 0),
        (77777, 1),
        (0, 0),
        (50, 0),
    ]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows + dirty_labels),
    )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(
        np.array(0.2), rng.normal(size=5), rng.normal(size=(5, 3)) / 2
    )
    features = rng.integers(2, size=(9, 5)).astype(float)
    y_true = rng.integers(2, size=9)
    for row, prob in zip(features, machine.probabilities(features)):
        active = np.flatnonzero(row)
        interactions = sum(
            machine.factors[i] @ machine.factors[j] for i, j in combinations(active, 2)
        )
        assert prob == pytest.approx(
            1 / (1 + np.exp(-0.2 - machine.weights[active].sum() - interactions))
        )

    def loss():
        return -np.log(np.abs(1 - y_true - machine.probabilities(features))).mean()

    gradient = machine._gradients(features, y_true)[2][1, 2]
    initial_loss = loss()
    machine.factors[1, 2] += 1e-6
    assert (loss() - initial_loss) / 1e-6 == pytest.approx(gradient, rel=1e-3)


@pytest.mark.parametrize("n_words", [20, 250])
def test_learns_term_interactions_when_no_single_term_is_predictive(spark, n_words):
    rng = random.Random(1)
    term_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    texts = [
        f"{INSULTS[i]} {generate_text(n, n_words)} {GROUPS[g]}"
        for n, (i, g) in enumerate(term_pairs)
    ]
    y_true = [int(i == g) for i, g in term_pairs]
    training_data = documents(spark, list(enumerate(texts[:1000]))), labels(
        spark, enumerate(y_true)
    )

    def compute_accuracy(config):
        scores = collect_scores(
            spark, fit_toxicity_model(*training_data, training=config), texts[1000:]
        )
        return np.mean(
            [(score >= 0.5) == label for score, label in zip(scores, y_true[1000:])]
        )

    assert compute_accuracy(TrainingConfig()) >= 0.98
    assert compute_accuracy(TrainingConfig(factors=0)) <= 0.65


@pytest.mark.parametrize("n_words", [20, 250])
def test_learns_interactions_between_rare_terms(spark, n_words):
    # Each of the four terms occurs in 4% of the texts. Half of those are toxic, same as the base rate.
    term_pairs = [(n % 2, n // 2 % 2) for n in range(420)]
    paired_texts = [
        f"{INSULTS[i]} {generate_text(n, n_words)} {GROUPS[g]}"
        for n, (i, g) in enumerate(term_pairs)
    ]
    other_texts = [
        f"{generate_text(500 + n, n_words + 1)} {('fumble', 'grawk')[n % 2]}"
        for n in range(3680)
    ]
    y_true = [n % 2 for n in range(len(other_texts))] + [
        int(i == g) for i, g in term_pairs
    ]
    docs = documents(spark, enumerate(other_texts + paired_texts[:-100]))
    fitted = fit_toxicity_model(docs, labels(spark, enumerate(y_true)))
    rare_terms = {xxhash.xxh32_intdigest(word) for word in INSULTS + GROUPS}
    interaction_terms = fitted.terms[: len(fitted.machine.factors) // 2].view(np.uint32)
    assert rare_terms <= set(interaction_terms) and len(interaction_terms) < 20
    scores = collect_scores(spark, fitted, paired_texts[-100:])
    assert (
        np.mean(
            [(score >= 0.5) == label for score, label in zip(scores, y_true[-100:])]
        )
        >= 0.98
    )


def test_distinguishes_repeated_term_from_single_occurrence(spark):
    texts = [generate_text(n, 30) + " blorg" * (n % 3) for n in range(600)]
    y_true = [int(n % 3 == 2) for n in range(600)]
    fitted = fit_toxicity_model(
        documents(spark, enumerate(texts[:510])), labels(spark, enumerate(y_true))
    )
    assert [
        int(score >= 0.3) for score in collect_scores(spark, fitted, texts[510:])
    ] == y_true[510:]


def test_feature_selection_is_not_biased_by_long_toxic_texts(spark):
    # Each insult occurs in only half of the toxic texts, while many neutral words occur in all.
    toxic_texts = [generate_text(n, 3000) + f" {INSULTS[n % 2]}" * 4 for n in range(40)]
    texts = toxic_texts + [generate_text(n, 30) for n in range(40, 2040)]
    labels_df = labels(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    docs = documents(spark, enumerate(texts))
    fitted = fit_toxicity_model(docs, labels_df, telling_terms=200, common_terms=0)
    assert {xxhash.xxh32_intdigest(word) for word in INSULTS} <= set(
        fitted.terms.view(np.uint32)
    )


def test_insult_is_detected_regardless_of_position(spark, model):
    long_text = generate_text(7, 50_000)
    clean_score, *toxic_scores = collect_scores(
        spark, model, [long_text, f"{long_text} «BLORG»!", "a blorgish thing"]
    )
    assert clean_score < 0.3 <= min(toxic_scores)


def reference_score(model, text: str) -> float:
    words = text.lower().split()
    machine = model.machine
    term_counts = Counter(
        map(xxhash.xxh32_intdigest, words + [f"{w[:5]}-" for w in words if len(w) > 4])
    )
    term_index = {
        term: i for i, term in enumerate(model.terms.view(np.uint32).tolist())
    }
    feature_ids = [
        2 * term_index[t] + i
        for t in term_counts.keys() & term_index
        for i in range(min(term_counts[t], 2))
    ]
    buckets = list(
        {2 * len(term_index) + term % 2**15 for term in term_counts.keys() - term_index}
    )
    factors = [machine.factors[i] for i in feature_ids if i < len(machine.factors)]
    interactions = sum(a @ b for a, b in combinations(factors, 2))
    hashed_weight = machine.weights[buckets].sum() / math.sqrt(
        len(feature_ids) + len(buckets) or 1
    )
    return 1 / (
        1
        + math.exp(
            -machine.bias
            - machine.weights[feature_ids].sum()
            - hashed_weight
            - interactions
        )
    )


def test_scores_match_reference_and_drop_threshold_is_inclusive(spark, model):
    texts = [
        "",
        "An",
        *(generate_text(n, 9 * n) + " Blorg" * (n % 3) for n in range(30)),
    ]
    scores = collect_scores(spark, model, texts)
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-4
    )
    single_doc_df = documents(spark, [(1, texts[1])])
    assert [
        drop_toxic(single_doc_df, model, t).count()
        for t in (scores[1], scores[1] * 1.0001)
    ] == [0, 1]


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (60, "Blorg."), (60, "Blorg.")])
    assert all(0 <= row[0] <= 1 for row in docs.select(model.score()).collect())
    assert drop_toxic(docs, model).collect() == docs.collect()[:-2]
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(3, 0)], [(3, None)]])
def test_scores_are_zero_without_positive_labels(spark, marks):
    model = fit_toxicity_model(documents(spark, EDGE_CASE_ROWS), labels(spark, marks))
    assert collect_scores(spark, model, [None, "blorg"]) == [0, 0]


def test_model_fit_without_terms_predicts_base_rate(spark):
    docs = documents(spark, [(n, None) for n in range(4)])
    model = fit_toxicity_model(docs, labels(spark, enumerate([1, 0, 0, 0])))
    assert collect_scores(spark, model, [None, "blorg"]) == pytest.approx(
        [0.25, 0.25], abs=0.03
    )


def test_held_out_precision_and_recall_are_high_without_label_leakage(
    spark, data_dir, tmp_path
):
    tables = data_dir / "sf0.1"
    stored_labels = pq.read_table(tables / "labels.parquet").to_pydict()
    label_by_id = dict(zip(stored_labels["doc_id"], stored_labels["toxic"]))
    result = sorted(queries.score_toxicity(spark, str(tables)).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    labeled_rows = [row for row in result if row.doc_id in label_by_id]
    outcomes = [
        (row.predicted, label_by_id[row.doc_id]) for row in labeled_rows if row.held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((1, 0)))

    (tmp_path / "documents.parquet").symlink_to(tables / "documents.parquet")
    flipped_labels = [
        (row.doc_id, label_by_id[row.doc_id] ^ row.held_out) for row in labeled_rows
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(queries.score_toxicity(spark, str(tmp_path)).collect()) == result
