"""Test the network's gradients and its accuracy on synthetic languages and held-out documents."""

import numpy as np
import pytest

from gaugeflow.llm import queries
from gaugeflow.llm.byte_gru import PADDING_ID, ByteGru
from gaugeflow.llm.language_id import identify_language, train_language_model
from tests.llm.support import corpus, random_text
from tests.support import assert_rows_equal, collect_sorted_rows, to_pandas

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"first": "abcdeé", "second": "uvwxyя"}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weight.astype(float) for weight in ByteGru.initial(3, 2, rng).weights())
    )
    byte_ids = rng.integers(4, size=(7, 5))
    labels = rng.integers(2, size=5)
    byte_ids[4:, 0] = PADDING_ID
    _, gradients = network.loss_and_gradient(byte_ids, labels)
    for weight, gradient in zip(network.weights(), gradients.weights()):
        perturbation = 1e-6 * rng.normal(size=weight.shape)
        losses = []
        for step in (1, -2, 1):
            weight += step * perturbation
            losses.append(network.loss_and_gradient(byte_ids, labels)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_byte_predictions_use_bidirectional_context():
    """Both classes contain the same bytes and differ only in byte order."""
    steps = np.arange(9)[:, None]
    byte_ids = np.hstack([(np.arange(3) + steps) % 3, (np.arange(3) - steps) % 3])
    labels = np.repeat([0, 1], 3)
    network = ByteGru.initial(8, 2, np.random.default_rng(0))
    network.train([(byte_ids, labels)] * 150, [0.03] * 150)
    assert (network.probabilities(byte_ids).argmax(axis=0) == labels).all()


def test_pools_over_full_text_and_marks_rows_without_letters_undetermined(
    spark, chance
):
    def make_text(language, word_count):
        return random_text(chance, word_count, ALPHABETS[language])

    examples = [
        (n, make_text(language, 12), language)
        for n in range(20)
        for language in ALPHABETS
    ]
    examples += [(None, None, "first"), (1, "123", "digits"), (2, "abc", None)]
    model = train_language_model(
        corpus(spark, examples, LABELLED_DOCUMENT_SCHEMA), steps=60
    )
    retrained_model = train_language_model(
        corpus(spark, examples[::-1], LABELLED_DOCUMENT_SCHEMA), steps=60
    )
    assert model.languages == ["first", "second"]
    assert np.array_equal(model.network.embedding, retrained_model.network.embedding)

    mixed_text = f"{make_text('first', 10_000)} {make_text('second', 30_000)}"
    rows = [(1, mixed_text), (None, make_text("first", 3).upper())]
    rows += [(2, None), (3, ""), (4, "1 + 2"), (4, "1 + 2")]
    predictions = identify_language(corpus(spark, rows), model)
    assert_rows_equal(
        predictions.selectExpr(
            "doc_id", "lang_pred", "score > 0.7", "round(shares.second, 2)"
        ),
        [(1, "second", True, 0.75), (None, "first", True, 0.0)]
        + [(doc_id, "und", False, None) for doc_id in (2, 3, 4, 4)],
    )


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(corpus(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert collect_sorted_rows(identify_language(corpus(spark, []), model)) == []
    assert_rows_equal(
        identify_language(corpus(spark, [(1, "a")]), model).select("lang_pred"),
        [["und"]],
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions = queries.languages(spark, data_dir).where("held_out")
    labelled_predictions = to_pandas(
        predictions.join(queries.read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert (labelled_predictions.lang_pred == labelled_predictions.lang).mean() >= 0.98
    assert labelled_predictions.score.between(0, 1).all()
