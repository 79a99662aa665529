import random
from functools import partial

import numpy as np
import pytest

from clickwake.llm.ordinal import CooMatrix, fit_cumulative_link
from clickwake.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    fit_severity,
    grade_severity,
)
from tests.llm import corpora
from tests.llm.corpora import documents, make_prose
from tests.support import to_multiset, frame

GRADES_SCHEMA = "doc_id bigint, grade int"

# Synthetic insults, keyed by the severity grade of documents that contain them.
INSULTS = {0: [], 1: ["grumble", "snarky"], 2: ["blorgish", "vexmouth"], 4: ["zargoth"]}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    benign_words = make_prose(0, 300).split()
    rows = []
    for doc_id in range(900):
        grade = rng.choice([0, 0, 0, 1, 2, 4])
        words = rng.choices(benign_words, k=rng.randint(5, 200))
        words += [f"{rng.choice(INSULTS[grade]).title()}!"] if grade else []
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), grade))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_df = frame(spark, "doc_id bigint, text string, grade int", corpus[:600])
    return fit_severity(
        train_df.drop("grade"), train_df.drop("text"), TrainingConfig(max_rows=500)
    )


def test_fit_cumulative_link_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((20_000, 4)) < 0.3
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = CooMatrix(
        *np.nonzero(features), np.ones(features.sum()), features.shape
    )
    fitted_params = fit_cumulative_link(sparse_features, labels, sparsity=1)
    np.testing.assert_allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.1
    )


def test_predicts_grades_of_held_out_documents(spark, corpus, model):
    holdout_df = frame(spark, "doc_id bigint, text string, truth int", corpus[600:])
    predictions = grade_severity(
        holdout_df, SeverityModel.from_json(model.to_json())
    ).toPandas()
    assert model.grades == [0, 1, 2, 4] and model.thresholds == sorted(model.thresholds)
    assert (predictions.grade == predictions.truth).mean() > 0.98
    assert (predictions.toxic == (predictions.truth > 0)).all()
    assert (predictions.expected_severity - predictions.truth).abs().mean() < 0.1


def test_handles_edge_case_texts_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = "calm " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, long_text),
        *[(4, f"{long_text}zargoth")] * 2,
    ]
    predictions_df = grade_severity(documents(spark, rows), model).select(
        "doc_id", "grade"
    )
    assert to_multiset(predictions_df) == to_multiset(
        [(1, 0), (2, 0), (None, 0), (3, 0), (4, 4), (4, 4)]
    )


def test_score_equal_to_threshold_gets_lower_grade(spark):
    predictions_df = grade_severity(
        documents(spark, ["x"]), SeverityModel([], [], [0, 2], [0.0])
    )
    assert to_multiset(predictions_df) == to_multiset([(0, "x", 1.0, 0, 0.5, False)])


def test_model_is_constant_with_fewer_than_two_valid_grades(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")])
    grades_df = frame(
        spark,
        GRADES_SCHEMA,
        [(1, 0), (1, 1), (2, 3), (3, 0), (4, None), (None, 0), (9, 0)],
    )
    constant_model = fit_severity(docs, grades_df)
    assert to_multiset(grade_severity(docs, constant_model).drop("doc_id", "text")) == {
        (3.0, 3, 1.0, True): 5
    }
    assert fit_severity(docs.limit(0), grades_df.limit(0)).grades == [0]


def test_predicts_class_priors_when_features_are_uninformative(spark):
    docs = documents(spark, ["a", "b", "c", ""])
    model = fit_severity(
        docs, frame(spark, GRADES_SCHEMA, [(0, 0), (1, 0), (2, 0), (3, 1)])
    )
    assert grade_severity(docs, model).first().toxic_probability == pytest.approx(
        0.25, abs=0.01
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, model):
    docs = documents(spark, ["snarky", None])
    operator = partial(grade_severity, model=model)
    corpora.assert_passes_columns_through(operator, docs)
    corpora.assert_handles_empty_input(operator, docs)
