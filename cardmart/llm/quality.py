"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, COLT 1998).

For each fault, such as low-quality or toxic text, one classifier uses a document's content and another its
metadata. Spark scores all unlabeled documents with both, and each view's confident predictions become pseudo-labels
for the other. After a few rounds, the two calibrated views are blended into one probability.

Calibration uses held-out ground-truth labels. A view with no signal for a fault therefore stays near the base
rate and gets no weight in the blend.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    tanh,
    when,
    xxhash64,
)

from cardmart.llm.batches import map_batches
from cardmart.llm.corpus import stores_result
from cardmart.llm.linear_models import (
    LinearModel,
    SparseVectors,
    fit_platt_scaling,
    fit_classifier,
)
from cardmart.llm.quality_views import CONTENT, METADATA, VIEWS, extract_feature_views
from cardmart.sources.scratch import materialize

NUM_FOLDS = 3
STUDENT_VIEW = {CONTENT: METADATA, METADATA: CONTENT}


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings.

    `max_labeled` and `max_pseudo_labeled` cap only the training set; all other steps cover every document.
    """

    max_labeled: int = 8_000
    max_pseudo_labeled: int = 6_000
    exchanges: int = 3
    min_confidence: float = 0.98


class ViewModel(NamedTuple):
    """A calibrated classifier and its out-of-fold log-odds for each of the ground-truth `labels`."""

    classifier: LinearModel
    held_out: np.ndarray
    labels: np.ndarray


UNTRAINED_MODEL = ViewModel(
    LinearModel(np.zeros(0, int), np.zeros(0), 0.0), np.zeros(0), np.zeros(0, bool)
)


@stores_result
def score_documents(
    docs: DataFrame,
    faults: DataFrame,
    fields: Sequence[str] = ("source", "lang"),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each document's probability of every fault, and a `keep` flag that is true if none exceeds 0.5.

    `faults` labels a subset of the documents, with a `doc_id` and one boolean column per fault. For a fault `f`,
    the result has the blended `f_score` and the per-view `f_content` and `f_metadata`. `fields` lists the columns
    of `docs` that the metadata view may use; missing columns are skipped.

    Null labels are treated as unlabeled, and conflicting labels for a document resolve to true. Labels for unknown
    documents are ignored. If the labels have only one class, all documents get that class; with no labels, all
    are kept. Null text is scored as empty. Rows with a null id are dropped, duplicate ids are scored once, and
    other columns are ignored.
    """
    fault_names = [name for name in faults.columns if name != "doc_id"]
    views = materialize(
        extract_feature_views(
            docs, [field for field in fields if field in docs.columns]
        )
    )
    labels = (
        faults.groupBy("doc_id")
        .agg(*[bool_or(name).alias(name) for name in fault_names])
        .dropna("all", subset=fault_names)
    )
    labels = materialize(labels.join(views, "doc_id", "left_semi"))
    sample = (
        labels.orderBy(xxhash64("doc_id"))
        .limit(training.max_labeled)
        .unpivot("doc_id", fault_names, "fault", "label")
    )
    view_labels = sample.dropna().withColumn("pupil", explode(lit(list(VIEWS))))
    examples = materialize(_build_training_examples(view_labels, views, real=True))

    models = dict.fromkeys(product(fault_names, VIEWS), UNTRAINED_MODEL) | _fit_views(
        examples
    )
    for iteration in range(1, training.exchanges + 1):
        unlabeled = _predict_log_odds(views, models).join(labels, "doc_id", "left_anti")
        max_samples = training.max_pseudo_labeled * iteration // training.exchanges
        pseudo_labels = sample_pseudo_labels(
            unlabeled, fault_names, training.min_confidence, max_samples
        )
        models |= _fit_views(
            examples.unionByName(
                _build_training_examples(pseudo_labels, views, real=False)
            )
        )

    scores = {}
    for fault in fault_names:
        blend = fit_platt_scaling(
            [models[fault, view].held_out for view in VIEWS],
            models[fault, CONTENT].labels,
        )
        view_scores = {f"{fault}_{view}": col(f"{fault}_{view}") for view in VIEWS}
        weighted = [
            log_odds * weight
            for log_odds, weight in zip(view_scores.values(), blend.weights.tolist())
        ]
        scores |= {f"{fault}_score": sum(weighted, lit(blend.bias)), **view_scores}
    keep = greatest(lit(0.0), *[scores[f"{fault}_score"] for fault in fault_names]) == 0
    probabilities = [
        ((1 + tanh(log_odds / 2)) / 2).alias(name) for name, log_odds in scores.items()
    ]
    return _predict_log_odds(views, models).select(
        "doc_id", keep.alias("keep"), *probabilities
    )


def fit_view(examples: pa.Table) -> ViewModel:
    """Fit one view on all its examples (`features`, `label`) and calibrate it on the ground-truth (`real`) ones."""
    examples = examples.sort_by([("real", "descending"), ("doc_id", "ascending")])
    features = examples["features"].combine_chunks()
    labels = examples["label"].to_numpy()
    true_labels = labels[examples["real"].to_numpy()]

    held_out = np.zeros(len(true_labels))
    for test_indices in np.array_split(
        np.random.default_rng(0).permutation(len(true_labels)), NUM_FOLDS
    ):
        train_indices = np.delete(np.arange(len(labels)), test_indices)
        classifier = fit_classifier(
            SparseVectors.of(features.take(train_indices)), labels[train_indices]
        )
        held_out[test_indices] = classifier.log_odds(
            SparseVectors.of(features.take(test_indices))
        )

    _, [slope], intercept = fit_platt_scaling([held_out], true_labels)
    columns, weights, bias = fit_classifier(SparseVectors.of(features), labels)
    return ViewModel(
        LinearModel(columns, slope * weights, slope * bias + intercept),
        slope * held_out + intercept,
        true_labels,
    )


def sample_pseudo_labels(
    log_odds: DataFrame, faults: Sequence[str], min_confidence: float, max_samples: int
) -> DataFrame:
    """Sample up to `max_samples` pseudo-labels uniformly from all confident predictions.

    Returns `doc_id`, `fault`, `pupil` (the view to train on the pseudo-label) and `label`.
    """
    prediction_structs = [
        expr(
            f"struct('{fault}' AS fault, '{STUDENT_VIEW[view]}' AS pupil, {fault}_{view} AS log_odds)"
        )
        for fault in faults
        for view in VIEWS
    ]
    predictions = log_odds.select("doc_id", inline(array(*prediction_structs)))
    confident = predictions.where(
        F.abs("log_odds") >= math.log(min_confidence / (1 - min_confidence))
    )
    sample = confident.orderBy(xxhash64("doc_id", "fault", "pupil")).limit(max_samples)
    return sample.selectExpr("doc_id", "fault", "pupil", "log_odds > 0 AS label")


def _build_training_examples(
    labels: DataFrame, views: DataFrame, real: bool
) -> DataFrame:
    """Join each label to its document's `features` in the `pupil` view. `labels` must be small enough to broadcast."""
    features = when(col("pupil") == CONTENT, col(CONTENT)).otherwise(col(METADATA))
    joined = views.join(broadcast(materialize(labels)), "doc_id")
    return joined.select(
        "doc_id",
        "fault",
        "pupil",
        "label",
        lit(real).alias("real"),
        features.alias("features"),
    )


def _fit_views(examples: DataFrame) -> dict[tuple[str, str], ViewModel]:
    """Fit both views of each fault in parallel on the executors. Only the models are collected to the driver."""

    def fit(group: pa.Table) -> pa.Table:
        return (
            group.select(["fault", "pupil"])
            .take([0])
            .append_column("model", [[pickle.dumps(fit_view(group))]])
        )

    fitted = examples.groupBy("fault", "pupil").applyInArrow(
        fit, "fault string, pupil string, model binary"
    )
    return {
        (fault, view): pickle.loads(model) for fault, view, model in fitted.collect()
    }


def _predict_log_odds(
    views: DataFrame, models: Mapping[tuple[str, str], ViewModel]
) -> DataFrame:
    score = partial(
        _score_batch, {key: model.classifier for key, model in models.items()}
    )
    schema = ", ".join(
        ["doc_id long", *(f"{fault}_{view} double" for fault, view in models)]
    )
    return map_batches(views, score, schema, bulk=CONTENT)


def _score_batch(
    classifiers: Mapping[tuple[str, str], LinearModel], batch: pa.RecordBatch
) -> pa.RecordBatch:
    vectors = {view: SparseVectors.of(batch[view]) for view in VIEWS}
    scores = {
        f"{fault}_{view}": model.log_odds(vectors[view])
        for (fault, view), model in classifiers.items()
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **scores})
