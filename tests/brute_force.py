"""Naive single-machine reference implementations of preprocessing, training and evaluation to verify the Spark jobs."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np

from featuresweep.queries import loading_sql
from featuresweep.queries.inputs_sql import (
    CONNECTION_FEATURES,
    BANKNOTE_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from tests.comparing import run_sql
from tests.odd_tables import is_in_train_split


def _all_finite(record, names):
    return all(
        record[name] is not None and math.isfinite(record[name]) for name in names
    )


def read_connections(data_dir, *sets, raw=False):
    """Read valid connection records from the typed table, or from the raw lines if ``raw`` is set."""
    return [
        record
        for record in run_sql(
            data_dir, loading_sql.CONNECTION_FIELDS if raw else "FROM connections"
        ).to_pylist()
        if (not sets or record["set_name"] in sets)
        and all(record[name] is not None for name in TEXT_FEATURES)
        and _all_finite(record, NUMERIC_FEATURES)
        and all(record[name] >= 0 for name in NUMERIC_FEATURES)
    ]


def read_banknote_splits(data_dir, seed=11, raw=False):
    """Read valid banknote records and return the train and test splits."""
    records = run_sql(
        data_dir, loading_sql.BANKNOTE_FIELDS if raw else "FROM banknotes"
    ).to_pylist()
    records = [
        record
        for record in records
        if _all_finite(record, BANKNOTE_FEATURES) and record["class"] in (0, 1)
    ]
    key = "line_id" if raw else "note_id"
    return [
        [
            record
            for record in records
            if is_in_train_split(record[key], seed) == is_train
        ]
        for is_train in (True, False)
    ]


def _standard_scale(x, learned):
    scaled = np.zeros_like(x)
    for column in range(x.shape[1]):
        if len(set(learned[:, column])) > 1:
            scaled[:, column] = x[:, column] / learned[:, column].std(ddof=1)
    return scaled


def _min_max_scale(x, learned):
    scaled = np.full_like(x, 0.5)
    for column in range(x.shape[1]):
        if len(set(learned[:, column])) > 1:
            scaled[:, column] = (x[:, column] - learned[:, column].min()) / np.ptp(
                learned[:, column]
            )
    return scaled.clip(0, 1)


def _encode_labels(records, learned, second_class):
    second_is_minority = 2 * sum(
        record["class"] == second_class for record in learned
    ) <= len(learned)
    return np.array(
        [
            float((record["class"] == second_class) == second_is_minority)
            for record in records
        ]
    )


@dataclass
class Examples:
    x: np.ndarray
    y: np.ndarray

    def keep(self, columns):
        return Examples(self.x[:, sorted(columns)], self.y)


def connection_examples(records, learned):
    """Encode, scale and label ``records`` using statistics fitted on ``learned``."""
    category_indices = {}
    for name in TEXT_FEATURES:
        counts = Counter(record[name] for record in learned)
        category_indices[name] = {
            text: index
            for index, (_, text) in enumerate(
                sorted((-n, text) for text, n in counts.items())
            )
        }

    def encode_feature(record, name):
        return (
            category_indices[name].get(record[name], len(category_indices[name]))
            if name in category_indices
            else record[name]
        )

    def to_matrix(rows):
        return np.array(
            [
                [encode_feature(row, name) for name in CONNECTION_FEATURES]
                for row in rows
            ],
            float,
        ).reshape(-1, 41)

    return Examples(
        _standard_scale(to_matrix(records), to_matrix(learned)),
        _encode_labels(records, learned, "normal"),
    )


def prepare_banknote_examples(records, learned, recipe="minmax"):
    """Scale and label ``records`` using statistics fitted on ``learned``."""

    def to_matrix(rows):
        x = np.array(
            [[row[name] for name in BANKNOTE_FEATURES] for row in rows], float
        ).reshape(-1, 4)
        if recipe == "minmax":
            return x
        norms = (
            np.abs(x).sum(axis=1) if recipe.startswith("l1") else np.abs(x).max(axis=1)
        )
        return x / np.where(norms == 0, 1, norms)[:, None]

    scale = (
        _min_max_scale
        if recipe == "minmax"
        else _standard_scale if recipe.endswith("scaled") else lambda x, _: x
    )
    return Examples(
        scale(to_matrix(records), to_matrix(learned)),
        _encode_labels(records, learned, 1.0),
    )


def upper_tail(statistic, dof):
    """Compute the chi-square p-value using the power series of the incomplete gamma function."""
    a, x = dof / 2, statistic / 2
    if dof == 0 or x == 0:
        return 1.0
    n_terms = int(max(x - a, 0) + 15 * math.sqrt(x) + 100)
    return max(
        0.0,
        1
        - math.fsum(
            math.exp((a + i) * math.log(x) - x - math.lgamma(a + i + 1))
            for i in range(n_terms)
        ),
    )


def best_first(examples):
    """Return column indices ranked by a chi-square test against the label, most significant first."""

    def rank_key(column):
        values = examples.x[:, column].tolist()
        observed = Counter(zip(values, examples.y))
        value_counts = Counter(values)
        label_counts = Counter(examples.y)
        dof = (len(value_counts) - 1) * (len(label_counts) - 1)
        if not values or dof == 0:
            return 2, 0, column
        expected = {
            (v, c): n_v * n_c / len(values)
            for v, n_v in value_counts.items()
            for c, n_c in label_counts.items()
        }
        statistic = sum((observed[cell] - e) ** 2 / e for cell, e in expected.items())
        variance = 2 / (9 * dof)
        z = ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
        return round(upper_tail(statistic, dof), 9), -round(z, 6), column

    return sorted(range(examples.x.shape[1]), key=rank_key)


def compute_margins(x, weights):
    """Compute each row's weighted sum, accumulating column by column so that identical rows tie exactly."""
    return sum(
        (x[:, column] * weight for column, weight in enumerate(weights)),
        np.zeros(len(x)),
    )


def train_svm(train):
    """Fit a linear SVM by subgradient descent on hinge loss and return the weights and iteration count."""
    signs = 2 * train.y - 1
    weights = np.zeros(train.x.shape[1])
    for step in range(1, 101):
        violates_margin = signs * compute_margins(train.x, weights) < 1
        gradient = -(signs[violates_margin, None] * train.x[violates_margin]).sum(
            axis=0
        ) / len(signs)
        prev_weights = weights
        weights = weights * (1 - 0.01 / math.sqrt(step)) - gradient / math.sqrt(step)
        if step > 1 and np.linalg.norm(weights - prev_weights) < 0.001 * max(
            np.linalg.norm(weights), 1
        ):
            break
    return weights, step


def hinge_loss(train, weights, intercept=0.0):
    return float(
        np.maximum(0, 1 - (2 * train.y - 1) * (train.x @ weights + intercept)).mean()
    )


def svm_lower_bound(train, reg_param=0.01):
    """Compute a lower bound on the SVM objective, for any weights and intercept, by pairwise dual ascent (SMO)."""
    signs = 2 * train.y - 1
    max_alpha = 1 / (reg_param * len(train.y))
    lower = np.minimum(signs * max_alpha, 0)
    upper = np.maximum(signs * max_alpha, 0)
    dual_coefs = np.zeros(len(signs))
    weights = np.zeros(train.x.shape[1])
    for _ in range(200_000):
        gradient = signs - train.x @ weights
        i = np.where(dual_coefs < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            break
        difference = train.x[i] - train.x[j]
        unclipped_step = (gradient[i] - gradient[j]) / (difference @ difference + 1e-12)
        step = min(unclipped_step, upper[i] - dual_coefs[i], dual_coefs[j] - lower[j])
        dual_coefs[[i, j]] += step, -step
        weights += step * difference
    return reg_param * (dual_coefs @ signs - weights @ weights / 2)


def log_loss(train, weights):
    return float(np.logaddexp(0, -(2 * train.y - 1) * (train.x @ weights)).mean())


def sigmoid(values):
    return 1 / (1 + np.exp(np.minimum(-values, 709)))


def train_logistic_regression(train):
    """Return the weights that minimize log loss, using iteratively reweighted least squares with a line search."""
    weights = np.zeros(train.x.shape[1])
    for _ in range(60):
        probabilities = sigmoid(train.x @ weights)
        hessian = train.x.T @ (train.x * (probabilities * (1 - probabilities))[:, None])
        step = np.linalg.pinv(hessian) @ train.x.T @ (train.y - probabilities)
        weights = min(
            (weights + step / 2**halvings for halvings in range(12)),
            key=lambda w: log_loss(train, w),
        )
    return weights


def bayes_log_odds(train, x):
    def log_joint(label):
        sums = train.x[train.y == label].sum(axis=0) + 1
        return math.log(
            ((train.y == label).sum() + 1) / (len(train.y) + 2)
        ) + compute_margins(x, np.log(sums / sums.sum()))

    return log_joint(1) - log_joint(0)


def compute_metrics(scores, labels, cut):
    """Compute ROC AUC over all positive-negative pairs, PR AUC over all thresholds, and accuracy at threshold ``cut``."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    au_roc = au_pr = None
    if len(positives) and len(negatives):
        au_roc = float(
            np.mean(
                [
                    (score > negatives).mean() + (score == negatives).mean() / 2
                    for score in positives
                ]
            )
        )
    if len(positives):
        thresholds = sorted(set(scores), reverse=True)
        recall = [(positives >= threshold).mean() for threshold in thresholds]
        precision = [labels[scores >= threshold].mean() for threshold in thresholds]
        au_pr = float(np.trapezoid([precision[0], *precision], [0, *recall]))
    return (
        au_roc,
        au_pr,
        float(((scores > cut) == labels).mean()) if len(labels) else None,
    )


def evaluate_models(train, test):
    """Train each model and return its ROC AUC, PR AUC and accuracy, keyed by output column name."""
    metrics = dict.fromkeys(("svm", "logreg", "nb"), (None, None, None))
    if len(set(train.y)) == 2:
        metrics["svm"] = compute_metrics(
            compute_margins(test.x, train_svm(train)[0]), test.y, 0
        )
        metrics["logreg"] = compute_metrics(
            sigmoid(compute_margins(test.x, train_logistic_regression(train))),
            test.y,
            0.5,
        )
        if (train.x >= 0).all():
            metrics["nb"] = compute_metrics(
                (bayes_log_odds(train, test.x) > 0) * 1.0, test.y, 0.5
            )
    metric_names = ("au_roc", "au_pr", "accuracy")
    return {
        f"{model}_{name}": value
        for model in metrics
        for name, value in zip(metric_names, metrics[model])
    }


def run_sweep(prepare, train, test, ks, teachers=None):
    """Evaluate each k independently. ``teachers`` holds the records used to fit each split's preprocessing and ranking."""
    train_fit_records, test_fit_records = teachers or (train, train)
    train_ranking, test_ranking = (
        best_first(prepare(records, records))
        for records in (train_fit_records, test_fit_records)
    )
    train_examples = prepare(train, train_fit_records)
    test_examples = prepare(test, test_fit_records)
    sizes = {"n_train": len(train), "n_test": len(test)}
    return [
        {
            "k": k,
            **sizes,
            **evaluate_models(
                train_examples.keep(train_ranking[:k]),
                test_examples.keep(test_ranking[:k]),
            ),
        }
        for k in ks
    ]
