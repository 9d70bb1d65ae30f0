"""Queries that train classifiers on the connection records and report their weights, scores and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from featuresweep.datasets import INTRUSION
from featuresweep.functions.expressions import create_small_df
from featuresweep.models.bayes import NaiveBayes
from featuresweep.models.forest import ForestModel
from featuresweep.models.held_out import HARD_CLASS, MARGIN, HoldoutSet, evaluate_models
from featuresweep.models.linear import LOGREG, NB, SVM
from featuresweep.models.newton import fit_converged_svm
from featuresweep.models.training import TrainingRequest, train_all
from featuresweep.operators.evaluation import Curves
from featuresweep.operators.preparation import FittedRecipe
from featuresweep.operators.selection import FeatureRanking
from featuresweep.plans.classifier import Classifier, score_delivery
from featuresweep.plans.experiment import INTRUSION_KS
from featuresweep.plans.sweep import AUC_METRICS
from featuresweep.queries.inputs import (
    DEFAULT_K,
    TEST_SET,
    TRAIN_SET,
    connection_source,
    filter_by_set,
    read_valid_connections,
)
from featuresweep.scratch import new_scratch_path
from featuresweep.session import run_concurrently


def _read_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_set(read_valid_connections(spark, data_dir), TRAIN_SET)


def _svm_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_valid_connections(spark, data_dir)
    classifier = Classifier.fit(
        filter_by_set(records, TRAIN_SET), INTRUSION, kinds=[SVM]
    )
    test_df = filter_by_set(records, TEST_SET).withColumn(
        "service_name", col("service")
    )
    scores = classifier.score(test_df, "conn_id", "service_name", "label")
    is_trained = lit(classifier.preparation.summary.n_rows > 0)
    return scores.filter(is_trained).selectExpr(
        "conn_id", "service_name AS service", "label", "svm_margin AS score"
    )


def svm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SVM weights after at most 100 gradient descent steps on hinge loss; empty without training data."""
    model = Classifier.fit(
        _read_training_records(spark, data_dir), INTRUSION, kinds=[SVM]
    ).models[SVM]
    rows = [
        (name, weight, model.n_steps)
        for name, weight in model.weights.items()
        if model.n_steps
    ]
    return create_small_df(spark, rows, "feature string, weight double, n_steps int")


def svm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw SVM margin and the label for each valid test record."""
    return _svm_test_scores(spark, data_dir).drop("service")


def svm_areas_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one SVM's AUC metrics and accuracy per network service, for error analysis."""
    return Curves.of(_svm_test_scores(spark, data_dir), ["service"]).areas(cut=lit(0.0))


def svm_weights_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM weights, step count and training loss for each feature count in the sweep."""
    train_df = _read_training_records(spark, data_dir)
    recipe, ranking = run_concurrently(
        spark,
        lambda: FittedRecipe.fit(train_df, INTRUSION),
        lambda: FeatureRanking.fit(train_df, INTRUSION),
    )
    subsets = {k: ranking.keep(k) for k in INTRUSION_KS}
    totals = NaiveBayes.from_preparation(recipe)
    request = TrainingRequest(
        recipe.apply(train_df), totals, list(subsets.values()), [SVM], with_loss=True
    )
    [trained_models] = train_all([request])
    models_by_k = {
        k: trained_models[SVM, subset]
        for k, subset in subsets.items()
        if trained_models
    }
    rows = [
        (k, name, weight, model.n_steps, model.loss)
        for k, model in models_by_k.items()
        for name, weight in model.weights.items()
    ]
    return create_small_df(
        spark,
        rows,
        "k int, feature string, weight double, n_steps int, hinge_loss double",
    )


def svm_train_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and intercept of an SVM trained to near convergence; empty unless both classes occur."""
    train_df = _read_training_records(spark, data_dir)
    recipe = FittedRecipe.fit(train_df, INTRUSION)
    rows = []
    if recipe.saw_both_classes:
        model = fit_converged_svm(
            recipe.apply(train_df), recipe.features, recipe.summary.n_rows
        )
        rows = [*model.weights.items(), ("intercept", model.intercept)]
    return create_small_df(spark, rows, "feature string, weight double")


def logreg_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression weight of each feature; empty unless both classes occur."""
    classifier = Classifier.fit(
        _read_training_records(spark, data_dir), INTRUSION, kinds=[LOGREG]
    )
    rows = (
        classifier.models[LOGREG].weights.items()
        if classifier.preparation.saw_both_classes
        else []
    )
    return create_small_df(spark, rows, "feature string, weight double")


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression probability of label 1 for each valid training and test record."""
    records = filter_by_set(
        read_valid_connections(spark, data_dir), TRAIN_SET, TEST_SET
    )
    classifier = Classifier.fit(
        filter_by_set(records, TRAIN_SET), INTRUSION, kinds=[LOGREG]
    )
    passthrough_cols = ("conn_id", "set_name", "label")
    return classifier.classify(records, *passthrough_cols).selectExpr(
        *passthrough_cols, "logreg_probability AS score"
    )


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes in a single scan of the training set and return its parameters."""
    return NaiveBayes.from_preparation(
        FittedRecipe.fit(_read_training_records(spark, data_dir), INTRUSION)
    ).parameters(spark)


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes predicted class and probability of label 1 for each valid test record."""
    records = read_valid_connections(spark, data_dir)
    classifier = Classifier.fit(
        filter_by_set(records, TRAIN_SET), INTRUSION, kinds=[NB]
    )
    return classifier.classify(
        filter_by_set(records, TEST_SET), "conn_id", "label"
    ).selectExpr(
        "conn_id",
        "label",
        "double(nb_margin > 0) AS prediction",
        "round(nb_probability, 9) AS probability",
    )


def nb_hard_and_soft_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive Bayes AUC metrics per feature count, from hard predictions and from log-odds.

    The log-odds variant matches how the other models are scored.
    """
    records = read_valid_connections(spark, data_dir)
    train_df = filter_by_set(records, TRAIN_SET)
    test_df = filter_by_set(records, TEST_SET)
    recipe, ranking, n_test = run_concurrently(
        spark,
        lambda: FittedRecipe.fit(train_df, INTRUSION),
        lambda: FeatureRanking.fit(train_df, INTRUSION),
        test_df.count,
    )
    bayes = NaiveBayes.from_preparation(recipe)
    rows = [(k, None, None, None, None) for k in INTRUSION_KS]
    if recipe.saw_both_classes and n_test:
        models = [bayes.model(ranking.keep(k)) for k in INTRUSION_KS]
        score_types = [HARD_CLASS] * len(models) + [MARGIN] * len(models)
        [results] = evaluate_models(
            [
                HoldoutSet(
                    recipe.apply(test_df, with_unit=True),
                    n_test,
                    models * 2,
                    score_types,
                )
            ]
        )
        hard = results[: len(models)]
        soft = results[len(models) :]
        rows = [
            (k, *(row[metric] for row in pair for metric in AUC_METRICS))
            for k, *pair in zip(INTRUSION_KS, hard, soft)
        ]
    schema = "k int, hard_au_roc double, hard_au_pr double, soft_au_roc double, soft_au_pr double"
    return create_small_df(spark, rows, schema)


def random_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest probability of label 1 for each valid training and test record.

    The result is empty unless the training set contains both classes.
    """
    records = filter_by_set(
        read_valid_connections(spark, data_dir), TRAIN_SET, TEST_SET
    )
    train_df = filter_by_set(records, TRAIN_SET)
    recipe, ranking = run_concurrently(
        spark,
        lambda: FittedRecipe.fit(train_df, INTRUSION),
        lambda: FeatureRanking.fit(train_df, INTRUSION),
    )
    if not recipe.saw_both_classes:
        return create_small_df(
            spark, [], "conn_id bigint, set_name string, label double, score double"
        )
    forest = ForestModel.fit(recipe.apply(train_df), ranking.keep(DEFAULT_K))
    return forest.score(recipe.apply(records), "conn_id", "set_name", "label")


def detection_by_attack_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test records that the SVM and naive Bayes classify as attacks, per original class.

    A class with ``n_train`` 0 was never seen in training. For ``normal``, flagged records are false positives.
    """
    records = filter_by_set(
        read_valid_connections(spark, data_dir), TRAIN_SET, TEST_SET
    )
    classifier = Classifier.fit(
        filter_by_set(records, TRAIN_SET), INTRUSION, DEFAULT_K, [SVM, NB]
    )
    is_test = col("set_name") == TEST_SET
    flagged_counts = [
        count_if(is_test & (col(f"{kind}_class") == "attack")).alias(f"{kind}_flagged")
        for kind in (SVM, NB)
    ]
    return (
        classifier.classify(records, "set_name", "class")
        .groupBy(coalesce("class", lit("")).alias("class"))
        .agg(
            count_if(is_test).alias("n_rows"),
            count_if(~is_test).alias("n_train"),
            *flagged_counts,
        )
        .filter("n_rows > 0")
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save all three models, then score the raw connection lines using only the saved artifacts."""
    output = output or new_scratch_path(spark, "scoring")
    Classifier.fit(_read_training_records(spark, data_dir), INTRUSION, DEFAULT_K).save(
        spark, f"{output}/model"
    )
    scores = score_delivery(
        spark, f"{output}/model", connection_source(data_dir), output
    )
    return scores.select(
        "line_id", "svm_margin", "svm_class", "nb_class", "logreg_probability"
    )
