"""Experiments reuse shared computations, and preprocessing wide test data stays within the JIT method size limit."""

import re
from dataclasses import replace

from featuresweep.models import training
from featuresweep.models.linear import LOGREG
from featuresweep.operators.preparation import FittedRecipe
from featuresweep.operators.selection import FeatureRanking
from featuresweep.plans.experiment import INTRUSION_FULL, FitScope
from featuresweep.plans.sweep import prepared
from featuresweep.queries.inputs import read_valid_connections
from featuresweep.session import SharedWork

MAX_COMPILED_METHOD_BYTES = 8000


def test_cache_hit_requires_same_task_data_and_column_names(spark):
    compute_once = SharedWork().once
    df = spark.range(9)
    cases = [
        ("id AS a", "x"),
        ("id AS a", "x"),
        ("id AS a", "y"),
        ("-id AS a", "x"),
        ("id AS b", "x"),
    ]
    counter = iter(range(len(cases)))
    assert [
        compute_once(df.selectExpr(expr), task, lambda: next(counter))
        for expr, task in cases
    ] == [0, 0, 1, 2, 3]


def test_shared_training_set_is_fitted_and_trained_once(spark, monkeypatch, odd_dir):
    calls = []
    fit_recipe = FittedRecipe.fit
    fit_ranking = FeatureRanking.fit
    run_passes = training.run_passes
    monkeypatch.setattr(
        FittedRecipe, "fit", lambda *args: calls.append("fit") or fit_recipe(*args)
    )
    monkeypatch.setattr(
        FeatureRanking, "fit", lambda *args: calls.append("rank") or fit_ranking(*args)
    )
    monkeypatch.setattr(
        training,
        "run_passes",
        lambda sets: calls.extend(["train"] * len(sets)) or run_passes(sets),
    )
    scopes = FitScope.TRAINING, FitScope.EACH_SIDE
    experiments = [
        replace(INTRUSION_FULL, ks=[4], models=[LOGREG], fit_on=scope)
        for scope in scopes
    ]
    with prepared(read_valid_connections(spark, odd_dir), experiments) as trials:
        first_models, second_models = training.train_all(
            [trial.request() for trial in trials]
        )
    assert first_models and first_models == second_models
    assert sorted(calls) == ["fit", "fit", "rank", "rank", "train"]


def test_preprocessing_codegen_stays_within_jit_method_size_limit(
    spark, odd_dir, capsys
):
    connections_df = read_valid_connections(spark, odd_dir)
    recipe = FittedRecipe.fit(connections_df, INTRUSION_FULL.dataset)
    non_constant_features = {
        name: replace(stats, deviation=2.0)
        for name, stats in recipe.summary.features.items()
    }
    recipe = replace(
        recipe, summary=replace(recipe.summary, features=non_constant_features)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "100")
    recipe.apply(read_valid_connections(session, odd_dir), with_unit=True).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_METHOD_BYTES
    )
