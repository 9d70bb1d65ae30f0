"""Classifiers for use outside an experiment: fit once, save, and score new records in a later job."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featuresweep import folders
from featuresweep.datasets import Dataset, dataset_from_json
from featuresweep.models.bayes import NaiveBayes
from featuresweep.models.linear import MODEL_KINDS, SVM, LinearModel, sigmoid
from featuresweep.models.training import TrainingRequest, train_all
from featuresweep.operators.categories import CODES_SCHEMA, read_dictionary
from featuresweep.operators.preparation import FittedRecipe, get_recipe
from featuresweep.operators.scaling import UNIT_COLUMN
from featuresweep.operators.selection import select_features
from featuresweep.operators.summary import FeatureSummary, Summary
from featuresweep.operators.validation import filter_valid_records
from featuresweep.plans.loading import REJECT_COLUMNS, with_rejection_reason
from featuresweep.scratch import staged
from featuresweep.session import run_concurrently
from featuresweep.sinks.tables import Table, quarantine
from featuresweep.sources.deliveries import RawSource
from featuresweep.sources.lines import FILE_KEY

FORMAT_VERSION = 1


@dataclass(frozen=True)
class Classifier:
    """A fitted preprocessing recipe and models keyed by kind. Model weights are keyed by the selected features."""

    preparation: FittedRecipe
    models: Mapping[str, LinearModel]

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        dataset: Dataset,
        k: int | None = None,
        kinds: Sequence[str] = MODEL_KINDS,
    ) -> Classifier:
        """Train on valid records using the top ``k`` features, or all if ``None``. Empty input gives zero weights."""
        fitted_recipe, selected_features = run_concurrently(
            records.sparkSession,
            lambda: FittedRecipe.fit(records, dataset),
            lambda: select_features(
                get_recipe(dataset.recipe).normalized(records, dataset), dataset, k
            ),
        )
        train_df = fitted_recipe.apply(records)
        [trained_models] = train_all(
            [
                TrainingRequest(
                    train_df,
                    NaiveBayes.of_training(fitted_recipe, train_df),
                    [selected_features],
                    kinds,
                )
            ]
        )
        zero_weights = dict.fromkeys(selected_features, 0.0)
        return cls(
            fitted_recipe,
            {
                kind: trained_models.get(
                    (kind, selected_features), LinearModel(kind, zero_weights)
                )
                for kind in kinds
            },
        )

    def score(self, records: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score valid records without refitting. Labels are not required.

        Returns ``passthrough_cols`` plus ``<kind>_margin`` and ``<kind>_class`` for each model.
        All models except the SVM also add ``<kind>_probability``, the probability of label 1.
        """
        margins = [
            model.margin(UNIT_COLUMN).alias(f"{kind}_margin")
            for kind, model in self.models.items()
        ]
        prediction_cols = {}
        for kind in self.models:
            margin = col(f"{kind}_margin")
            prediction_cols[f"{kind}_class"] = self.preparation.labels.class_of(
                margin > 0
            )
            if kind != SVM:
                prediction_cols[f"{kind}_probability"] = sigmoid(margin)
        return (
            self.preparation.apply(records, with_unit=True)
            .select(*passthrough_cols, *margins)
            .withColumns(prediction_cols)
        )

    def classify(self, records: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the result of ``score``, or no rows unless both classes were present in the training data."""
        return self.score(records, *passthrough_cols).filter(
            lit(self.preparation.saw_both_classes)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write ``model.json`` and the ``codes`` table to a new directory."""
        summary = self.preparation.summary
        metadata = {
            "version": FORMAT_VERSION,
            "dataset": asdict(self.preparation.dataset),
            "recipe": self.preparation.recipe,
            "class_rows": summary.class_rows,
            "text_features": summary.dictionary.features,
            "features": {
                name: asdict(feature) for name, feature in summary.features.items()
            },
            "models": [asdict(model) for model in self.models.values()],
        }
        with folders.temporary_folder(
            spark, posixpath.dirname(path.rstrip("/")) or ".", "_saving"
        ) as staging_path:
            summary.dictionary.as_table(spark).write.parquet(
                f"{staging_path}/model/codes"
            )
            folders.write_text(
                spark,
                f"{staging_path}/model/model.json",
                json.dumps(metadata, indent=1),
            )
            if not folders.move_if_absent(spark, f"{staging_path}/model", path):
                raise FileExistsError(
                    f"{path} exists already; save the classifier to a new folder"
                )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved classifier. It produces exactly the same scores as before saving."""
        metadata = json.loads(folders.read_text(spark, f"{path}/model.json"))
        if metadata["version"] != FORMAT_VERSION:
            raise ValueError(f"Cannot read model format {metadata['version']}")
        codes_df = spark.read.schema(CODES_SCHEMA).parquet(f"{path}/codes")
        summary = Summary(
            metadata["class_rows"],
            read_dictionary(codes_df, metadata["text_features"]),
            {
                name: FeatureSummary(**fields)
                for name, fields in metadata["features"].items()
            },
        )
        fitted_recipe = FittedRecipe(
            dataset_from_json(metadata["dataset"]), metadata["recipe"], summary
        )
        return cls(
            fitted_recipe,
            {fields["kind"]: LinearModel(**fields) for fields in metadata["models"]},
        )


def score_delivery(
    spark: SparkSession, model_path: str, source: RawSource, output: str
) -> DataFrame:
    """Score raw files using only a saved classifier, and return the persisted scores.

    Scores are appended to ``<output>/scores``, and rejected lines to ``<output>/quarantine``.
    """
    classifier = Classifier.load(spark, model_path)
    with staged(
        with_rejection_reason(source.scan(spark), source.dataset, labelled=False)
    ) as checked_df:
        scores_df = classifier.classify(
            filter_valid_records(checked_df, source.dataset, labelled=False),
            "line_id",
            *FILE_KEY,
        )
        table = Table.like(scores_df, f"{output}/scores")
        load, _ = run_concurrently(
            spark,
            lambda: table.append(scores_df),
            lambda: quarantine(
                checked_df.filter("reason IS NOT NULL").select(*REJECT_COLUMNS), output
            ),
        )
    return table.read([load])
