"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from featuresweep import folders
from featuresweep.llm.columns import deterministic_uniform, valid_utf8_text
from featuresweep.llm.hashing import iter_text_chunks
from featuresweep.llm.labelled import sample_labelled_texts
from featuresweep.llm.toxicity_features import (
    FEATURES,
    extract_dense_features,
    extract_vocabulary_terms,
)
from featuresweep.scratch import cached, checkpoint_to_scratch

N_FOLDS = 5
CALIBRATION_FOLD = 0
MIN_CALIBRATION_EXAMPLES = 10
MAX_TERM_LENGTH = 64
MIN_LOG_RATIO = 1.5
# In a large vocabulary, some terms correlate with toxicity by chance. Few of them reach this log-likelihood ratio.
MIN_LLR_STATISTIC = 8.0
FEATURE_CHUNK_BYTES = 2 << 20

# Maps each term to its weight per lexicon version: version i holds out fold i, and the last uses all folds.
Lexicon = dict[str, list[float]]


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and the maximum number of labelled training documents."""

    max_training_rows: int = 20_000
    max_terms: int = 5_000
    n_trees: int = 20
    depth: int = 2
    min_leaf_rows: int = 15
    seed: int = 11


def _llr_term(observed: Column, expected: Column) -> Column:
    """Return one observed count's contribution to a log-likelihood ratio."""
    return when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
        0.0
    )


def _learn_lexicon(
    sample_df: DataFrame, char_counts: np.ndarray, max_terms: int
) -> Lexicon:
    """Select terms significantly more frequent in toxic texts, weighted by a lower bound on the log frequency ratio.

    ``char_counts`` holds the total text length by label and fold.
    """

    @arrow_udf("array<string>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                extract_vocabulary_terms(chunk)
                for chunk in iter_text_chunks(texts, FEATURE_CHUNK_BYTES)
            ]
        )

    def compute_weight(held_out_fold: int) -> Column:
        folds = [fold for fold in range(N_FOLDS) if fold != held_out_fold]
        n_clean, n_toxic = (
            expr(" + ".join(f"n_{label}_{fold}" for fold in folds)) for label in (0, 1)
        )
        clean_chars, toxic_chars = (char_counts[:, folds].sum(axis=1) + 1).tolist()
        log_ratio = log((n_toxic + 0.5) / toxic_chars * clean_chars / (n_clean + 0.5))
        lower_bound = log_ratio - 1.5 * sqrt(1 / (n_toxic + 0.5) + 1 / (n_clean + 0.5))
        pooled_rate = (n_toxic + n_clean) / (toxic_chars + clean_chars)
        llr = _llr_term(n_toxic, pooled_rate * toxic_chars) + _llr_term(
            n_clean, pooled_rate * clean_chars
        )
        return when(
            llr > MIN_LLR_STATISTIC, greatest(lower_bound - MIN_LOG_RATIO, lit(0.0))
        ).otherwise(0.0)

    count_exprs = (
        f"count_if(label = {y} AND fold = {fold}) AS n_{y}_{fold}"
        for y in (0, 1)
        for fold in range(N_FOLDS)
    )
    terms_df = sample_df.select(
        "label", "fold", explode(extract_terms_udf(valid_utf8_text())).alias("term")
    )
    counts_df = (
        terms_df.filter(length("term").between(1, MAX_TERM_LENGTH))
        .groupBy("term")
        .agg(*map(expr, count_exprs))
    )
    weights_df = counts_df.select(
        "term", array(*map(compute_weight, range(N_FOLDS + 1))).alias("weights")
    )
    ranked_df = weights_df.filter(array_max("weights") > 0).orderBy(
        array_max("weights").desc(), "term"
    )
    return dict(ranked_df.limit(max_terms).collect())


def _features(lexicon: Lexicon, version: Column) -> Column:
    """Build the text's feature vector using the given lexicon version."""
    terms = pa.array(list(lexicon), pa.string())
    weights = np.array([*lexicon.values(), [0.0] * (N_FOLDS + 1)])

    @arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array, versions: pa.Array) -> pa.Array:
        feature_matrix = np.empty((len(texts), len(FEATURES)))
        offset = 0
        for chunk in iter_text_chunks(texts, FEATURE_CHUNK_BYTES):
            row_slice = slice(offset, offset := offset + len(chunk))
            feature_matrix[row_slice] = extract_dense_features(
                chunk, terms, weights, versions[row_slice].to_numpy()
            )
        return pa.FixedSizeListArray.from_arrays(
            feature_matrix.ravel(), len(FEATURES)
        ).cast(pa.list_(pa.float64()))

    return array_to_vector(extract_features_udf(valid_utf8_text(), version)).alias(
        "features"
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a calibrated GBT pipeline. Without a pipeline, every text scores ``prior``."""

    lexicon: Lexicon
    stages: PipelineModel | None
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Training features use out-of-fold lexicons, so they behave as they will on unseen text.
        One fold is held out for calibration. If it has fewer than ``MIN_CALIBRATION_EXAMPLES`` of
        either class, all folds are used for both training and calibration. With a single class,
        the score is always that label; with no labels, it is 0.
        """
        labelled_df = sample_labelled_texts(
            docs, labels, "toxic", config.max_training_rows, config.seed
        )
        sample_df = checkpoint_to_scratch(
            labelled_df.withColumn(
                "fold", floor(N_FOLDS * deterministic_uniform(config.seed, "text"))
            )
        )
        row_counts, char_counts = np.zeros((2, 2, N_FOLDS), np.int64)
        fold_stats_df = sample_df.groupBy("label", "fold").agg(
            count("*"), F.sum(length("text"))
        )
        for label, fold, *totals in fold_stats_df.collect():
            row_counts[label, fold], char_counts[label, fold] = totals
        prior = float(row_counts[1].sum() / max(row_counts.sum(), 1))
        if prior in (0, 1):
            return cls({}, None, prior)

        lexicon = _learn_lexicon(sample_df, char_counts, config.max_terms)
        sort_key = xxhash64("text").alias("order")
        features_df = checkpoint_to_scratch(
            sample_df.select("label", "fold", sort_key, _features(lexicon, col("fold")))
        )
        use_all_folds = lit(
            bool(row_counts[:, CALIBRATION_FOLD].min() < MIN_CALIBRATION_EXAMPLES)
        )
        gbt = GBTClassifier(
            maxIter=config.n_trees,
            maxDepth=config.depth,
            stepSize=0.2,
            seed=config.seed,
        )
        gbt.setParams(
            minInstancesPerNode=config.min_leaf_rows, maxBins=64, checkpointInterval=-1
        )
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        # Sort the bounded sample in a single partition so the trees do not depend on input partitioning.
        with cached(features_df.coalesce(1).sortWithinPartitions("order")) as examples:
            gbt_model = gbt.fit(
                examples.filter(use_all_folds | (col("fold") != CALIBRATION_FOLD))
            )
            calibrator = isotonic.fit(
                gbt_model.transform(
                    examples.filter(use_all_folds | (col("fold") == CALIBRATION_FOLD))
                )
            )
        return cls(lexicon, PipelineModel([gbt_model, calibrator]), prior)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` to ``docs`` with the probability that ``text`` as a whole is toxic.

        Scoring uses only the text and requires no shuffle. Null text is treated as empty.
        Duplicate rows and other columns are preserved, and empty input returns an empty result.
        """
        if self.stages is None:
            return docs.withColumn(output_col, lit(self.prior))
        features_df = docs.select(
            struct("*").alias("row"), _features(self.lexicon, lit(N_FOLDS))
        )
        scored_df = self.stages.transform(features_df)
        return scored_df.select(
            col("row").withField(output_col, col("score")).alias("row")
        ).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.stages is not None:
            self.stages.save(f"{path}/stages")
        folders.write_text(
            spark,
            f"{path}/model.json",
            json.dumps({"lexicon": self.lexicon, "prior": self.prior}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        model_data = json.loads(folders.read_text(spark, f"{path}/model.json"))
        stages = (
            PipelineModel.load(f"{path}/stages")
            if folders.exists(spark, f"{path}/stages")
            else None
        )
        return cls(model_data["lexicon"], stages, model_data["prior"])
