"""Experiment configuration, validated on construction so that an invalid request fails before any job runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from featuresweep.datasets import BANKNOTE, INTRUSION, Dataset
from featuresweep.models.linear import MODEL_KINDS
from featuresweep.operators.preparation import get_recipe
from featuresweep.operators.splitting import DEFAULT_SEED


class FitScope(StrEnum):
    """The records used to fit category encoding, scaling, label encoding and feature ranking."""

    TRAINING = "training"
    """Fit on the training split only. This is the only option that gives unbiased test scores."""

    EACH_SIDE = "each_side"
    """Fit each split independently. The test split may get different features and inverted labels."""

    BOTH_SIDES = "both_sides"
    """Fit on all records before splitting. This leaks some test data into training."""


def feature_count_range(
    first: int = 2, last: int = 4, step: int = 1
) -> tuple[int, ...]:
    """Return the inclusive range of feature counts to sweep."""
    if not 1 <= first <= last or step < 1:
        raise ValueError(
            f"Feature counts need 1 <= first <= last and step >= 1, not {first}, {last} and {step}"
        )
    return tuple(range(first, last + 1, step))


@dataclass(frozen=True)
class Experiment:
    """Configuration for training on one set and testing on another at each feature count.

    Attributes:
        dataset: The dataset that the records belong to.
        train_set: The set to train on.
        test_set: The set to test on. If it equals ``train_set``, that set is split 60/40 using ``seed``.
        ks: The feature counts. ``None`` disables feature selection, giving one result with all features.
        fit_on: The records used to fit preprocessing and feature selection.
        models: The kinds of classifier to train.
        recipe: The scaling recipe. Defaults to the dataset's recipe.
        seed: The seed for the train/test split.
        ties_by_position: Whether to break p-value ties by column order rather than by strength.
    """

    dataset: Dataset
    train_set: str
    test_set: str
    ks: Sequence[int] | None
    fit_on: FitScope = FitScope.TRAINING
    models: Sequence[str] = MODEL_KINDS
    recipe: str | None = None
    seed: int = DEFAULT_SEED
    ties_by_position: bool = False

    def __post_init__(self):
        self.dataset.require_sets(self.sets)
        get_recipe(self.recipe or self.dataset.recipe)
        FitScope(self.fit_on)
        if self.ks is not None and (
            not self.ks or min(self.ks) < 1 or len(set(self.ks)) < len(self.ks)
        ):
            raise ValueError(
                f"Feature counts must be distinct and at least 1, not {list(self.ks)}"
            )
        if not self.models or len(set(self.models).intersection(MODEL_KINDS)) < len(
            self.models
        ):
            raise ValueError(
                f"Models must be distinct and among {list(MODEL_KINDS)}, not {list(self.models)}"
            )

    @property
    def sets(self) -> tuple[str, str]:
        """The names of the training and test sets."""
        return self.train_set, self.test_set

    @property
    def splits(self) -> bool:
        """Whether a single set must be split into training and test data."""
        return self.train_set == self.test_set

    @property
    def tags(self) -> dict[str, str | int | bool]:
        """The column values that identify this experiment's results within a run."""
        return {
            "dataset": self.dataset.name,
            "train_set": self.train_set,
            "test_set": self.test_set,
            "fit_on": str(self.fit_on),
            "recipe": self.recipe or self.dataset.recipe,
            "seed": self.seed,
            "ties_by_position": self.ties_by_position,
        }


INTRUSION_KS = feature_count_range(4, 40, 2)
BANKNOTE_KS = feature_count_range(2, 4, 1)

# The standard suite fits on its test records to keep new results comparable with
# historical reports. Use the default ``FitScope.TRAINING`` for new experiments.
INTRUSION_FULL = Experiment(
    INTRUSION, "train_full", "test_full", INTRUSION_KS, FitScope.EACH_SIDE
)
INTRUSION_HARD = Experiment(
    INTRUSION, "train_fifth", "test_hard", INTRUSION_KS, FitScope.EACH_SIDE
)
BANKNOTE_SPLIT = Experiment(
    BANKNOTE, "banknote", "banknote", BANKNOTE_KS, FitScope.BOTH_SIDES
)
STANDARD_SUITE = (INTRUSION_FULL, INTRUSION_HARD, BANKNOTE_SPLIT)
