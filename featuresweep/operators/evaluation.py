"""Per-group binary classification metrics, computed from ``score`` and 0/1 ``label`` columns.

Scores are never rounded or binned. Tied scores are aggregated before sorting and large groups are
range-partitioned, so neither ties nor group skew can overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from featuresweep.operators.running import Ordering


def confusion_counts(scores: DataFrame, by: Sequence[str], cut: Column) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and ``accuracy`` per group, predicting 1 if ``score > cut``.

    Also supports streaming DataFrames.
    """
    predicted_pos = col("score") > cut
    actual_pos = col("label") == 1
    counts = scores.groupBy(*by).agg(
        count_if(predicted_pos & actual_pos).alias("tp"),
        count_if(predicted_pos & ~actual_pos).alias("fp"),
        count_if(~predicted_pos & actual_pos).alias("fn"),
        count_if(~predicted_pos & ~actual_pos).alias("tn"),
    )
    return counts.withColumn("accuracy", expr("(tp + tn) / (tp + fp + fn + tn)"))


def score_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) per group and distinct ``score``."""
    return scores.groupBy(*by, "score").agg(
        expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")
    )


def _add_descending_sort_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_depth", -col("score"))


@dataclass(frozen=True)
class Curves:
    """Per-group ROC and precision-recall curves and their derived metrics."""

    counts: DataFrame
    ordering: Ordering

    @classmethod
    def of(cls, scores: DataFrame, by: Sequence[str]) -> Curves:
        """Build curves from scored rows."""
        return cls.from_counts(score_counts(scores, by), by, sized_by=scores)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, by: Sequence[str], sized_by: DataFrame
    ) -> Curves:
        """Build curves from ``score_counts``. ``sized_by`` must be cheap to scan and cover all groups and scores."""
        return cls(
            counts, Ordering.fit(_add_descending_sort_key(sized_by), by, ["_depth"])
        )

    @property
    def by(self) -> tuple[str, ...]:
        """The grouping columns."""
        return self.ordering.by

    def _points(self, with_totals: bool = True) -> DataFrame:
        totals = {"n_pos": "pos", "n_neg": "neg"} if with_totals else None
        points = self.ordering.running_sums(
            _add_descending_sort_key(self.counts), {"tp": "pos", "fp": "neg"}, totals
        )
        return points.withColumnRenamed("score", "threshold")

    def points(self) -> DataFrame:
        """Return ``tp``, ``fp``, ``recall``, ``fpr`` and ``prec`` at each distinct score threshold (inclusive)."""
        rates = (
            "try_divide(tp, n_pos) AS recall",
            "try_divide(fp, n_neg) AS fpr",
            "tp / (tp + fp) AS prec",
        )
        return self._points().select(
            *self.by, "threshold", "tp", "fp", *map(expr, rates)
        )

    def thinned(self, n_bins: int = 100) -> DataFrame:
        """Downsample each curve for plotting to at most ``2 * n_bins + 1`` exact points, including both endpoints.

        A point is kept when it enters a new bin on either ROC axis, so every omitted
        point is within ``1 / n_bins`` of the last retained point on both axes.
        """

        def enters_bin(cumulative: str, increment: str, total: str) -> str:
            divisor = f"greatest({total}, 1)"
            return f"({n_bins:d} * {cumulative}) div {divisor} > ({n_bins:d} * ({cumulative} - {increment})) div {divisor}"

        predicate = f"tp + fp = pos + neg OR {enters_bin('tp', 'pos', 'n_pos')} OR {enters_bin('fp', 'neg', 'n_neg')}"
        return (
            self._points().filter(predicate).select(*self.by, "threshold", "tp", "fp")
        )

    def f1(self) -> DataFrame:
        """Return ``tp``, ``fp``, ``fn`` and ``f1`` per distinct score. ``f1`` is 0 when ``tp`` is 0."""
        metrics = ("n_pos - tp AS fn", "2 * tp / (tp + fp + n_pos) AS f1")
        return self._points().select(
            *self.by, "threshold", "tp", "fp", *map(expr, metrics)
        )

    def best_f1(self) -> DataFrame:
        """Return the ``f1`` row with the highest F1 per group, breaking ties by highest threshold."""
        best_df = (
            self.f1()
            .groupBy(*self.by)
            .agg(F.max(struct("f1", "threshold", "tp", "fp", "fn")).alias("best"))
        )
        return best_df.select(
            *self.by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
        )

    def areas(self, cut: Column | None = None) -> DataFrame:
        """Compute ``n_pos``, ``n_neg`` and the exact trapezoidal areas ``au_roc`` and ``au_pr`` per group.

        The precision-recall curve starts at recall 0 with the precision of the highest score.
        ``au_roc`` is null unless both labels are present, and ``au_pr`` is null without positives.
        If ``cut`` is given, also return the ``accuracy`` of predicting 1 when ``score > cut``.
        """
        precision = "tp / (tp + fp)"
        previous_precision = (
            f"coalesce(try_divide(tp - pos, tp + fp - pos - neg), {precision})"
        )
        metrics = [
            expr("sum(pos) AS n_pos"),
            expr("sum(neg) AS n_neg"),
            expr(
                "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS au_roc"
            ),
            expr(
                f"try_divide(sum(pos * ({precision} + {previous_precision})), 2 * sum(pos)) AS au_pr"
            ),
        ]
        if cut is not None:
            n_correct = when(col("threshold") > cut, col("pos")).otherwise(col("neg"))
            metrics.append(
                (F.sum(n_correct) / expr("sum(pos + neg)")).alias("accuracy")
            )
        return self._points(with_totals=False).groupBy(*self.by).agg(*metrics)

    def roc_confidence(self) -> DataFrame:
        """Compute ``n_pos``, ``n_neg``, ``au_roc``, its ``std_error`` and a 95% confidence interval per group.

        The standard error uses the placement values of DeLong, DeLong and Clarke-Pearson (1988), and is
        null if either label has fewer than two scores. The interval is clipped to [0, 1].
        """
        negatives_below = "(n_neg - fp + neg / 2)"
        positives_above = "(tp - pos / 2)"
        sums = (
            self._points()
            .groupBy(*self.by, "n_pos", "n_neg")
            .agg(
                expr(
                    f"try_divide(sum(neg * {positives_above}), double(n_pos) * n_neg) AS au_roc"
                ),
                expr(
                    f"try_divide(sum(pos * pow({negatives_below}, 2)), n_pos * pow(n_neg, 2)) AS pos_squares"
                ),
                expr(
                    f"try_divide(sum(neg * pow({positives_above}, 2)), n_neg * pow(n_pos, 2)) AS neg_squares"
                ),
            )
        )
        variances = (
            f"greatest({label}_squares - au_roc * au_roc, 0D) / (n_{label} - 1)"
            for label in ("pos", "neg")
        )
        std_error = expr(
            f"if(least(n_pos, n_neg) > 1, sqrt({' + '.join(variances)}), NULL)"
        )
        margin = 1.959964 * col("std_error")
        ci = {
            "ci_low": greatest(sums.au_roc - margin, lit(0)),
            "ci_high": least(sums.au_roc + margin, lit(1)),
        }
        stats_df = sums.withColumn("std_error", std_error).drop(
            "pos_squares", "neg_squares"
        )
        return stats_df.withColumns(
            {name: when(margin.isNotNull(), bound) for name, bound in ci.items()}
        )
