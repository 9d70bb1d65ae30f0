"""DuckDB reference SQL for the evaluation queries."""

CURVE_CTES = """
scores AS (
    SELECT DISTINCT ON (score_id) *, score > CASE WHEN model = 'svm' THEN 0 ELSE 0.5 END AS flagged
    FROM scored_rows WHERE isfinite(score) AND label IN (0, 1)
),
points AS (
    SELECT DISTINCT run_id, model, k, score + 0.0 AS threshold,
           count(*) FILTER (label = 1) OVER above AS tp, count(*) FILTER (label = 0) OVER above AS fp,
           count(*) FILTER (label = 1) OVER own AS n_pos, count(*) FILTER (label = 0) OVER own AS n_neg
    FROM scores
    WINDOW own AS (PARTITION BY run_id, model, k), above AS (PARTITION BY run_id, model, k ORDER BY score DESC)
),
curve AS (
    SELECT *, tp / nullif(n_pos, 0) AS recall, fp / nullif(n_neg, 0) AS fpr, tp / (tp + fp) AS prec,
           2 * tp / (tp + fp + n_pos) AS f1
    FROM points
),
trapezoids AS (
    SELECT run_id, model, k, n_pos, n_neg,
           (fpr - lag(fpr, 1, 0) OVER down) * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER down) * (prec + lag(prec, 1, prec) OVER down) / 2 AS pr
    FROM curve WINDOW down AS (PARTITION BY run_id, model, k ORDER BY threshold DESC)
),
areas AS (SELECT run_id, model, k, n_pos, n_neg, sum(roc) AS au_roc, sum(pr) AS au_pr FROM trapezoids GROUP BY ALL)"""

CONFUSION_AGGREGATES = """
count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
count(*) FILTER (NOT flagged AND label = 1) AS fn, count(*) FILTER (NOT flagged AND label = 0) AS tn,
avg((flagged = (label = 1))::DOUBLE) AS accuracy"""

CONFUSION_COUNTS = f"WITH {CURVE_CTES} SELECT run_id, model, k, {CONFUSION_AGGREGATES} FROM scores GROUP BY run_id, model, k"

CURVE_POINTS = f"WITH {CURVE_CTES} SELECT run_id, model, k, threshold, tp, fp, recall, fpr, prec FROM curve"

ROC_AUC = f"WITH {CURVE_CTES} SELECT * EXCLUDE (au_pr) FROM areas"

PR_AUC = f"WITH {CURVE_CTES} SELECT * EXCLUDE (au_roc) FROM areas"

F1_BY_THRESHOLD = f"WITH {CURVE_CTES} SELECT run_id, model, k, threshold, f1 FROM curve"

BEST_F1 = f"""
WITH {CURVE_CTES}
SELECT run_id, model, k, threshold, tp, fp, n_pos - tp AS fn, f1 FROM curve
QUALIFY row_number() OVER (PARTITION BY run_id, model, k ORDER BY f1 DESC, threshold DESC) = 1"""

AUC_WITH_EXPERIMENT = f"""
WITH {CURVE_CTES}
SELECT run_id, model, k, dataset, train_set, test_set, n_pos + n_neg AS n_rows, au_roc, au_pr
FROM areas LEFT JOIN sweep_runs USING (run_id)"""

ROC_CONFIDENCE = f"""
WITH {CURVE_CTES},
placements AS (
    SELECT a.run_id, a.model, a.k, a.label, a.score_id,
           avg(CASE WHEN a.score = b.score THEN 0.5 ELSE ((a.score > b.score) = (a.label = 1))::DOUBLE END) AS share
    FROM scores a LEFT JOIN scores b ON (a.run_id, a.model, a.k) = (b.run_id, b.model, b.k) AND a.label <> b.label
    GROUP BY ALL
),
errors AS (
    SELECT run_id, model, k, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
           avg(share) FILTER (label = 1) AS au_roc,
           sqrt(var_samp(share) FILTER (label = 1) / n_pos + var_samp(share) FILTER (label = 0) / n_neg) AS std_error
    FROM placements GROUP BY run_id, model, k
)
SELECT *, CASE WHEN std_error IS NOT NULL THEN greatest(au_roc - 1.959964 * std_error, 0) END AS ci_low,
          CASE WHEN std_error IS NOT NULL THEN least(au_roc + 1.959964 * std_error, 1) END AS ci_high
FROM errors"""
