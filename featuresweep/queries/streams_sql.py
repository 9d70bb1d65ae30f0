"""DuckDB reference SQL for the output of the streaming queries once all input is processed."""

from featuresweep.queries.evaluation_sql import CONFUSION_AGGREGATES, CURVE_CTES
from featuresweep.queries.loading_sql import PARSED_CONNECTIONS_CTE
from featuresweep.queries.selection_sql import RANKED_FEATURE_CTES

LINE_STATUSES = f"""
WITH {PARSED_CONNECTIONS_CTE}
SELECT line_id, set_name, status, CASE WHEN status = 'loaded' THEN service END AS service,
       CASE WHEN status = 'loaded' THEN two_valued END AS class
FROM checked WHERE NOT is_blank"""

SCORES_PER_SET = f"WITH {RANKED_FEATURE_CTES} SELECT set_name, feature, statistic, dof, p_value FROM scores"

DAILY_CONFUSION_COUNTS = f"""
WITH {CURVE_CTES}
SELECT run_id, model, k, scored_at::DATE AS score_day, {CONFUSION_AGGREGATES} FROM scores GROUP BY run_id, model, k, score_day"""

ROC_AND_PR_AUC = f"WITH {CURVE_CTES} SELECT * FROM areas"
