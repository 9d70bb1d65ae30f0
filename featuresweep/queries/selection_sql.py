"""DuckDB reference SQL for the feature selection queries."""

from featuresweep.queries.inputs_sql import (
    BANKNOTE_CTES,
    CONNECTION_EXAMPLE_CTES,
    CONNECTION_FEATURES,
    BANKNOTE_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    VALID_CONNECTIONS_CTE,
    expand_template,
)

# Computes ``scores`` from ``observations (set_name, feature, value, class)``. The p-value is one minus
# the power series of the lower incomplete gamma function.
_CHI_SQUARE_CTES = """
observed AS (SELECT set_name, feature, value, class, count(*) AS o FROM observations GROUP BY ALL),
per_value AS (SELECT set_name, feature, value, sum(o) AS n_value FROM observed GROUP BY ALL),
per_class AS (
    SELECT set_name, feature, class, sum(o) AS n_class, sum(sum(o)) OVER (PARTITION BY set_name, feature) AS n
    FROM observed GROUP BY set_name, feature, class
),
tested AS (
    SELECT set_name, feature, count(DISTINCT value) AS n_values,
           (count(DISTINCT value) - 1) * (count(DISTINCT class) - 1) AS dof,
           sum(pow(coalesce(o, 0) - n_value * n_class / n, 2) / (n_value * n_class / n)) AS statistic
    FROM per_value JOIN per_class USING (set_name, feature) LEFT JOIN observed USING (set_name, feature, value, class)
    GROUP BY set_name, feature
),
scores AS (
    SELECT *, dof / 2 AS a, statistic / 2 AS x,
           CASE WHEN dof = 0 OR statistic = 0 THEN 1
                WHEN x > a + 12 * sqrt(a) + 50 THEN 0
                ELSE round(greatest(0, 1 - list_sum(list_transform(range((30 * sqrt(a) + 200)::BIGINT),
                     lambda i: exp((a + i) * ln(x) - x - lgamma(a + i + 1))))), 9) END::DOUBLE AS p_value
    FROM tested
)"""

RANKED_FEATURE_CTES = f"""{CONNECTION_EXAMPLE_CTES},
observations AS (
    SELECT set_name, feature, value, two_valued AS class
    FROM (
        SELECT set_name, two_valued, {expand_template("@", TEXT_FEATURES)}, {expand_template("abs(@)::VARCHAR AS @", NUMERIC_FEATURES)}
        FROM usable
    )
    UNPIVOT (value FOR feature IN ({expand_template("@", CONNECTION_FEATURES)}))
), {_CHI_SQUARE_CTES},
ranked AS (
    SELECT *, list_position({CONNECTION_FEATURES}, feature)::INT AS feature_no,
           CASE WHEN dof > 0 THEN round((cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof)), 6) END AS z,
           row_number() OVER (PARTITION BY set_name ORDER BY dof = 0, p_value, z DESC, feature_no)::INT AS feature_rank
    FROM scores
)"""

_BANKNOTE_VALUE_CTES = f"""{BANKNOTE_CTES},
note_values AS (
    SELECT feature, value, class FROM labelled_notes UNPIVOT (value FOR feature IN ({expand_template("@", BANKNOTE_FEATURES)}))
)"""

FEATURE_STATISTICS = f"""
SELECT set_name, feature,
       count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
       count(finite) AS n_finite, count(*) FILTER (finite < 0) AS n_negative, avg(finite) AS mean_value,
       stddev_samp(finite) AS std_value, min(finite) AS min_value, max(finite) AS max_value
FROM (
    SELECT set_name, feature, value, CASE WHEN isfinite(value) THEN value END AS finite
    FROM connections UNPIVOT INCLUDE NULLS (value FOR feature IN ({expand_template("@", NUMERIC_FEATURES)}))
)
GROUP BY set_name, feature"""

CONNECTION_SCORES = f"""
WITH {RANKED_FEATURE_CTES}
SELECT feature, feature_no, n_values, statistic, dof, p_value FROM ranked WHERE set_name = 'train_full'"""

CONTINUOUS_SCORES = f"""
WITH {_BANKNOTE_VALUE_CTES}, observations AS (SELECT 'all' AS set_name, * FROM note_values), {_CHI_SQUARE_CTES}
SELECT feature, n_values, statistic, dof, p_value FROM scores"""

DECILE_SCORES = f"""
WITH {_BANKNOTE_VALUE_CTES},
observations AS (
    SELECT 'all' AS set_name, feature, class,
           10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // count(*) OVER (PARTITION BY feature) AS value
    FROM note_values
), {_CHI_SQUARE_CTES}
SELECT feature, n_values AS n_buckets, statistic, dof, p_value FROM scores"""

BEST_FEATURES = f"""
WITH {RANKED_FEATURE_CTES}
SELECT feature, feature_rank, statistic, dof, p_value FROM ranked
WHERE set_name = 'train_full' AND feature_rank <= 25"""

SELECTED_FEATURE_EXAMPLES = f"""
WITH {RANKED_FEATURE_CTES},
kept AS (
    SELECT coalesce(list(feature_no ORDER BY feature_no), range(1, 26)) AS places
    FROM ranked WHERE set_name = 'train_full' AND feature_rank <= 25
)
SELECT conn_id, set_name, label, list_select(features, places) AS features FROM examples, kept"""

SELECTION_AGREEMENT = f"""
WITH {RANKED_FEATURE_CTES},
slots AS (
    SELECT set_name, k::INT AS k, feature, row_number() OVER (PARTITION BY set_name, k ORDER BY feature_no) AS slot
    FROM ranked JOIN range(4, 41, 2) counts(k) ON feature_rank <= k
),
trained AS (SELECT k, feature, slot FROM slots WHERE set_name = 'train_full')
SELECT set_name, k, count(trained.slot)::INT AS n_shared,
       (count(*) FILTER (own.slot = trained.slot))::INT AS n_same_slot
FROM slots own LEFT JOIN trained USING (k, feature)
WHERE set_name <> 'train_full' AND EXISTS (FROM trained)
GROUP BY set_name, k"""

FEATURE_DISTANCES = f"""
WITH {RANKED_FEATURE_CTES},
counted AS (
    SELECT feature, value, count(*) FILTER (set_name = 'train_full') AS a, count(*) FILTER (set_name = 'test_full') AS b
    FROM observations GROUP BY ALL HAVING a + b > 0
),
gaps AS (
    SELECT *, a / nullif(sum(a) OVER own, 0) - b / nullif(sum(b) OVER own, 0) AS gap
    FROM counted WINDOW own AS (PARTITION BY feature)
),
added AS (SELECT *, sum(gap) OVER (PARTITION BY feature ORDER BY try_cast(value AS DOUBLE)) AS gap_so_far FROM gaps)
SELECT feature, if(feature IN {TEXT_FEATURES}, 'variation', 'ks') AS measure,
       if(feature IN {TEXT_FEATURES}, sum(abs(gap)) / 2, max(abs(gap_so_far))) AS distance,
       sum(if(a = 0, b, 0))::BIGINT AS n_unseen
FROM added GROUP BY feature"""

RECORD_OVERLAP = f"""
WITH {VALID_CONNECTIONS_CTE},
marked AS (
    SELECT set_name, two_valued, row_number() OVER own = 1 AS is_first,
           min(two_valued) OVER own <> max(two_valued) OVER own AS conflicts,
           min(two_valued) FILTER (set_name = 'train_full') OVER equal AS lowest,
           max(two_valued) FILTER (set_name = 'train_full') OVER equal AS highest
    FROM usable
    WINDOW equal AS (PARTITION BY {expand_template("@", CONNECTION_FEATURES)}),
           own AS (PARTITION BY set_name, {expand_template("@", CONNECTION_FEATURES)})
)
SELECT set_name, count(*) AS n_rows, count(*) FILTER (is_first) AS n_distinct,
       count(*) FILTER (conflicts) AS n_conflicting, count(lowest) AS n_seen,
       count(*) FILTER (two_valued NOT IN (lowest, highest)) AS n_contradicted
FROM marked GROUP BY set_name"""
