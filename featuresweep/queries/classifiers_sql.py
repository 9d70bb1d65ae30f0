"""DuckDB reference SQL for the naive Bayes queries. The iterative trainers have no SQL equivalent."""

from featuresweep.queries.inputs_sql import CONNECTION_EXAMPLE_CTES, CONNECTION_FEATURES

_NAIVE_BAYES_CTES = f"""{CONNECTION_EXAMPLE_CTES},
training AS (SELECT * FROM examples WHERE set_name = 'train_full'),
priors AS (SELECT label, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior FROM training GROUP BY label),
thetas AS (
    SELECT label, place, ln((sum(x) + 1) / sum(sum(x) + 1) OVER (PARTITION BY label)) AS log_theta
    FROM (SELECT label, unnest(features) AS x, generate_subscripts(features, 1) AS place FROM training)
    GROUP BY label, place
)"""

NAIVE_BAYES_PARAMETERS = f"""
WITH {_NAIVE_BAYES_CTES}
SELECT label, {CONNECTION_FEATURES}[place] AS feature, log_prior, log_theta FROM thetas JOIN priors USING (label)"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH {_NAIVE_BAYES_CTES},
model AS (
    SELECT label AS candidate, log_prior, list(log_theta ORDER BY place) AS log_thetas
    FROM thetas JOIN priors USING (label) GROUP BY label, log_prior
),
odds AS (
    SELECT conn_id, label, sum((2 * candidate - 1) * (log_prior + list_dot_product(features, log_thetas))) AS log_odds
    FROM examples, model WHERE set_name = 'test_full' GROUP BY conn_id, label HAVING count(*) = 2
)
SELECT conn_id, label, (log_odds > 0)::DOUBLE AS prediction,
       round(1 / (1 + exp(least(-log_odds, 700))), 9) AS probability
FROM odds"""
