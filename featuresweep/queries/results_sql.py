"""DuckDB reference SQL for the queries over past results."""

# Parquet statistics exclude NaN, so DuckDB may optimise away a range filter; ``isfinite`` guards against that.
_CURRENT_RESULTS_CTE = """
current_results AS (
    SELECT run_id, model, k, au_roc, au_pr FROM run_results
    WHERE au_roc BETWEEN 0 AND 1 AND au_pr BETWEEN 0 AND 1 AND isfinite(au_roc + au_pr)
    QUALIFY row_number() OVER (PARTITION BY run_id, model, k ORDER BY written_at DESC, au_roc DESC, au_pr DESC) = 1
)"""

RESULTS_WITH_EXPERIMENT = """
SELECT run_id, dataset, train_set, test_set, model, k, au_roc, au_pr
FROM run_results LEFT JOIN sweep_runs USING (run_id)"""

CURRENT_RESULTS = f"WITH {_CURRENT_RESULTS_CTE} SELECT * FROM current_results"

REPORT_LINES = f"""
WITH {_CURRENT_RESULTS_CTE},
known AS (SELECT * FROM current_results JOIN sweep_runs USING (run_id)),
lines AS (
    SELECT model, run_id, 1 AS section, 0 AS k, concat('Dataset: ', dataset) AS line FROM known
    UNION SELECT model, run_id, 2, 0, concat('Train dataset: ', train_set, '; Test dataset: ', test_set) FROM known
    UNION SELECT model, run_id, 3, k, printf('chiSqNum: %d %.6f %.6f', k, abs(au_roc), abs(au_pr)) FROM known
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY run_id, section, k) AS line_no, run_id, line FROM lines"""

IMPORTED_RESULTS = r"""
WITH trimmed AS (SELECT line_id, file_name, rtrim(line, ' ') AS text FROM report_lines),
headers AS (
    SELECT line_id, file_name, text[10:] AS dataset, lead(text) OVER (PARTITION BY file_name ORDER BY line_id) AS second
    FROM trimmed QUALIFY starts_with(text, 'Dataset: ')
),
named AS (
    SELECT *, CASE WHEN regexp_full_match(second, 'Train dataset: .*; Test dataset: .*')
              THEN regexp_extract(second, 'Train dataset: (.*?); Test dataset: (.*)', ['train', 'test']) END AS names
    FROM headers
),
results AS (
    SELECT *, string_split(text, ' ') AS words FROM trimmed
    WHERE regexp_full_match(text, 'chiSqNum: [0-9]{1,9}( ([0-9]+\.[0-9]+(E[-+]?[0-9]+)?|NaN)){2}')
)
SELECT results.line_id, results.file_name,
       regexp_replace(string_split(results.file_name, '/')[-1], '\.txt$', '') AS model,
       dataset, names.train AS train_set, names.test AS test_set, words[2]::INT AS k,
       nullif(words[3], 'NaN')::DOUBLE AS au_roc, nullif(words[4], 'NaN')::DOUBLE AS au_pr
FROM results ASOF LEFT JOIN named ON results.file_name = named.file_name AND results.line_id > named.line_id"""

RESUME_POINTS = f"""
WITH {_CURRENT_RESULTS_CTE},
requests AS (
    SELECT run_id, coalesce(k_from, 2)::BIGINT AS first_k, coalesce(k_to, 4)::BIGINT AS last_k,
           coalesce(k_step, 1)::BIGINT AS step, ['train_full', 'train_fifth', 'test_full', 'test_hard'] AS known_sets,
           CASE WHEN (dataset IN ('intrusion', 'banknote')) IS NOT TRUE THEN 'unknown_dataset'
                WHEN dataset = 'intrusion' AND (train_set IN known_sets AND test_set IN known_sets) IS NOT TRUE
                    THEN 'unknown_set'
                WHEN NOT (1 <= first_k AND first_k <= last_k AND step >= 1) THEN 'bad_range' END AS problem
    FROM sweep_runs
),
planned AS (
    SELECT run_id, k, unnest(['svm', 'logreg', 'nb']) AS model
    FROM (SELECT run_id, unnest(generate_series(first_k, last_k, step)) AS k FROM requests WHERE problem IS NULL)
),
progress AS (
    SELECT run_id, count(*) AS n_planned, count(au_roc) AS n_done, (min(k) FILTER (au_roc IS NULL))::INT AS next_k
    FROM planned LEFT JOIN current_results USING (run_id, model, k) GROUP BY run_id
)
SELECT run_id,
       CASE WHEN problem IS NOT NULL THEN problem WHEN n_done = n_planned THEN 'complete'
            WHEN n_done = 0 THEN 'not_started' ELSE 'stopped' END AS status,
       n_planned, n_done, next_k
FROM requests LEFT JOIN progress USING (run_id)"""

BEST_AND_WORST_K = f"""
WITH {_CURRENT_RESULTS_CTE}
SELECT run_id, model, count(*) AS n_k,
       first(k ORDER BY au_roc DESC, k) AS best_k, max(au_roc) AS best_au_roc,
       first(au_pr ORDER BY au_roc DESC, k) AS best_au_pr,
       first(k ORDER BY au_roc, k) AS worst_k, min(au_roc) AS worst_au_roc,
       first(au_pr ORDER BY au_roc, k) AS worst_au_pr
FROM current_results GROUP BY run_id, model"""
