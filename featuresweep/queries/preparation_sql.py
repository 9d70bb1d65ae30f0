"""DuckDB reference SQL for the preprocessing queries."""

from featuresweep.queries.inputs_sql import (
    BANKNOTE_CTES,
    CATEGORY_CODE_CTES,
    CONNECTION_EXAMPLE_CTES,
    CONNECTION_FEATURES,
    BANKNOTE_FEATURES,
    NUMERIC_FEATURES,
    SPLIT_EXPR,
    TEXT_FEATURES,
    TRAINED_CODE_EXPR,
    BINARY_CLASS_EXPR,
    expand_template,
)

BINARY_CLASSES = (
    f"SELECT conn_id, set_name, {BINARY_CLASS_EXPR} AS class FROM connections"
)

CODES_PER_SET = f"""
WITH {CATEGORY_CODE_CTES}
SELECT own.set_name, feature, category, own.n_rows, own.code::INT AS code, trained.code::INT AS train_code
FROM codes own LEFT JOIN trained_codes trained USING (feature, category)"""

ENCODED_CATEGORIES = f"""
WITH {CATEGORY_CODE_CTES}
SELECT conn_id, set_name, {expand_template(TRAINED_CODE_EXPR + " AS @_code", TEXT_FEATURES)} FROM connections"""

PER_SET_AND_TRAINED_LABELS = f"""
WITH {CONNECTION_EXAMPLE_CTES},
own AS (
    SELECT set_name, 2 * count(*) FILTER (two_valued = 'normal') <= count(*) AS normal_is_rarer
    FROM usable GROUP BY set_name
)
SELECT conn_id, set_name, two_valued AS class,
       ((two_valued = 'normal') = normal_is_rarer)::DOUBLE AS own_label, (two_valued = rarer)::DOUBLE AS train_label
FROM usable JOIN own USING (set_name), learned"""

NUMERIC_RECORDS = f"""
WITH {CONNECTION_EXAMPLE_CTES}
SELECT conn_id, set_name, {expand_template("@", CONNECTION_FEATURES)}, two_valued AS class FROM coded"""

FEATURE_VECTORS = f"""
WITH {BANKNOTE_CTES}
SELECT note_id, [{expand_template("@", BANKNOTE_FEATURES)}] AS features, class FROM complete_notes"""

SPLIT_ASSIGNMENTS = f"SELECT note_id, {SPLIT_EXPR} AS side FROM banknotes"

MIXED_EXAMPLES = f"WITH {CONNECTION_EXAMPLE_CTES} SELECT * FROM examples"

STANDARD_SCALED = f"WITH {CONNECTION_EXAMPLE_CTES} SELECT conn_id, set_name, {expand_template('@', NUMERIC_FEATURES)} FROM scaled"

_MIN_MAX_AGGREGATES = expand_template(
    "min(@) AS low_@, max(@) AS high_@", BANKNOTE_FEATURES
)
_MIN_MAX_SCALE_EXPR = (
    "CASE WHEN low_@ = high_@ THEN 0.5 ELSE (@ - low_@) / (high_@ - low_@) END"
)

NUMERIC_EXAMPLES = f"""
WITH {BANKNOTE_CTES},
learned AS (
    SELECT {_MIN_MAX_AGGREGATES}, (2 * sum(class) <= count(*))::DOUBLE AS rarer
    FROM labelled_notes WHERE side = 'train' HAVING count(*) > 0
)
SELECT note_id, side, (class = rarer)::DOUBLE AS label,
       [{expand_template(f"least(greatest({_MIN_MAX_SCALE_EXPR}, 0), 1)", BANKNOTE_FEATURES)}] AS features
FROM labelled_notes, learned"""

MIN_MAX_SCALED = f"""
WITH {BANKNOTE_CTES},
learned AS (SELECT {_MIN_MAX_AGGREGATES} FROM complete_notes WHERE side = 'train' HAVING count(*) > 0)
SELECT note_id, side, {expand_template(_MIN_MAX_SCALE_EXPR + " AS @", BANKNOTE_FEATURES)} FROM complete_notes, learned"""

_NORMALIZED_COLUMNS = expand_template(
    "CASE WHEN size = 0 THEN 0 ELSE @ / size END AS @", BANKNOTE_FEATURES
)

L1_NORMALIZED = f"""
WITH {BANKNOTE_CTES}
SELECT note_id, {_NORMALIZED_COLUMNS} FROM (SELECT *, {expand_template("abs(@)", BANKNOTE_FEATURES, " + ")} AS size FROM complete_notes)"""

LINF_NORMALIZED = f"""
WITH {BANKNOTE_CTES}
SELECT note_id, {_NORMALIZED_COLUMNS} FROM (SELECT *, greatest({expand_template("abs(@)", BANKNOTE_FEATURES)}) AS size FROM complete_notes)"""

_STANDARD_SCALE_EXPR = "CASE WHEN min(@) OVER () < max(@) OVER () THEN @ / stddev_samp(@) OVER () ELSE 0 END AS @"

SCALED_L1_NORMALIZED = f"SELECT note_id, {expand_template(_STANDARD_SCALE_EXPR, BANKNOTE_FEATURES)} FROM ({L1_NORMALIZED})"
