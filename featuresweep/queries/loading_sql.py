"""DuckDB reference SQL for the loading queries."""

from featuresweep.queries.inputs_sql import (
    CONNECTION_FEATURES,
    BANKNOTE_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    BINARY_CLASS_EXPR,
    expand_template,
)

_FIELDS_EXPR = """list_transform(
    regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
    lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), ''))"""
_NUMBER_PATTERN = r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *|NaN|-?Inf"


def _cast_fields(columns: list[str], text_cols: list[str]) -> str:
    return ", ".join(
        (
            f"fields[{index}] AS {name}"
            if name in text_cols
            else f"CASE WHEN regexp_full_match(fields[{index}], '{_NUMBER_PATTERN}') THEN fields[{index}]::DOUBLE END AS {name}"
        )
        for index, name in enumerate(columns, start=1)
    )


PARSED_CONNECTIONS_CTE = f"""
parsed AS (
    SELECT line_id, set_name, file_name, regexp_full_match(line, ' *') AS is_blank,
           {_cast_fields([*CONNECTION_FEATURES, "class", "level"], [*TEXT_FEATURES, "class"])}
    FROM (SELECT *, {_FIELDS_EXPR} AS fields FROM connection_lines)
),
checked AS (
    SELECT *, {BINARY_CLASS_EXPR} AS two_valued,
           CASE WHEN is_blank THEN 'blank'
                WHEN {expand_template("@ IS NULL", CONNECTION_FEATURES, " OR ")} THEN 'missing'
                WHEN {expand_template("NOT isfinite(@) OR @ < 0", NUMERIC_FEATURES, " OR ")} THEN 'out_of_range'
                ELSE 'loaded' END AS status
    FROM parsed
)"""

CONNECTION_FIELDS = f"WITH {PARSED_CONNECTIONS_CTE} SELECT * EXCLUDE (file_name, is_blank) FROM parsed WHERE NOT is_blank"

BANKNOTE_FIELDS = f"""
SELECT line_id, {_cast_fields([*BANKNOTE_FEATURES, "class"], [])}
FROM (SELECT line_id, {_FIELDS_EXPR} AS fields FROM banknote_lines WHERE NOT regexp_full_match(line, ' *'))"""

LINES_PER_FILE = f"""
WITH {PARSED_CONNECTIONS_CTE}
SELECT set_name, file_name, count(*) AS n_lines,
       {expand_template("count(*) FILTER (status = '@') AS n_@", ["blank", "missing", "out_of_range", "loaded"])},
       count(*) FILTER (status = 'loaded' AND two_valued = 'attack') AS n_attack
FROM checked GROUP BY set_name, file_name"""
