"""CTEs and expressions shared by the DuckDB reference queries.

They follow the textbook definitions and share no code with the Spark plans that they validate.
"""

# The feature columns of the connections and banknotes tables, in schema order.
CONNECTION_FEATURES = """
    duration protocol_type service flag src_bytes dst_bytes land wrong_fragment urgent hot num_failed_logins
    logged_in num_compromised root_shell su_attempted num_root num_file_creations num_shells num_access_files
    num_outbound_cmds is_host_login is_guest_login count srv_count serror_rate srv_serror_rate rerror_rate
    srv_rerror_rate same_srv_rate diff_srv_rate srv_diff_host_rate dst_host_count dst_host_srv_count
    dst_host_same_srv_rate dst_host_diff_srv_rate dst_host_same_src_port_rate dst_host_srv_diff_host_rate
    dst_host_serror_rate dst_host_srv_serror_rate dst_host_rerror_rate dst_host_srv_rerror_rate
""".split()
BANKNOTE_FEATURES = ["variance", "skewness", "curtosis", "entropy"]
TEXT_FEATURES = ["protocol_type", "service", "flag"]
NUMERIC_FEATURES = [name for name in CONNECTION_FEATURES if name not in TEXT_FEATURES]


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, replacing every ``@`` with the name, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


BINARY_CLASS_EXPR = "CASE WHEN class = 'normal' THEN 'normal' ELSE 'attack' END"

VALID_CONNECTIONS_CTE = f"""
usable AS (
    SELECT *, {BINARY_CLASS_EXPR} AS two_valued FROM connections
    WHERE {expand_template("@ IS NOT NULL", TEXT_FEATURES, " AND ")}
      AND {expand_template("isfinite(@) AND @ >= 0", NUMERIC_FEATURES, " AND ")}
)"""

CATEGORY_CODE_CTES = f"""{VALID_CONNECTIONS_CTE},
codes AS (
    SELECT set_name, feature, category, count(*) AS n_rows,
           row_number() OVER (PARTITION BY set_name, feature ORDER BY count(*) DESC, category) - 1 AS code
    FROM usable UNPIVOT (category FOR feature IN ({expand_template("@", TEXT_FEATURES)}))
    GROUP BY set_name, feature, category
),
trained_codes AS (SELECT * FROM codes WHERE set_name = 'train_full')"""

TRAINED_CODE_EXPR = """coalesce(
    (SELECT code FROM trained_codes WHERE feature = '@' AND category = @),
    (SELECT count(*) FROM trained_codes WHERE feature = '@'))::DOUBLE"""

CONNECTION_EXAMPLE_CTES = f"""{CATEGORY_CODE_CTES},
coded AS (SELECT * REPLACE ({expand_template(TRAINED_CODE_EXPR + " AS @", TEXT_FEATURES)}) FROM usable),
learned AS (
    SELECT {expand_template("CASE WHEN min(@) < max(@) THEN stddev_samp(@) END AS sd_@", CONNECTION_FEATURES)},
           CASE WHEN 2 * count(*) FILTER (two_valued = 'normal') <= count(*) THEN 'normal' ELSE 'attack' END AS rarer,
           count(DISTINCT two_valued) AS n_classes
    FROM coded WHERE set_name = 'train_full'
),
scaled AS (
    SELECT conn_id, set_name, (two_valued = rarer)::DOUBLE AS label,
           {expand_template("coalesce(@ / sd_@, 0) AS @", CONNECTION_FEATURES)}
    FROM coded, learned
),
examples AS (SELECT conn_id, set_name, label, [{expand_template("@", CONNECTION_FEATURES)}] AS features FROM scaled)"""

SPLIT_EXPR = "CASE WHEN ('0x' || md5('11:' || note_id)[:8])::BIGINT < 0.6 * 4294967296 THEN 'train' ELSE 'test' END"

BANKNOTE_CTES = f"""
complete_notes AS (SELECT *, {SPLIT_EXPR} AS side FROM banknotes WHERE {expand_template("isfinite(@)", BANKNOTE_FEATURES, " AND ")}),
labelled_notes AS (SELECT * FROM complete_notes WHERE class IN (0, 1))"""
