"""DuckDB CTEs and SQL fragments shared by multiple queries."""

# CTEs that classify objects, discover datasets and map each object to its dataset.
LISTING_SQL = """
WITH objects AS (
    SELECT *, parts[1] AS feed, len(parts) AS depth,
        len(parts) > 1 AND parts[1] IN ('batch', 'auto_upload') AS under_feed,
        NOT list_contains(parts, '') AS is_file,
        CASE WHEN parts[-1] IN ('', '_SUCCESS') OR ends_with(parts[-1], '.crc') THEN 'marker'
             WHEN contains(parts[-1], '.schema') THEN 'sidecar'
             ELSE 'data' END AS kind
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM feed_objects)
), datasets AS (
    SELECT *, feed = 'batch' OR table_name IN (SELECT table_name FROM upload_allowlist) AS admitted
    FROM (
        SELECT DISTINCT feed, array_to_string(parts[2:depth - 2], '$') AS table_name,
            array_to_string(parts[1:depth - 2], '/') || '/' AS folder
        FROM objects WHERE under_feed AND is_file AND kind = 'data' AND depth IN (5, 6))
), owned AS (
    SELECT object_key, size_bytes, modified_at, kind, datasets.*
    FROM objects JOIN datasets ON is_file AND starts_with(object_key, folder)
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY length(folder) DESC) = 1
)"""

# Extends LISTING_SQL with sidecar column names and each dataset's layout and column types.
LAYOUTS_SQL = f"""{LISTING_SQL}, sidecars AS (
    SELECT owned.*,
        string_split(regexp_replace(coalesce(body, ''), '[ \\n\\r]', '', 'g'), '|') AS names
    FROM owned LEFT JOIN feed_sidecars USING (object_key) WHERE kind = 'sidecar'
), winners AS (
    SELECT table_name, max(object_key) AS sidecar_key, arg_max(names, object_key) AS names
    FROM sidecars WHERE feed = 'batch' GROUP BY ALL
), layouts AS (
    SELECT datasets.*, sidecar_key,
        CASE WHEN sidecar_key IS NULL THEN 'default' WHEN feed = 'batch' THEN 'sidecar'
             ELSE 'inherited' END AS origin,
        coalesce(names, ['date', 'domain', 'countrycode', 'platform', 'browsertype', 'gender',
                         'age', 'uniquevisitors', 'pageviews']) AS layout,
        list_contains(layout, '')
            OR len(list_distinct([lower(name) FOR name IN layout])) < len(layout) AS broken,
        CASE WHEN list_contains(layout, 'date') THEN 'date'
             WHEN list_contains(layout, 'udate') THEN 'udate' END AS day_column
    FROM datasets LEFT JOIN winners USING (table_name)
), layout_columns AS (
    SELECT * EXCLUDE (sql_type), column_types.sql_type IS NULL AS is_new,
        coalesce(column_types.sql_type, 'varchar(3000)') AS sql_type
    FROM (SELECT *, unnest(layout) AS column_name, generate_subscripts(layout, 1) AS ordinal
          FROM layouts)
    LEFT JOIN column_types USING (column_name)
)"""

# Canonical string form of ``field`` for its ``sql_type``; null if ``is_null`` or invalid.
TYPED_FIELD_SQL = """
    CASE WHEN is_null THEN NULL
         WHEN sql_type = 'date' THEN
             if(regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field > '0001',
                try_cast(field AS date)::varchar, NULL)
         WHEN sql_type = 'int' THEN
             if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS int)::varchar, NULL)
         WHEN length(field) <= try_cast(sql_type[9:-2] AS int) THEN field END"""

# Extends LAYOUTS_SQL with parsed and validated lines, and the status of each load and merge.
LINES_SQL = f"""{LAYOUTS_SQL}, raw_lines AS (
    SELECT feed, table_name, object_key, modified_at, line_no, line,
        string_split(line, '|') AS pieces
    FROM owned JOIN feed_lines USING (object_key) WHERE kind = 'data'
), fields AS (
    SELECT feed, table_name, object_key, line_no, ordinal, column_name, sql_type, day_column,
        column_name IN ('uniqueguids', 'uniquevisitors', 'pageviews') AS is_measure,
        pieces[ordinal] AS field,
        field = '\\N' OR field = '' AND sql_type IN ('date', 'int') AS is_null,
        {TYPED_FIELD_SQL} AS typed,
        is_null OR typed IS NOT NULL AS fits
    FROM raw_lines JOIN layout_columns USING (feed, table_name)
    WHERE NOT broken AND len(pieces) = len(layout)
), lines AS (
    SELECT *, coalesce(all_fit, false) AS valid
    FROM raw_lines JOIN layouts USING (feed, table_name) LEFT JOIN (
        SELECT object_key, line_no, bool_and(fits) AS all_fit,
            map(list(column_name ORDER BY ordinal), list(typed ORDER BY ordinal)) AS cells,
            list(if(is_measure, NULL, typed) ORDER BY ordinal) AS row_key,
            max(typed) FILTER (column_name = day_column)::date AS day,
            sum(coalesce(if(is_measure, typed, NULL)::bigint, 0))::bigint AS measure_total
        FROM fields GROUP BY ALL) USING (object_key, line_no)
), loads AS (
    SELECT layouts.*, coalesce(n_lines, 0) AS n_lines, coalesce(n_invalid, 0) AS n_invalid,
        NOT broken AND coalesce(counts.n_invalid, 0) = 0 AS loaded
    FROM layouts LEFT JOIN (
        SELECT feed, table_name, count(*) AS n_lines, count(*) FILTER (NOT valid) AS n_invalid
        FROM lines GROUP BY ALL) counts USING (feed, table_name)
), merges AS (
    SELECT table_name, bool_and(loaded) AS merged
    FROM loads WHERE admitted AND NOT broken GROUP BY ALL HAVING count(*) = 2
)"""

# Projects a line's parsed values onto the page hit schema.
HIT_CELLS_SQL = """
    cells['udate']::date AS udate, cells['domainname'] AS domainname,
    cells['countrycode'] AS countrycode, cells['platform'] AS platform,
    cells['browsertype'] AS browsertype, cells['gender'] AS gender, cells['age'] AS age,
    cells['domain'] AS domain, cells['path'] AS path, cells['params'] AS params,
    cells['uniqueguids']::int AS uniqueguids, cells['pageviews']::int AS pageviews"""

# Whether the URL in ``hits`` matches the rule in ``rules``; null is treated as false.
RULE_HOLDS_SQL = """(
    (rules.domain_equals IS NULL OR hits.domain = rules.domain_equals)
    AND (rules.domain_like IS NULL OR hits.domain ILIKE rules.domain_like)
    AND (rules.path_equals IS NULL OR hits.path = rules.path_equals)
    AND (rules.path_like IS NULL OR hits.path ILIKE rules.path_like)
    AND (rules.params_equals IS NULL OR hits.params = rules.params_equals))"""

ANY_RULE_HOLDS_SQL = (
    f"EXISTS (SELECT 1 FROM checkout_rules rules WHERE {RULE_HOLDS_SQL})"
)

# Percentage change from ``prev_visitors`` to ``visitors``; integer math rounds ties exactly.
PCT_DIFF_SQL = """
    CASE WHEN visitors = prev_visitors THEN 0::double
         WHEN prev_visitors = 0 THEN 999999.99::double
         ELSE sign(visitors - prev_visitors) * sign(prev_visitors)
             * ((abs(visitors - prev_visitors)::hugeint * 20000 + abs(prev_visitors))
                // (2 * abs(prev_visitors))) / 100 END"""

# The dates for which data is expected as of the run date.
DUE_DAYS_SQL = """(SELECT range::date AS day
    FROM range(DATE '2014-01-02', DATE '2014-12-30', INTERVAL 1 DAY))"""

# Key columns of the typed tables.
VIDEO_KEY = "udate, countrycode, city, platform, gender, age, episodeid"
TV_KEY = "date, udate, countrycode, city, platform, browsertype, gender, age, episodeid"
HIT_KEY = "udate, domainname, countrycode, platform, browsertype, gender, age, domain, path, params"
TRAFFIC_KEY = "topic, date, domain, countrycode, platform, browsertype, gender, age"
LOAN_KEY = (
    "topic, udate, province, city, loanamount, loanpurpose, creditscore, approved"
)


def as_of_sql(statement: str, cutoff: str) -> str:
    """Wrap ``statement`` in a subquery that sees only objects delivered before ``cutoff``."""
    return f"""(
        WITH feed_objects AS (FROM main.feed_objects WHERE modified_at < TIMESTAMP '{cutoff}')
        FROM ({statement}))"""
