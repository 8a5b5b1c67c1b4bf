"""Common table expressions shared by the queries' SQL statements (DuckDB dialect, timestamps in UTC)."""


def _csv_records_sql(table: str, header: str) -> str:
    """Build SQL that parses ``table`` into ``(line_id, well_formed, f1, f2, ...)``, skipping blank and header lines."""
    groups = range(1, header.count(",") + 2)
    pattern = "^" + ",".join('("(?:[^"]|"")*"|[^",]*)' for _ in groups) + "$"
    field_exprs = ", ".join(
        f"""nullif(replace(regexp_replace(regexp_extract(line, '{pattern}', {group}), '^"|"$', '', 'g'), '""', '"'), '')
        AS f{group}"""
        for group in groups
    )
    return rf"""
    SELECT line_id, regexp_matches(line, '{pattern}') AS well_formed, {field_exprs}
    FROM (SELECT line_id, regexp_replace(regexp_replace(raw_line, '^\x{{FEFF}}', ''), '\r$', '') AS line FROM {table})
    WHERE line NOT IN ('', '{header}')"""


def _parse_bigint_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN try_cast({expr} AS BIGINT) END"


def sliding_windows_sql(clicks_table: str) -> str:
    """Build a CTE that expands each click with a movie ID and event time into its two sliding windows."""
    return f"""windows AS (
    SELECT *,
           strftime(make_timestamp(start_micros), '%Y-%m-%d %H:%M:%S') AS window_start,
           strftime(make_timestamp(start_micros + 10000000), '%Y-%m-%d %H:%M:%S') AS window_end
    FROM (SELECT *, (floor(epoch_us(event_time) / 5000000)::BIGINT - unnest([0, 1])) * 5000000 AS start_micros
          FROM {clicks_table} WHERE movie_id IS NOT NULL AND event_time IS NOT NULL))"""


def updated_totals_sql(clicks_table: str) -> str:
    """Build a CTE that adds the clicks in ``clicks_table`` to the stored per-movie totals."""
    return f"""totals AS (
    SELECT movie_id, sum(total_click)::BIGINT AS total_click, make_timestamp(max(micros)) AS update_time
    FROM (SELECT movie_id, total_click, epoch_us(update_time) AS micros FROM stored_totals
          UNION ALL SELECT movie_id, 1, epoch_us(event_time) FROM {clicks_table} WHERE movie_id IS NOT NULL)
    GROUP BY movie_id)"""


PARSED_MOVIES = f"""parsed_movies AS (
    SELECT line_id, movie_id,
           CASE WHEN NOT well_formed THEN 'bad_fields' WHEN movie_id IS NULL THEN 'bad_id' ELSE 'ok' END AS status,
           CASE WHEN movie_id IS NOT NULL THEN f2 END AS title,
           CASE WHEN movie_id IS NOT NULL THEN f3 END AS category
    FROM (SELECT *, {_parse_bigint_sql("f1")} AS movie_id
          FROM ({_csv_records_sql("movie_lines", "movieId,title,category")})))"""

PARSED_RATINGS = rf"""parsed_ratings AS (
    SELECT line_id, user_id, movie_id, rating, rated_at,
           CASE WHEN NOT well_formed THEN 'bad_fields'
                WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'incomplete' ELSE 'ok' END AS status
    FROM (SELECT *, {_parse_bigint_sql("f1")} AS user_id, {_parse_bigint_sql("f2")} AS movie_id,
                 CASE WHEN regexp_full_match(f3, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(f3 AS DOUBLE) END AS rating,
                 {_parse_bigint_sql("f4")} AS rated_at
          FROM ({_csv_records_sql("rating_lines", "userId,movieId,rating,timestamp")})))"""

PARSED_LOG = rf"""parsed_log AS (
    SELECT line_id, batch_no, {_parse_bigint_sql("trim(movie_str, ' ')")} AS movie_id,
           CASE WHEN regexp_full_match(trim(time_str, ' '), '\d\d\d\d/\d\d?/\d\d? ([01]?\d|2[0-3]):[0-5]\d')
                THEN try_strptime(trim(time_str, ' '), '%Y/%m/%d %H:%M') END AS event_time
    FROM click_log)"""

CATALOG = """catalog AS (
    SELECT movie_id, min(title) AS title, min(category) AS category
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id)"""

TIMED_CLICKS = """timed AS (
    SELECT click_id, movie_id, batch_no, make_timestamp(epoch_us(event_time)) AS event_time
    FROM click_stream WHERE movie_id IS NOT NULL AND event_time IS NOT NULL)"""

HIGH_WATER_MARKS = f"""{TIMED_CLICKS}, fronts AS (
    SELECT batch_no, (SELECT epoch_us(max(event_time)) FROM timed t WHERE t.batch_no < b.batch_no) AS front
    FROM (SELECT DISTINCT batch_no FROM click_stream) b)"""

VALID_RATINGS = """usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

LATEST_RATINGS = f"""{VALID_RATINGS}, latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""
