-- Logged row counts per load instant against the landing rows stamped with it.
WITH logged AS (
    SELECT last_load_time AS load_time, count(*) AS files, sum(row_count) AS logged_rows
    FROM load_history WHERE status = 'LOADED' GROUP BY 1
), landed AS (
    SELECT _loaded_at AS load_time, count(*) AS landing_rows FROM survey_landing
    WHERE _loaded_at IS NOT NULL GROUP BY 1
)
SELECT coalesce(g.load_time, l.load_time) AS load_time,
       CAST(coalesce(g.files, 0) AS BIGINT) AS files,
       CAST(coalesce(g.logged_rows, 0) AS BIGINT) AS logged_rows,
       CAST(coalesce(l.landing_rows, 0) AS BIGINT) AS landing_rows,
       coalesce(g.logged_rows, 0) = coalesce(l.landing_rows, 0) AS matched
FROM logged g FULL OUTER JOIN landed l ON g.load_time = l.load_time
