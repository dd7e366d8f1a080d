-- Whether each requested run date is zero-padded YYYY-MM-DD naming a real date.
SELECT request_id, stage, run_date,
  coalesce(regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND TRY_CAST(run_date AS DATE) IS NOT NULL
           AND strftime(TRY_CAST(run_date AS DATE), '%Y-%m-%d') = run_date, false) AS valid
FROM run_requests
