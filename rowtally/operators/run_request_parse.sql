WITH toks AS (
    SELECT r.*, string_split_regex(regexp_replace(r.args, '^[\s\x0b]+|[\s\x0b]+$', '', 'g'), '\s+') AS t,
           EXISTS (SELECT 1 FROM recon_config_lines c WHERE c.task_name = r.task_name AND c.file_name = 'tables.txt') AS listed
    FROM run_requests r
),
p0 AS (
    SELECT request_id, task_name, job_start, args,
           CASE WHEN len(t) >= 1 AND t[1] = task_name AND listed THEN TRUE ELSE FALSE END AS known,
           len(t) >= 2 AND t[2] = 'INC' AS is_range, len(t) >= 2 AND t[2] = '-f' AS is_step,
           CASE WHEN len(t) >= 3 AND regexp_full_match(t[3], '\d{4}-\d{2}-\d{2}') THEN try_strptime(t[3], '%Y-%m-%d') END AS lo,
           CASE WHEN len(t) >= 4 AND regexp_full_match(t[4], '\d{4}-\d{2}-\d{2}') THEN try_strptime(t[4], '%Y-%m-%d') END AS hi,
           CASE WHEN len(t) >= 3 AND regexp_full_match(t[3], '\d{1,9}') THEN CAST(t[3] AS INTEGER) END AS stepv
    FROM toks
),
parsed AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown_task'
                   WHEN is_range AND (lo IS NULL OR hi IS NULL OR lo > hi) THEN 'bad_date'
                   WHEN is_step AND NOT coalesce(stepv > 0, FALSE) THEN 'bad_step' END AS reason
    FROM p0
)
SELECT request_id, task_name,
       CASE WHEN reason IS NULL THEN CASE WHEN is_range THEN 'range' ELSE 'cutoff' END END AS mode,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN is_step THEN stepv ELSE 240 END AS INTEGER) END AS step_minutes,
       CASE WHEN reason IS NULL AND is_range THEN lo END AS lower,
       CASE WHEN reason IS NULL AND is_range THEN hi END AS upper,
       reason IS NULL AS valid, reason
FROM parsed
