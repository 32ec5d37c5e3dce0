WITH cur AS (
    SELECT task_name, max(version) AS version, arg_max(last_upd_value, version) AS w,
           arg_max(recon_datetime, version) AS recon_datetime, arg_max(source_db_type, version) AS source_db_type,
           arg_max(coalesce(recon_frequency_in_mins, 240), version) AS frequency_minutes
    FROM recon_control GROUP BY task_name
)
SELECT task_name, version, w AS cutoff, recon_datetime, source_db_type,
       CAST(frequency_minutes AS INTEGER) AS frequency_minutes FROM cur
