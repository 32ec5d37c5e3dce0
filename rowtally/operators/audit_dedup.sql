SELECT recon_id, source_table, job_start, recon_start, source_count, target_count, recon_status, count(*) AS copies
FROM recon_audit GROUP BY recon_id, batch_id, lake_db, source_schema, source_table, target_db, target_table, job_start, recon_start, check_type, source_count, target_count, diff_count, recorded_at, note, file_kind, reject_count, rows_read, rows_written, run_status, audit_col, audit_col_type, last_upd_value, recon_status
