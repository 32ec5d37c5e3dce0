WITH per AS (
    SELECT task_name, count(*) AS n, count(DISTINCT version) AS versions, max(version) AS top FROM recon_control GROUP BY task_name
),
dist AS (SELECT task_name, count(*) AS d FROM (SELECT DISTINCT * FROM recon_control) GROUP BY task_name),
bv AS (SELECT task_name, version, max(last_upd_value) AS w FROM recon_control GROUP BY task_name, version),
st AS (
    SELECT task_name, sum(CASE WHEN prev IS NOT NULL AND NOT coalesce(w > prev, FALSE) THEN 1 ELSE 0 END) AS back,
           arg_min(w, version) AS first_cutoff, arg_max(w, version) AS last_cutoff
    FROM (SELECT *, lag(w) OVER (PARTITION BY task_name ORDER BY version) AS prev FROM bv) GROUP BY task_name
)
SELECT per.task_name, per.versions, per.n - dist.d AS duplicate_rows, per.top - per.versions AS missing_versions,
       CAST(st.back AS BIGINT) AS backward_steps, st.first_cutoff, st.last_cutoff
FROM per JOIN dist USING (task_name) JOIN st USING (task_name)
