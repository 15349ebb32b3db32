WITH RECURSIVE used AS (
    SELECT DISTINCT dg_id, machine_fingerprint FROM load_clean_events JOIN visitors USING (dg_id)
), links AS (
    SELECT a.dg_id, b.dg_id AS linked_id FROM visitors a JOIN visitors b USING (npi_number)
    UNION SELECT a.dg_id, b.dg_id FROM used a JOIN used b USING (machine_fingerprint)
), reachable AS (
    SELECT dg_id, dg_id AS reached_id FROM visitors
    UNION SELECT r.dg_id, l.linked_id FROM reachable r JOIN links l ON l.dg_id = r.reached_id
)
SELECT r.dg_id, min(reached_id) AS group_id, count(*) AS group_size, count(DISTINCT npi_number) AS group_npis
FROM reachable r JOIN visitors v ON v.dg_id = r.reached_id
GROUP BY r.dg_id
