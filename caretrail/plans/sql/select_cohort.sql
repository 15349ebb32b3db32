WITH audience AS (
    SELECT dg_id, npi_number, primary_specialty, "exclude",
        (EXISTS (SELECT 1 FROM load_clean_events e WHERE e.dg_id = v.dg_id))::INTEGER AS has_event
    FROM flag_excluded_visitors v
    WHERE professional_designation = 'Physician' AND npi_number IS NOT NULL AND contains(primary_specialty, 'Onc')
)
SELECT DISTINCT list_name, a.* FROM target_lists t JOIN audience a ON a.npi_number = t.npi_number
UNION ALL SELECT NULL, * FROM audience WHERE "exclude" = 0
