SELECT 'student' AS entity, adm_no AS entity_key, status,
       CASE WHEN status = 'Active' THEN 'active' ELSE 'other' END AS status_class
FROM student_details
UNION ALL
SELECT 'professor', CAST(p_id AS VARCHAR), status,
       CASE WHEN status = 'Active' THEN 'active' WHEN status = 'On Leave' THEN 'on_leave'
            ELSE 'other' END
FROM professor
