SELECT d.adm_no, d.name,
       CASE WHEN c.branch_id IS NULL OR c.branch_id = '' THEN '-' ELSE c.branch_id END AS branch_id,
       CASE WHEN c.sem_number IS NULL OR c.sem_number = 0 THEN '-'
            ELSE CAST(c.sem_number AS VARCHAR) END AS sem_number,
       CASE WHEN d.status IS NULL OR d.status = '' THEN 'Unknown' ELSE d.status END AS status
FROM student_details d
LEFT JOIN student_class c ON upper(trim(c.adm_no)) = upper(trim(d.adm_no))
