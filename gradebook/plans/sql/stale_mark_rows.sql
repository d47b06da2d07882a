WITH keys AS (
    SELECT DISTINCT upper(trim(subject_code)) AS sub, upper(trim(branch_id)) AS br, sem_number
    FROM t_assignment
)
SELECT m.adm_no, m.subject_code,
       CASE WHEN c.adm_no IS NULL THEN 'no_placement' ELSE 'no_class' END AS reason
FROM component_marks m
LEFT JOIN student_class c ON upper(trim(c.adm_no)) = upper(trim(m.adm_no))
WHERE NOT EXISTS (SELECT 1 FROM keys k
                  WHERE k.sub = upper(trim(m.subject_code))
                    AND k.br = upper(trim(c.branch_id)) AND k.sem_number = c.sem_number)
