WITH needed AS (
    SELECT DISTINCT upper(trim(c.adm_no)) AS adm_no, upper(trim(t.subject_code)) AS subject_code
    FROM student_class c
    JOIN t_assignment t ON upper(trim(t.branch_id)) = upper(trim(c.branch_id))
                       AND t.sem_number = c.sem_number
    WHERE c.adm_no IS NOT NULL AND t.subject_code IS NOT NULL
)
SELECT n.adm_no, n.subject_code, CAST(NULL AS DOUBLE) AS assignment_marks,
       CAST(NULL AS DOUBLE) AS attendance_marks, CAST(NULL AS DOUBLE) AS series_one,
       CAST(NULL AS DOUBLE) AS series_two
FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM component_marks m
                  WHERE upper(trim(m.adm_no)) = n.adm_no
                    AND upper(trim(m.subject_code)) = n.subject_code)
