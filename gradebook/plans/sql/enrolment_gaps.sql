SELECT t.t_id, t.p_id, t.subject_code, c.adm_no, c.roll_number
FROM t_assignment t
JOIN student_class c ON upper(trim(t.branch_id)) = upper(trim(c.branch_id))
                    AND t.sem_number = c.sem_number
WHERE t.subject_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM component_marks m
                  WHERE upper(trim(m.adm_no)) = upper(trim(c.adm_no))
                    AND upper(trim(m.subject_code)) = upper(trim(t.subject_code)))
