WITH moved AS (
    SELECT adm_no, branch_id, CASE WHEN sem_number BETWEEN 1 AND 7 THEN sem_number + 1 ELSE sem_number END AS sem_number,
           roll_number, reg_number
    FROM student_class WHERE sem_number IS NULL OR sem_number <> 8
), needed AS (
    SELECT DISTINCT m.adm_no, upper(trim(t.subject_code)) AS sub
    FROM moved m
    JOIN t_assignment t ON upper(trim(t.branch_id)) = upper(trim(m.branch_id)) AND t.sem_number = m.sem_number
    WHERE t.subject_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM component_marks c
                      WHERE upper(trim(c.adm_no)) = upper(trim(m.adm_no))
                        AND upper(trim(c.subject_code)) = upper(trim(t.subject_code)))
), per_student AS (SELECT adm_no, list(sub ORDER BY sub) AS subs FROM needed GROUP BY adm_no)
SELECT m.*, coalesce(p.subs, []) AS new_subjects FROM moved m LEFT JOIN per_student p USING (adm_no)
