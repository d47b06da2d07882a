WITH req AS (
    SELECT DISTINCT ON (seq) seq, lower(trim(kind)) AS k, upper(trim(target)) AS tg
    FROM removals ORDER BY seq
), students AS (SELECT DISTINCT tg AS adm FROM req WHERE k = 'student'
             AND tg IN (SELECT upper(trim(adm_no)) FROM student_details)),
profs AS (SELECT DISTINCT CASE WHEN regexp_full_match(tg, '[+-]?[0-9]+') THEN TRY_CAST(tg AS BIGINT) END AS p FROM req WHERE k = 'professor'
          INTERSECT SELECT p_id FROM professor),
tas AS (SELECT DISTINCT CASE WHEN regexp_full_match(tg, '[+-]?[0-9]+') THEN TRY_CAST(tg AS BIGINT) END AS t FROM req WHERE k = 'assignment'),
gone_ta AS (
    SELECT * FROM t_assignment
    WHERE p_id IN (SELECT p FROM profs WHERE p IS NOT NULL)
       OR t_id IN (SELECT t FROM tas WHERE t IS NOT NULL)
), kept_ta AS (
    SELECT * FROM t_assignment WHERE t_id NOT IN (SELECT t_id FROM gone_ta)
), lost AS (
    SELECT DISTINCT upper(trim(subject_code)) AS sub, upper(trim(branch_id)) AS br, sem_number
    FROM gone_ta WHERE sem_number IS NOT NULL
    EXCEPT
    SELECT DISTINCT upper(trim(subject_code)), upper(trim(branch_id)), sem_number
    FROM kept_ta WHERE sem_number IS NOT NULL
), lost_marks AS (
    SELECT DISTINCT upper(trim(s.adm_no)) AS adm, l.sub
    FROM student_class s JOIN lost l
      ON upper(trim(s.branch_id)) = l.br AND s.sem_number = l.sem_number
), removed AS (
    SELECT 'student_details' AS table_name, adm_no AS row_key FROM student_details
    WHERE upper(trim(adm_no)) IN (SELECT adm FROM students)
    UNION ALL
    SELECT 'student_class', adm_no FROM student_class
    WHERE upper(trim(adm_no)) IN (SELECT adm FROM students)
    UNION ALL
    SELECT 'professor', CAST(p_id AS VARCHAR) FROM professor
    WHERE p_id IN (SELECT p FROM profs WHERE p IS NOT NULL)
    UNION ALL
    SELECT 't_assignment', CAST(t_id AS VARCHAR) FROM gone_ta
    UNION ALL
    SELECT 'component_marks', adm_no || '|' || subject_code FROM component_marks m
    WHERE upper(trim(adm_no)) IN (SELECT adm FROM students)
       OR EXISTS (SELECT 1 FROM lost_marks x WHERE x.adm = upper(trim(m.adm_no))
                                               AND x.sub = upper(trim(m.subject_code)))
    UNION ALL
    SELECT 'total_marks', adm_no || '|' || subject_code FROM total_marks m
    WHERE upper(trim(adm_no)) IN (SELECT adm FROM students)
       OR EXISTS (SELECT 1 FROM lost_marks x WHERE x.adm = upper(trim(m.adm_no))
                                               AND x.sub = upper(trim(m.subject_code)))
)
SELECT DISTINCT table_name, row_key FROM removed
