WITH sd AS (SELECT DISTINCT upper(trim(adm_no)) AS adm FROM student_details),
subj AS (SELECT DISTINCT upper(trim(subject_code)) AS sub FROM subject),
cmk AS (SELECT DISTINCT upper(trim(adm_no)) AS adm, upper(trim(subject_code)) AS sub FROM component_marks),
findings AS (
    SELECT 'student_class' AS table_name, 'unknown_student' AS rule, adm_no AS row_key
    FROM student_class WHERE upper(trim(adm_no)) NOT IN (SELECT adm FROM sd)
    UNION ALL
    SELECT 'component_marks', 'unknown_student', adm_no || '|' || subject_code
    FROM component_marks WHERE upper(trim(adm_no)) NOT IN (SELECT adm FROM sd)
    UNION ALL
    SELECT 'total_marks', 'unknown_student', adm_no || '|' || subject_code
    FROM total_marks WHERE upper(trim(adm_no)) NOT IN (SELECT adm FROM sd)
    UNION ALL
    SELECT 't_assignment', 'unknown_professor', CAST(t_id AS VARCHAR) FROM t_assignment
    WHERE p_id IS NULL OR p_id NOT IN (SELECT p_id FROM professor WHERE p_id IS NOT NULL)
    UNION ALL
    SELECT 't_assignment', 'unknown_subject', CAST(t_id AS VARCHAR) FROM t_assignment
    WHERE subject_code IS NULL OR upper(trim(subject_code)) NOT IN (SELECT sub FROM subj WHERE sub IS NOT NULL)
    UNION ALL
    SELECT 'component_marks', 'unknown_subject', adm_no || '|' || subject_code FROM component_marks
    WHERE upper(trim(subject_code)) NOT IN (SELECT sub FROM subj WHERE sub IS NOT NULL)
    UNION ALL
    SELECT 'total_marks', 'no_mark_row', t.adm_no || '|' || t.subject_code FROM total_marks t
    WHERE NOT EXISTS (SELECT 1 FROM cmk WHERE cmk.adm = upper(trim(t.adm_no))
                                          AND cmk.sub = upper(trim(t.subject_code)))
    UNION ALL
    SELECT 'student_details', 'duplicate_key', adm_no FROM student_details
    WHERE upper(trim(adm_no)) IN (SELECT upper(trim(adm_no)) FROM student_details GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'student_class', 'duplicate_key', adm_no FROM student_class
    WHERE upper(trim(adm_no)) IN (SELECT upper(trim(adm_no)) FROM student_class GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'professor', 'duplicate_key', CAST(p_id AS VARCHAR) FROM professor
    WHERE p_id IN (SELECT p_id FROM professor GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'subject', 'duplicate_key', subject_code FROM subject
    WHERE upper(trim(subject_code)) IN (SELECT upper(trim(subject_code)) FROM subject GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 't_assignment', 'duplicate_key', CAST(t_id AS VARCHAR) FROM t_assignment
    WHERE t_id IN (SELECT t_id FROM t_assignment GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'component_marks', 'duplicate_key', adm_no || '|' || subject_code FROM component_marks
    WHERE (upper(trim(adm_no)), upper(trim(subject_code))) IN (
        SELECT (upper(trim(adm_no)), upper(trim(subject_code))) FROM component_marks
        GROUP BY upper(trim(adm_no)), upper(trim(subject_code)) HAVING count(*) > 1)
    UNION ALL
    SELECT 'total_marks', 'duplicate_key', adm_no || '|' || subject_code FROM total_marks
    WHERE (upper(trim(adm_no)), upper(trim(subject_code))) IN (
        SELECT (upper(trim(adm_no)), upper(trim(subject_code))) FROM total_marks
        GROUP BY upper(trim(adm_no)), upper(trim(subject_code)) HAVING count(*) > 1)
)
SELECT DISTINCT table_name, rule, row_key FROM findings
