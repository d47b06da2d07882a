WITH p AS (SELECT DISTINCT ON (seq) * FROM course_changes ORDER BY seq),
n AS (
    SELECT seq, kind AS kind_given, subject_code AS subject_code_given, lower(trim(kind)) AS k,
           upper(nullif(trim(subject_code), '')) AS code, nullif(trim(subject_name), '') AS sname,
           CASE WHEN regexp_full_match(trim(p_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(p_id) AS BIGINT) END AS pid, upper(nullif(trim(branch_id), '')) AS br,
           CASE WHEN regexp_full_match(trim(sem_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(sem_number) AS INTEGER) END AS sem, nullif(trim(academic_year), '') AS yr
    FROM p
), c AS (
    SELECT *,
           coalesce(code IN (SELECT upper(trim(subject_code)) FROM subject
                             WHERE subject_code IS NOT NULL), false) AS known_subject,
           coalesce(pid IN (SELECT p_id FROM professor WHERE p_id IS NOT NULL), false)
               AS known_prof
    FROM n
), firsts AS (
    SELECT code, min(seq) AS first_clean FROM c
    WHERE k = 'subject' AND code IS NOT NULL AND sname IS NOT NULL AND NOT known_subject
    GROUP BY code
), r AS (
    SELECT c.*,
           CASE
             WHEN k = 'subject' THEN list_filter([CASE WHEN coalesce(c.code IS NULL, false) THEN 'missing_code' END, CASE WHEN coalesce(sname IS NULL, false) THEN 'missing_name' END, CASE WHEN coalesce(c.code IS NOT NULL AND (known_subject OR f.first_clean < c.seq), false) THEN 'duplicate_code' END], lambda x: x IS NOT NULL)
             WHEN k = 'assignment' THEN list_filter([CASE WHEN coalesce(NOT known_prof, false) THEN 'unknown_professor' END, CASE WHEN coalesce(NOT known_subject, false) THEN 'unknown_subject' END, CASE WHEN coalesce(br IS NULL, false) THEN 'missing_branch' END, CASE WHEN coalesce(sem IS NULL OR sem NOT BETWEEN 1 AND 8, false) THEN 'bad_sem_number' END, CASE WHEN coalesce(yr IS NULL, false) THEN 'missing_year' END], lambda x: x IS NOT NULL)
             ELSE ['bad_kind']
           END AS reasons
    FROM c LEFT JOIN firsts f ON f.code = c.code
)
SELECT t_id, p_id, subject_code, academic_year, branch_id, sem_number FROM t_assignment
UNION ALL
SELECT (SELECT coalesce(max(t_id), 0) FROM t_assignment) + row_number() OVER (ORDER BY seq),
       pid, code, yr, br, sem
FROM r WHERE k = 'assignment' AND len(reasons) = 0
