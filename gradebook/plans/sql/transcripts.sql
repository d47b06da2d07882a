WITH subjects AS (
    SELECT sd.adm_no, sd.name, upper(trim(tm.subject_code)) AS subject, max(tm.total_mark) AS total_mark,
           max(ta.sem_number) AS sem_number
    FROM student_details sd
    JOIN total_marks tm ON upper(trim(tm.adm_no)) = upper(trim(sd.adm_no))
    LEFT JOIN student_class sc ON upper(trim(sc.adm_no)) = upper(trim(sd.adm_no))
    LEFT JOIN t_assignment ta ON upper(trim(ta.branch_id)) = upper(trim(sc.branch_id))
        AND upper(trim(ta.subject_code)) = upper(trim(tm.subject_code)) AND ta.sem_number <= sc.sem_number
    GROUP BY ALL
), semesters AS (
    SELECT adm_no, name, sem_number, count(*) AS n_subjects, coalesce(sum(total_mark), 0) AS total,
           coalesce(list(subject ORDER BY subject) FILTER (WHERE coalesce(total_mark < 16, true)), []) AS failed_subjects
    FROM subjects GROUP BY ALL
)
SELECT adm_no, name, sem_number, n_subjects, total, total * 100 / (40 * n_subjects) AS percentage, failed_subjects,
       sum(total) OVER so_far * 100 / (40 * sum(n_subjects) OVER so_far) AS overall_percentage
FROM semesters WINDOW so_far AS (PARTITION BY adm_no ORDER BY sem_number NULLS LAST)
