WITH taken AS (
    SELECT upper(trim(adm_no)) AS adm, upper(trim(subject_code)) AS subject, min(total_mark) < 16 AS failed
    FROM total_marks WHERE total_mark IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS n_students,
           count(*) FILTER (WHERE a.failed) AS failed_a, count(*) FILTER (WHERE b.failed) AS failed_b,
           count(*) FILTER (WHERE a.failed AND b.failed) AS failed_both
    FROM taken a JOIN taken b ON a.adm = b.adm AND a.subject < b.subject
    GROUP BY ALL
)
SELECT *, CAST(failed_both * n_students AS DOUBLE) / (failed_a * failed_b) AS lift FROM pairs WHERE failed_both > 0
