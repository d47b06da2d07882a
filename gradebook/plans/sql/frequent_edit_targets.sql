WITH posts AS (SELECT DISTINCT ON (seq) * FROM mark_edits ORDER BY seq)
SELECT upper(trim(adm_no)) AS adm_no, upper(trim(sub_code)) AS sub_code, count(*) AS est_count
FROM posts WHERE adm_no IS NOT NULL AND sub_code IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 10
