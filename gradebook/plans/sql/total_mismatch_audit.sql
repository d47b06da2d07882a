WITH cm AS (
    SELECT upper(trim(adm_no)) AS adm_no, upper(trim(subject_code)) AS subject_code,
           CASE WHEN assignment_marks IS NULL AND attendance_marks IS NULL
                     AND series_one IS NULL AND series_two IS NULL THEN NULL
                ELSE coalesce(assignment_marks, 0) + coalesce(attendance_marks, 0)
                     + coalesce(series_one, 0) + coalesce(series_two, 0) END AS computed_total
    FROM component_marks
), tm AS (
    SELECT upper(trim(adm_no)) AS adm_no, upper(trim(subject_code)) AS subject_code,
           total_mark AS stored_total
    FROM total_marks
), both_sides AS (
    SELECT coalesce(cm.adm_no, tm.adm_no) AS adm_no,
           coalesce(cm.subject_code, tm.subject_code) AS subject_code,
           tm.stored_total, cm.computed_total,
           CASE WHEN tm.adm_no IS NULL THEN 'missing_total'
                WHEN cm.adm_no IS NULL THEN 'no_mark_row'
                WHEN tm.stored_total IS DISTINCT FROM cm.computed_total THEN 'mismatch' END
               AS issue
    FROM cm FULL OUTER JOIN tm ON cm.adm_no = tm.adm_no AND cm.subject_code = tm.subject_code
)
SELECT * FROM both_sides WHERE issue IS NOT NULL
