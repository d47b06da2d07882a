SELECT adm_no, subject_code,
       CASE WHEN assignment_marks IS NULL AND attendance_marks IS NULL
                 AND series_one IS NULL AND series_two IS NULL THEN NULL
            ELSE coalesce(assignment_marks, 0) + coalesce(attendance_marks, 0)
                 + coalesce(series_one, 0) + coalesce(series_two, 0) END AS total_mark
FROM component_marks
