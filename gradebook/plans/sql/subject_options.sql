SELECT subject_code, subject_name,
       coalesce(subject_code, '') || ' — ' || coalesce(subject_name, '') AS label
FROM subject
