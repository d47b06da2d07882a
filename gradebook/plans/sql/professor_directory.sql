SELECT p_id, name, email, phone, status, designation,
       CAST(row_number() OVER (ORDER BY lower(name) ASC NULLS LAST, p_id) AS INTEGER) AS position
FROM professor
