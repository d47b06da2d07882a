SELECT 'student_details' AS table_name, count(*) AS row_count FROM student_details
UNION ALL
SELECT 'student_class' AS table_name, count(*) AS row_count FROM student_class
UNION ALL
SELECT 'professor' AS table_name, count(*) AS row_count FROM professor
UNION ALL
SELECT 'subject' AS table_name, count(*) AS row_count FROM subject
UNION ALL
SELECT 't_assignment' AS table_name, count(*) AS row_count FROM t_assignment
UNION ALL
SELECT 'component_marks' AS table_name, count(*) AS row_count FROM component_marks
UNION ALL
SELECT 'total_marks' AS table_name, count(*) AS row_count FROM total_marks
