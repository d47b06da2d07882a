SELECT (SELECT count(*) FROM student_details) AS total_students,
       (SELECT count(*) FROM professor) AS total_professors,
       (SELECT count(*) FROM subject) AS total_subjects,
       (SELECT count(*) FROM t_assignment) AS total_assignments
