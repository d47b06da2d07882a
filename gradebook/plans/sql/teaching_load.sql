SELECT ta.t_id, ta.p_id, ta.sem_number, ta.subject_code, ta.branch_id,
       p.name AS professor_name, s.subject_name
FROM t_assignment ta
JOIN professor p ON p.p_id = ta.p_id
JOIN subject s ON upper(trim(s.subject_code)) = upper(trim(ta.subject_code))
