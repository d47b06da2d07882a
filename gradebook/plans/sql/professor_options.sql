SELECT p_id, name FROM professor
