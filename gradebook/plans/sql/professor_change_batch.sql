WITH p AS (SELECT DISTINCT ON (seq) * FROM staff_changes ORDER BY seq),
n AS (
    SELECT seq, action AS action_given, p_id AS p_id_given, lower(trim(action)) AS act,
           CASE WHEN regexp_full_match(trim(p_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(p_id) AS BIGINT) END AS pid, nullif(trim(name), '') AS nm,
           nullif(trim(email), '') AS email, nullif(trim(phone), '') AS phone,
           nullif(trim(designation), '') AS designation, nullif(trim(status), '') AS status,
           nullif(trim(password_hash), '') AS password_hash
    FROM p
), r AS (
    SELECT *,
           CASE
             WHEN act = 'add' THEN list_filter([CASE WHEN coalesce(nm IS NULL, false) THEN 'missing_name' END, CASE WHEN coalesce(email IS NULL OR NOT regexp_full_match(email, '[^@]+@[^@]+'), false) THEN 'bad_email' END, CASE WHEN coalesce(password_hash IS NULL, false) THEN 'missing_password' END, CASE WHEN coalesce(designation IS NOT NULL AND designation NOT IN ('Assistant Professor', 'Associate Professor', 'Professor', 'Senior Lecturer', 'Department Head'), false) THEN 'bad_designation' END, CASE WHEN coalesce(status IS NOT NULL AND status NOT IN ('Active', 'On Leave', 'Inactive'), false) THEN 'bad_status' END], lambda x: x IS NOT NULL)
             WHEN act = 'edit' THEN list_filter([CASE WHEN coalesce(nm IS NULL, false) THEN 'missing_name' END, CASE WHEN coalesce(pid IS NULL OR pid NOT IN (SELECT p_id FROM professor WHERE p_id IS NOT NULL), false) THEN 'unknown_p_id' END], lambda x: x IS NOT NULL)
             ELSE ['bad_action']
           END AS reasons
    FROM n
), edits AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pid ORDER BY seq DESC) AS rk
        FROM r WHERE act = 'edit' AND len(reasons) = 0
    ) WHERE rk = 1
), adds AS (
    SELECT *, (SELECT coalesce(max(p_id), 0) FROM professor)
              + row_number() OVER (ORDER BY seq) AS new_id
    FROM r WHERE act = 'add' AND len(reasons) = 0
)
SELECT pr.p_id,
       CASE WHEN e.seq IS NULL THEN pr.name ELSE e.nm END AS name,
       CASE WHEN e.seq IS NULL THEN pr.email ELSE e.email END AS email,
       CASE WHEN e.seq IS NULL THEN pr.phone ELSE e.phone END AS phone,
       CASE WHEN e.seq IS NULL THEN pr.status ELSE e.status END AS status,
       CASE WHEN e.seq IS NULL THEN pr.designation ELSE e.designation END AS designation,
       CASE WHEN e.seq IS NOT NULL AND e.password_hash IS NOT NULL THEN e.password_hash
            ELSE pr.password_hash END AS password_hash
FROM professor pr LEFT JOIN edits e ON e.pid = pr.p_id
UNION ALL
SELECT new_id, nm, email, phone, status, designation, password_hash FROM adds
