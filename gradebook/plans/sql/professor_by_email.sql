WITH probes AS (
    SELECT DISTINCT email FROM staff_changes WHERE email IS NOT NULL AND trim(email) <> ''
), matches AS (
    SELECT pr.email, p.p_id, p.name,
           row_number() OVER (PARTITION BY pr.email ORDER BY p.p_id) AS rk
    FROM probes pr JOIN professor p ON lower(trim(p.email)) = lower(trim(pr.email))
    WHERE p.p_id IS NOT NULL
)
SELECT email, p_id, name FROM matches WHERE rk = 1
