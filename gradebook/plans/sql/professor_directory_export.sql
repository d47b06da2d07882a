SELECT CAST(p_id AS VARCHAR) AS p_id, name,
       CASE WHEN email IS NULL OR email = '' THEN '-' ELSE email END AS email,
       CASE WHEN designation IS NULL OR designation = '' THEN '-' ELSE designation END AS designation,
       CASE WHEN phone IS NULL OR phone = '' THEN '-' ELSE phone END AS phone,
       CASE WHEN status IS NULL OR status = '' THEN 'Unknown' ELSE status END AS status
FROM professor
