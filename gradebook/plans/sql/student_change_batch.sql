WITH p AS (SELECT DISTINCT ON (seq) * FROM roster_changes ORDER BY seq),
n AS (
    SELECT seq, action AS action_given, adm_no AS adm_no_given,
           lower(trim(action)) AS act, upper(nullif(trim(adm_no), '')) AS adm,
           nullif(trim(admission_year), '') AS yr_t, nullif(trim(name), '') AS nm, nullif(trim(gender), '') AS gender,
           nullif(trim(dob), '') AS dob_t, nullif(trim(email_id), '') AS email, nullif(trim(status), '') AS status,
           nullif(trim(form), '') AS form, nullif(trim(address), '') AS address,
           upper(nullif(trim(branch_id), '')) AS br, nullif(trim(sem_number), '') AS sem_t,
           nullif(trim(roll_number), '') AS roll_t, nullif(trim(reg_number), '') AS reg
    FROM p
), c AS (
    SELECT *, CASE WHEN regexp_full_match(yr_t, '[+-]?[0-9]+') THEN TRY_CAST(yr_t AS INTEGER) END AS yr, CASE WHEN regexp_full_match(sem_t, '[+-]?[0-9]+') THEN TRY_CAST(sem_t AS INTEGER) END AS sem, CASE WHEN regexp_full_match(roll_t, '[+-]?[0-9]+') THEN TRY_CAST(roll_t AS INTEGER) END AS roll,
           CASE WHEN regexp_full_match(dob_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(dob_t AS DATE) END AS dob,
           coalesce(adm IN (SELECT upper(trim(adm_no)) FROM student_details
                            WHERE adm_no IS NOT NULL), false) AS known
    FROM n
), r0 AS (
    SELECT *, list_filter([CASE WHEN coalesce(adm IS NULL, false) THEN 'missing_adm_no' END, CASE WHEN coalesce(yr IS NULL, false) THEN 'bad_admission_year' END, CASE WHEN coalesce(nm IS NULL, false) THEN 'missing_name' END, CASE WHEN coalesce(br IS NULL, false) THEN 'missing_branch' END, CASE WHEN coalesce(sem IS NULL OR sem NOT BETWEEN 1 AND 8, false) THEN 'bad_sem_number' END, CASE WHEN coalesce(roll_t IS NOT NULL AND roll IS NULL, false) THEN 'bad_roll_number' END, CASE WHEN coalesce(dob_t IS NOT NULL AND dob IS NULL, false) THEN 'bad_dob' END, CASE WHEN coalesce(email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+'), false) THEN 'bad_email' END, CASE WHEN coalesce(gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other'), false) THEN 'bad_gender' END, CASE WHEN coalesce(status IS NOT NULL AND status NOT IN ('Active', 'Inactive'), false) THEN 'bad_status' END], lambda x: x IS NOT NULL) AS add_base
    FROM c
), firsts AS (
    SELECT adm, min(seq) AS first_clean FROM r0
    WHERE act = 'add' AND len(add_base) = 0 AND NOT known GROUP BY adm
), r AS (
    SELECT r0.*, f.first_clean,
           CASE
             WHEN act = 'add' THEN list_concat(add_base, list_filter([CASE WHEN coalesce(known OR f.first_clean < r0.seq, false) THEN 'duplicate_adm_no' END], lambda x: x IS NOT NULL))
             WHEN act = 'edit' THEN list_filter([CASE WHEN coalesce(nm IS NULL, false) THEN 'missing_name' END, CASE WHEN coalesce(sem_t IS NOT NULL AND sem IS NULL, false) THEN 'bad_sem_number' END, CASE WHEN coalesce(roll_t IS NOT NULL AND roll IS NULL, false) THEN 'bad_roll_number' END, CASE WHEN coalesce(dob_t IS NOT NULL AND dob IS NULL, false) THEN 'bad_dob' END, CASE WHEN coalesce(r0.adm IS NULL OR NOT (known OR r0.adm IN (SELECT f2.adm FROM firsts f2)), false) THEN 'unknown_adm_no' END], lambda x: x IS NOT NULL)
             ELSE ['bad_action']
           END AS reasons
    FROM r0 LEFT JOIN firsts f ON f.adm = r0.adm
), adds AS (
    SELECT * FROM r WHERE act = 'add' AND len(reasons) = 0
), edits AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY adm ORDER BY seq DESC) AS rk
        FROM r WHERE act = 'edit' AND len(reasons) = 0
    ) WHERE rk = 1
), details AS (
    SELECT adm_no, admission_year, name, gender, status, form, dob, email_id, address
    FROM student_details
    UNION ALL
    SELECT adm, yr, nm, gender, status, form, dob, email, address FROM adds
), placements AS (
    SELECT adm_no, branch_id, sem_number, roll_number, reg_number FROM student_class
    UNION ALL
    SELECT adm, br, sem, roll, reg FROM adds
), d2 AS (
    SELECT d.adm_no,
           CASE WHEN e.seq IS NULL THEN d.admission_year ELSE e.yr END AS admission_year,
           CASE WHEN e.seq IS NULL THEN d.name ELSE e.nm END AS name,
           CASE WHEN e.seq IS NULL THEN d.gender ELSE e.gender END AS gender,
           CASE WHEN e.seq IS NULL THEN d.status ELSE e.status END AS status,
           CASE WHEN e.seq IS NULL THEN d.form ELSE e.form END AS form,
           CASE WHEN e.seq IS NULL THEN d.dob ELSE e.dob END AS dob,
           CASE WHEN e.seq IS NULL THEN d.email_id ELSE e.email END AS email_id,
           CASE WHEN e.seq IS NULL THEN d.address ELSE e.address END AS address
    FROM details d LEFT JOIN edits e ON e.adm = upper(trim(d.adm_no))
), p2 AS (
    SELECT pl.adm_no,
           CASE WHEN e.seq IS NULL THEN pl.branch_id ELSE e.br END AS branch_id,
           CASE WHEN e.seq IS NULL THEN pl.sem_number ELSE e.sem END AS sem_number,
           CASE WHEN e.seq IS NULL THEN pl.roll_number ELSE e.roll END AS roll_number,
           CASE WHEN e.seq IS NULL THEN pl.reg_number ELSE e.reg END AS reg_number
    FROM placements pl LEFT JOIN edits e ON e.adm = upper(trim(pl.adm_no))
)
SELECT d2.*, p2.branch_id, p2.sem_number, p2.roll_number, p2.reg_number
FROM d2 LEFT JOIN p2 ON upper(trim(p2.adm_no)) = upper(trim(d2.adm_no))
