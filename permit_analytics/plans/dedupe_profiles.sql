SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY license_no ORDER BY shard_no, row_no) AS rn FROM profiles
) WHERE rn = 1
