SELECT permit_id, year_code, type_code, supplement_code, id1, id2, id3,
       coalesce(year_code IN ('17', '18', '19', '20')
                AND (type_code IN ('010', '014') OR (type_code = '016' AND supplement_code = '000')), false)
           AS passes_code_rule
FROM (
    SELECT permit_id, substr(permit_id, 1, 2) AS year_code, substr(permit_id, 3, 3) AS type_code,
           substr(permit_id, 9, 3) AS supplement_code,
           string_split(permit_id, '-')[1] AS id1, string_split(permit_id, '-')[2] AS id2,
           string_split(permit_id, '-')[3] AS id3
    FROM (SELECT DISTINCT permit_id FROM permits)
)
