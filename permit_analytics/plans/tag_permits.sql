SELECT s.*, EXISTS (
    SELECT 1 FROM scoped_permits k JOIN full_descriptions d ON d.permit_id = k.permit_id
    WHERE k.permit_id = s.permit_id
      AND d.full_description IS NOT NULL
      AND NOT regexp_matches(lower(d.full_description), 'supplemental|sprinkler|fire')
      AND k.issue_date > DATE '2017-01-01'
      AND substr(k.permit_id, 1, 2) IN ('17', '18', '19', '20')
      AND (substr(k.permit_id, 3, 3) IN ('010', '014')
           OR (substr(k.permit_id, 3, 3) = '016' AND substr(k.permit_id, 9, 3) = '000'))
) AS is_adu
FROM scoped_permits s
