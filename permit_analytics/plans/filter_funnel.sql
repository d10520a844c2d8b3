SELECT 1 AS stage_no, 'all' AS stage, (SELECT count(*) FROM permits) AS rows
UNION ALL SELECT 2, 'licensed', (SELECT count(*) FROM permits WHERE license_no > 0)
UNION ALL SELECT 3, 'building', (SELECT count(*) FROM permits WHERE license_no > 0
                                  AND permit_type IN ('Bldg-Alter/Repair', 'Bldg-Addition', 'Bldg-New'))
UNION ALL SELECT 4, 'finished', (SELECT count(*) FROM permits WHERE license_no > 0
                                  AND permit_type IN ('Bldg-Alter/Repair', 'Bldg-Addition', 'Bldg-New')
                                  AND status IN ('Permit Finaled', 'CofO Issued', 'CofC Issued', 'CofO on progress',
                                                 'OK for Cofc'))
UNION ALL SELECT 5, 'dwelling', (SELECT count(*) FROM tag_permits)
UNION ALL SELECT 6, 'inspected', (SELECT count(*) FROM inspection_features)
UNION ALL SELECT 7, 'plausible', (SELECT count(*) FROM permit_performance)
UNION ALL SELECT 8, 'measured', (SELECT count(*) FROM measured_permits)
UNION ALL SELECT 9, 'measured_adu', (SELECT count(*) FROM measured_permits WHERE is_adu)
