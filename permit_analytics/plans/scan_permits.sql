SELECT permit_id, license_no, permit_type, permit_sub_type, status, issue_date, status_date, work_description,
       valuation
FROM permits
