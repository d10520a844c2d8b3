SELECT license_no, bool_or(is_adu) AS is_adu_builder FROM measured_permits GROUP BY license_no
