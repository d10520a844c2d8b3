SELECT * FROM contractor_features WHERE adu_proj_count < 2 AND non_adu_proj_count >= 2
