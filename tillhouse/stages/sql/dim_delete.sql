SELECT * FROM dim_bootstrap ANTI JOIN (SELECT * FROM dimension_log WHERE deleted) USING (dim_name, dim_key)
