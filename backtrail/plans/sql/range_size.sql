SELECT count(*) AS records_deleted FROM ($readings_in_range)
