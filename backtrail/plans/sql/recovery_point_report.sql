WITH $targets
SELECT db, rpo_minutes, recoverable_until,
    floor(epoch($now - recoverable_until))::BIGINT AS exposure_seconds,
    CASE WHEN recoverable_until IS NULL THEN 'unprotected' WHEN rpo_minutes IS NULL THEN 'no_target'
        WHEN exposure_seconds > rpo_minutes::BIGINT * 60 THEN 'breach' ELSE 'ok' END AS status
FROM targets LEFT JOIN ($chain_summary) USING (db)
