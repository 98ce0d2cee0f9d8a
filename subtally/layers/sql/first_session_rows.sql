SELECT *
FROM raw_sessions
WHERE ingest_seq IN (SELECT min(ingest_seq) FROM raw_sessions GROUP BY session_id)
