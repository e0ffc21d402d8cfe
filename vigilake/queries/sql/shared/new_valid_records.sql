-- The valid new records, stamped with their landing.
SELECT * EXCLUDE (landed_at), landed_at AS ingestion_timestamp
FROM {validated:raw_adverse_events} WHERE validation_error IS NULL
