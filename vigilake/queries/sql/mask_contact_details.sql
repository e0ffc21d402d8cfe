WITH steps AS (
    SELECT *, '[A-Za-z0-9._-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+' AS email, '[+][0-9][0-9 -]{6,}[0-9]' AS phone,
        '[Dd][Oo][Bb]:? ?[0-9]{4}-[0-9]{2}-[0-9]{2}' AS birth_date,
        regexp_replace(adverse_event, email, '[EMAIL]', 'g') AS without_emails,
        regexp_replace(without_emails, phone, '[PHONE]', 'g') AS without_phones,
        regexp_replace(without_phones, birth_date, '[DOB]', 'g') AS masked_event,
        len(regexp_extract_all(adverse_event, email))::INTEGER AS emails,
        len(regexp_extract_all(without_emails, phone))::INTEGER AS phones,
        len(regexp_extract_all(without_phones, birth_date))::INTEGER AS birth_dates
    FROM raw_adverse_events
)
SELECT file_id, line_no, masked_event, emails, phones, birth_dates FROM steps WHERE emails + phones + birth_dates > 0
