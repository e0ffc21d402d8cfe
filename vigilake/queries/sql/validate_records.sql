SELECT file_id, line_no, validation_error FROM {validated:raw_adverse_events}
