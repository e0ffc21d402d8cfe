SELECT file_id, line_no, rule, field_name, raw_value FROM {checks} WHERE failed
