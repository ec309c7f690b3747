-- Spark writes characters beyond the basic plane as two escapes; the JSON value is the same.
lambda json_text: array_to_string(list_transform(
    regexp_extract_all(json_text, '[\x{0}-\x{FFFF}]+|.'),
    lambda part: CASE WHEN unicode(part) < 65536 THEN part
        ELSE printf('\u%X\u%X', 55232 + (unicode(part) >> 10), 56320 + (unicode(part) & 1023)) END
), '')
