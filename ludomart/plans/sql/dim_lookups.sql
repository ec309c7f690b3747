WITH ${raw_entries}
SELECT entity, lookup_id, name AS lookup_name, domain FROM raw_entries
