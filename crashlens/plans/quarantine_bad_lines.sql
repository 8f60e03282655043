SELECT file_id, line_nbr, dataset, reason, line_text
FROM (${checked_lines})
WHERE reason IS NOT NULL
