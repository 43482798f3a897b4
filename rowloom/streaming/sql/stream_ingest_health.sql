SELECT batch_no, count(*) AS line_count,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'valid') AS valid_lines,
       count(*) FILTER (status = 'salvaged') AS salvaged_lines,
       count(*) FILTER (status = 'broken') AS broken_lines,
       count(*) FILTER (key_status = 'ok') AS ok_keys,
       count(*) FILTER (key_status = 'bad') AS bad_keys,
       count(*) FILTER (key_status = 'missing') AS missing_keys
FROM score1_records GROUP BY batch_no
