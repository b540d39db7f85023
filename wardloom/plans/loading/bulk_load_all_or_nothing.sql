SELECT *, if(load_id = max(load_id) FILTER (accepted) OVER (), record_count, 0) AS stored_rows
FROM (SELECT load_id, target_table, count(*) AS record_count,
             load_id NOT IN (SELECT load_id FROM ({{validate_database}})) AS accepted
      FROM load_lines
      GROUP BY load_id, target_table)
