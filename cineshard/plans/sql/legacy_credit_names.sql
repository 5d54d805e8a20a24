SELECT
    id,
    if(a.cell IS NULL, ['-'],
       string_split(coalesce(list_aggregate(a.names, 'string_agg', ','), ''), ',')) AS actors,
    if(d.cell IS NULL, ['-'],
       string_split(coalesce(list_aggregate(d.director_names, 'string_agg', ','), ''), ','))
        AS directors
FROM credits
LEFT JOIN record_cells a ON a.cell = replace(cast_list, 'None', '''None''')
LEFT JOIN record_cells d ON d.cell = replace(crew_list, 'None', '''None''')
