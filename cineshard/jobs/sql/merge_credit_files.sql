SELECT id, nullif(cast_list, '') AS cast_list, nullif(crew_list, '') AS crew_list FROM credits
