SELECT DISTINCT * FROM parsed
