SELECT 'primary_person' AS table_name, *
FROM (SELECT DISTINCT COLUMNS(*)::TEXT FROM primary_person)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'units', *
FROM (SELECT DISTINCT COLUMNS(*)::TEXT FROM units)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'charges', *
FROM (SELECT DISTINCT COLUMNS(*)::TEXT FROM charges)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'damages', *
FROM (SELECT DISTINCT COLUMNS(*)::TEXT FROM damages)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
