SELECT crash_id, crash_time, east_m::HUGEINT AS east, north_m::HUGEINT AS north
FROM (${current_reports})
WHERE east_m IS NOT NULL AND north_m IS NOT NULL AND (east_m <> 0 OR north_m <> 0)
