SELECT * FROM crash_reports
QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY entered_at DESC, report_id DESC) = 1
