"""Jobs expressed as DataFrame plans: load, quality checks, reports, measures, dashboards, analytics."""
