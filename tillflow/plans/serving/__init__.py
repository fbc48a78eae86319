"""Reports and feeds for dashboards."""
