"""Reports, batch jobs, data-quality checks and request handling."""
