"""Reports on the monthly production panel."""
