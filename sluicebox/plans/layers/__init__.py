"""Jobs that load, monitor, compact and repair the silver and quarantine layers."""
