"""Sources and sinks: raw tables, raw page files, the paged feed and the warehouse."""
