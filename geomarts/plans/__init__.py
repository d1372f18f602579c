"""Jobs on the stored tables: full builds, incremental updates, maintenance and the audit."""
