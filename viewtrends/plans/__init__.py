"""Jobs: queries over a folder of tables, and jobs that write the stored
tables and snapshots."""
