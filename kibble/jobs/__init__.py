"""Jobs: one function per job, taking a session and the folder of tables, returning a DataFrame."""
