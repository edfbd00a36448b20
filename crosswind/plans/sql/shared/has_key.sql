street IS NOT NULL AND execution_time IS NOT NULL
