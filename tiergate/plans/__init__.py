"""Jobs that write tables. Each publishes its output in one atomic commit and is safe to rerun."""
