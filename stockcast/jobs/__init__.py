"""Jobs that write to storage. Each takes its sources and targets as arguments and can be rerun."""
