"""DataFrame operators: catalog rules, lineage, tracing, events, landing checks, metrics."""
