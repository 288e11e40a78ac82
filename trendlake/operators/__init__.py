"""DataFrame operators: merges of landed history, monthly aggregates, windows, events and checks."""
