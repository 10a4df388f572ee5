"""DataFrame operators: shared-scan scoring, duplicate keys and rows, samples,
single checks, volume measures, profiles, item analytics and result-log
analytics."""
