"""Column builders: violation predicates of the row checks, threshold
verdicts and row-to-JSON conversion. All are built-in Spark expressions."""
