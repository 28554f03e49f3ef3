"""Table-level operators: cleansing, profiling, validation and audits."""
