"""Table-level operators: DataFrame in, DataFrame out, never executed here."""
