"""Column expressions shared by the operators: text cleaning, name parsing, hashing, predicates, statistics and time buckets."""
