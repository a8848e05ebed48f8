"""General DataFrame operators: cleaning, ranking, profiling, star, measures, periods, quality."""
