"""Analytics operators: DataFrame in, DataFrame out, built-in Spark only."""
