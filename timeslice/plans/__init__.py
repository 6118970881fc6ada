"""Jobs over the input tables, one function of (spark, folder) per report or table."""
