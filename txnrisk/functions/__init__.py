"""Column expressions and helpers shared by the operators. None of them triggers a Spark job."""
