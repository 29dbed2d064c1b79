"""Column expressions shared by the operators: parsing, payment validity,
payoff projection and tokenizing. All are native Spark SQL expressions."""
