"""Column-level helpers: text cleaning, money and the business rules."""
