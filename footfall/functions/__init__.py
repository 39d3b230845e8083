"""Column expressions shared by the operators: trimming, strict parsing,
checked sums, report number formatting and route assignment."""
