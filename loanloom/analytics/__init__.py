"""Reports on funding, rates, incomes, cash flows and borrowers."""
