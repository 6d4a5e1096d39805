"""DataFrame operators: screens, returns, factors, preparation, models, the book, reports, checks."""
