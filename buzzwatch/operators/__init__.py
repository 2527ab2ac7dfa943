"""DataFrame operators: filters, matchers, series, rules and alerts."""
