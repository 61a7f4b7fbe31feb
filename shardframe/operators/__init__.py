"""DataFrame-to-DataFrame operators: layouts, fragment queries, audits, bounds,
sorts and joins, searches and sampling estimates."""
