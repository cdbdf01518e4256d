"""Analytics on products, reviewers, trends and review text."""
