"""DataFrame operators: silver and gold models, reports, quality checks, estimates."""
