"""DataFrame-to-DataFrame operators: projections, row operators, comparisons, quality gates."""
