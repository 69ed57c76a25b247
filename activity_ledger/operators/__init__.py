"""DataFrame operators: the merge and its stages, comparison, reports, sketches, parsing."""
