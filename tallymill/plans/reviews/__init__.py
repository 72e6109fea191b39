"""App review analysis: balanced sampling, sentiment by version and top terms per sentiment."""
