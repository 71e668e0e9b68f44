"""Edge-case tests for each report, using small synthetic datasets and hand-computed expected results."""
