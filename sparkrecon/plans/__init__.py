"""Jobs built from the operators: contact-layer loads, reconciliations, suites."""
