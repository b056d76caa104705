"""Generic DataFrame operators: extraction, enrichment, conversion,
validation, key maintenance and profiling. None of them knows about
customers or countries; the dimensions are built from them in
``dimforge.plans``."""
