"""Jobs composed from the operators: layer builds, the quality suite,
report datasets and ad-hoc analyses."""
