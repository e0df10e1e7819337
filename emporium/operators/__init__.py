"""DataFrame operators: staging clean-up, the dimensional model, data-quality
checks and the measure layer.  Every operator is a pure function of
DataFrames; only :mod:`emporium.sources` reads or writes storage."""
